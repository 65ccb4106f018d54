"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import sentencepiece

from tablewright.llm.arrays import sizes_to_offsets, sizes_to_parent_indices

# SentencePiece's marker for the space at the start of a word.
WORD_START = "▁"


class PieceVocabulary:
    """A trie of UTF-8 subword pieces. Every byte is also a piece, so any word can be segmented."""

    def __init__(self, pieces: Sequence[str]):
        single_bytes = {bytes([code]) for code in range(256)}
        self.pieces = sorted(single_bytes | {piece.encode() for piece in pieces})
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        # Number nodes breadth-first so their (parent, byte) keys are sorted for binary search.
        nodes = {
            p: node
            for node, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._keys = np.array([nodes[p[:-1]] * 256 + p[-1] if p else -1 for p in nodes])
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, model_proto: bytes) -> "PieceVocabulary":
        """Load the text pieces of a SentencePiece model, ignoring its scores and merges."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        return cls([processor.id_to_piece(i).replace(WORD_START, " ") for i in ids])

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and ID of each piece in ``data`` with ``end <= limits[start]``."""
        starts = np.arange(len(data))
        ends = starts
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            keys = nodes * 256 + data[ends]
            nodes = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            ends = ends + 1
            in_trie = self._keys[nodes] == keys
            is_piece = in_trie & (self._piece_at[nodes] >= 0)
            matches.append(
                (starts[is_piece], ends[is_piece], self._piece_at[nodes[is_piece]])
            )
            can_extend = in_trie & (ends < limits[starts])
            starts = starts[can_extend]
            ends = ends[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(arrays) for arrays in zip(*matches)]


class Lattice:
    """A graph with a state at each byte boundary of each word and an edge per matching piece.

    A path from a word's first state to its last is one segmentation. Words are prefixed with a
    space to distinguish word-initial pieces from word-internal ones.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: Sequence[str]):
        encoded_words = [f" {word}".encode() for word in words]
        sizes = np.fromiter(map(len, encoded_words), np.int64, len(encoded_words))
        offsets = sizes_to_offsets(sizes)
        word_indices = sizes_to_parent_indices(sizes)
        data = np.frombuffer(b"".join(encoded_words), np.uint8)
        starts, ends, self.pieces = vocabulary.occurrences(
            data, offsets[1:][word_indices]
        )
        self.words = word_indices[starts]
        self._sources, self._targets = starts + self.words, ends + self.words
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + sizes

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, per column of ``log_probs``."""
        forward = self._sweep(
            self._first, self._sources, self._targets, log_probs[self.pieces]
        )
        return forward[self._last]

    def edge_posteriors(self, edge_scores: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word."""
        forward = self._sweep(self._first, self._sources, self._targets, edge_scores)
        backward = self._sweep(self._last, self._targets, self._sources, edge_scores)
        log_joint = forward[self._sources] + edge_scores + backward[self._targets]
        return np.exp(log_joint - forward[self._last][self.words])

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Log-sum-exp all path scores from the origins to each state, vectorized across words."""
        n_states = self._last[-1] + 1
        steps = np.abs(targets - origins[self.words])
        order = np.argsort(steps * n_states + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        scores = scores[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        step_offsets = np.flatnonzero(
            np.diff(steps[order][edge_offsets[:-1]], prepend=-1, append=-1)
        )
        log_sums = np.zeros((n_states, *scores.shape[1:]), scores.dtype)
        for start, end in pairwise(step_offsets):
            edges = slice(edge_offsets[start], edge_offsets[end])
            log_sums[targets[edge_offsets[start:end]]] = np.logaddexp.reduceat(
                log_sums[sources[edges]] + scores[edges],
                edge_offsets[start:end] - edges.start,
            )
        return log_sums
