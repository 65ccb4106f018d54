"""A log-linear model with a hierarchical softmax over 4,096 outputs.

Each output is a leaf of a three-level tree with a branching factor of 16. Each level applies one
softmax, so a token costs 48 exponentials instead of 4,096. Feature hashing maps each pair of
context feature and tree node to a row of 16 weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tablewright.llm.arrays import concat_ranges, splitmix64

BRANCHING_FACTOR = 16
TREE_DEPTH = 3
NUM_OUTPUTS = BRANCHING_FACTOR**TREE_DEPTH
# Token lags used by each feature: bigram, trigram and skip-gram.
CONTEXT_FEATURES = ((1,), (1, 2), (2,))
BATCH_TOKENS = 2048

_STRIDES = BRANCHING_FACTOR ** np.arange(TREE_DEPTH)[::-1, None]
_LEVEL_OFFSETS = (BRANCHING_FACTOR ** np.arange(TREE_DEPTH)[:, None] - 1) // (
    BRANCHING_FACTOR - 1
)


def context_hashes(outputs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one hash per feature and token for concatenated texts of the given sizes."""
    positions = concat_ranges(0, sizes)
    hashes = np.zeros((len(CONTEXT_FEATURES), len(outputs)), np.int64)
    for key, lags in zip(hashes, CONTEXT_FEATURES):
        for lag in lags:
            key *= NUM_OUTPUTS + 1
            key += np.where(positions >= lag, np.roll(outputs, lag), NUM_OUTPUTS)
    return (splitmix64(hashes) >> np.uint64(32)).astype(np.int64)


@dataclass(frozen=True)
class ClassSoftmax:
    """A class-based hierarchical softmax model.

    ``biases[node, branch]`` are the log frequencies; ``weights[row, branch]`` are learned.
    """

    biases: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, rows_per_feature: int
    ) -> "ClassSoftmax":
        """Create a zero-weight model that predicts outputs in proportion to their frequencies."""
        levels = [
            frequencies.reshape(-1, BRANCHING_FACTOR, stride).sum(axis=2)
            for stride in _STRIDES.ravel()
        ]
        nodes = np.concatenate(levels)
        biases = np.log(nodes / nodes.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(
            biases,
            np.zeros(
                (len(CONTEXT_FEATURES) * rows_per_feature, BRANCHING_FACTOR), np.float32
            ),
        )

    def log10_probs(self, contexts: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each output given its context."""
        log_probs = np.empty(len(outputs))
        for batch in _iter_batch_slices(len(outputs)):
            _, exp_logits, normalizers, targets = self._forward(
                contexts[:, batch], outputs[batch]
            )
            log_probs[batch] = (
                np.log10(exp_logits.ravel()[targets] / normalizers)
                .reshape(TREE_DEPTH, -1)
                .sum(axis=0)
            )
        return log_probs

    def ascend(
        self,
        contexts: np.ndarray,
        outputs: np.ndarray,
        learning_rate: float,
        update_counts: np.ndarray,
    ) -> None:
        """Update the weights in place by mini-batch gradient ascent on the log likelihood.

        ``update_counts`` tracks the updates to each row so far. A row's step size decays with this
        count and with its frequency in the batch, so frequent features converge without oscillating.
        """
        order = np.random.default_rng(0).permutation(len(outputs))
        # Packing adjacent weights into one complex number halves the scatter writes.
        weight_pairs = self.weights.view(np.complex64).ravel()
        pair_offsets = np.arange(BRANCHING_FACTOR // 2)
        for batch in _iter_batch_slices(len(outputs)):
            indices = order[batch]
            rows, gradient, normalizers, targets = self._forward(
                contexts[:, indices], outputs[indices]
            )
            gradient /= -normalizers[:, None]
            gradient.ravel()[targets] += 1
            for feature_rows in rows:
                prev_counts = update_counts[feature_rows]
                np.add.at(update_counts, feature_rows, 1)
                step_sizes = 1 / (
                    1 / learning_rate
                    + prev_counts / 8
                    + (update_counts[feature_rows] - prev_counts)
                )
                delta = gradient * step_sizes.astype(np.float32)[:, None]
                pair_indices = (feature_rows * len(pair_offsets))[
                    :, None
                ] + pair_offsets
                np.add.at(
                    weight_pairs, pair_indices.ravel(), delta.view(np.complex64).ravel()
                )

    def _forward(
        self, contexts: np.ndarray, outputs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each softmax's weight rows, exp(logits), normalizer and flat target index."""
        nodes = _LEVEL_OFFSETS + outputs // (_STRIDES * BRANCHING_FACTOR)
        branches = (outputs // _STRIDES % BRANCHING_FACTOR).ravel()
        rows_per_feature = len(self.weights) // len(CONTEXT_FEATURES)
        rows = ((contexts[:, None, :] + nodes) % rows_per_feature).reshape(
            len(CONTEXT_FEATURES), -1
        )
        rows += rows_per_feature * np.arange(len(CONTEXT_FEATURES))[:, None]
        logits = self.biases.take(nodes.ravel(), axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        # Clip the logits so the sum of float32 exponentials stays positive and finite.
        exp_logits = np.exp(logits.clip(-60, 20, out=logits), out=logits)
        normalizers = exp_logits @ np.ones(BRANCHING_FACTOR, np.float32)
        return (
            rows,
            exp_logits,
            normalizers,
            np.arange(len(branches)) * BRANCHING_FACTOR + branches,
        )


def _iter_batch_slices(num_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + BATCH_TOKENS)
        for start in range(0, num_tokens, BATCH_TOKENS)
    )
