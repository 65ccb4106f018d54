"""A conditional random field over DOM trees, with exact sum-product inference.

Every node is in one of three states: frame nodes enclose the article, content nodes are the article
and the paths down to its text, and boilerplate nodes contain no article text. A node's features give
its unary potentials, and a pairwise potential, selected by the child's role, scores each pair of
parent and child states. Evidence therefore propagates both ways: paragraphs raise their container's
content probability, and a container raises that of a short line inside it. A boilerplate container
can appear anywhere, so its potential is independent of the parent's state. This keeps large numbers
of adverts or comments from outweighing the article that contains them.
"""

from dataclasses import dataclass

import numpy as np

from tablewright.llm.html.features import KINDS, Forest

FRAME, CONTENT, BOILERPLATE = range(STATES := 3)
CONTAINER_KINDS = list(
    map(KINDS.index, "box list table figure section article furniture".split())
)


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``weights[feature, state]`` and ``couplings[role, parent, child]``."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal state probabilities of each node and each parent-child pair."""
        inside_scores = features @ self.weights
        conditional_probs = np.zeros((len(inside_scores), STATES, STATES))
        for level in forest.levels[:0:-1]:
            scores = (
                self.couplings[forest.roles[level]] + inside_scores[level][:, None, :]
            )
            conditional_probs[level], messages = _softmax_with_logsumexp(scores)
            np.add.at(inside_scores, forest.parents[level], messages)

        node_probs = _softmax_with_logsumexp(inside_scores)[0]
        pair_probs = conditional_probs
        for level in forest.levels[1:]:
            pair_probs[level] *= node_probs[forest.parents[level]][:, :, None]
            node_probs[level] = pair_probs[level].sum(axis=1)
        return node_probs, pair_probs


def compute_node_states(forest: Forest, is_main_text: np.ndarray) -> np.ndarray:
    """Return the state of every node, given which text leaves belong to the article."""
    main_counts = forest.below(is_main_text)
    contains_all = (main_counts > 0) & (main_counts == forest.of_page(main_counts))
    is_frame = forest.of_children(contains_all & ~forest.is_kind("text")) > 0
    return np.select([is_frame, main_counts > 0], [FRAME, CONTENT], BOILERPLATE)


def fit(
    forest: Forest, states: np.ndarray, steps: int = 120, penalty: float = 0.5
) -> TreeModel:
    """Maximise the L2-regularised log-likelihood of the states by gradient ascent.

    Each parameter has its own step size, which grows while its gradient keeps its sign (Rprop).
    """
    features = forest.features().astype(float)
    observed = np.eye(STATES)[states]
    has_parent = (forest.parents >= 0)[:, None]
    observed_pairs = (observed[forest.parents] * has_parent)[:, :, None] * observed[
        :, None, :
    ]
    role_one_hot = np.eye(len(KINDS))[forest.roles].T

    model = TreeModel(
        np.zeros((features.shape[1], STATES)), np.zeros((len(KINDS), STATES, STATES))
    )
    parameters = [model.weights, model.couplings]
    updates = [np.full(values.shape, 0.1) for values in parameters]
    for _ in range(steps):
        node_probs, pair_probs = model.marginals(forest, features)
        gradients = [
            features.T @ (observed - node_probs),
            np.tensordot(role_one_hot, observed_pairs - pair_probs, 1),
        ]
        for values, gradient, update in zip(parameters, gradients, updates):
            same_sign = (gradient - penalty * values) * update > 0
            update[:] = np.clip(update * np.where(same_sign, 1.2, -0.6), -0.5, 0.5)
            values += update
        model.couplings[CONTAINER_KINDS, :, BOILERPLATE] = 0
    return model


def _softmax_with_logsumexp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp over the last axis."""
    max_scores = np.maximum.reduce([scores[..., state] for state in range(STATES)])
    exp_scores = np.exp(scores - max_scores[..., None])
    totals = exp_scores @ np.ones(STATES)
    return exp_scores / totals[..., None], max_scores + np.log(totals)
