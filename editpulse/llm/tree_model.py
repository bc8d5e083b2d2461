"""A tree-structured conditional random field, with exact sum-product inference and training.

Each node takes one of a few states. Its features define a unary potential per state, and a table of
pairwise potentials links it to its parent. Messages pass from the leaves up and then down again,
vectorized over each depth of the whole forest. All potentials and messages are in log space.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees stored as per-node arrays: parent index (arbitrary for roots), depth and features."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @classmethod
    def joined(cls, forests: Sequence["Forest"]) -> "Forest":
        """Concatenate several forests, offsetting their parent indices."""
        offsets = np.cumsum([0, *(len(forest.parents) for forest in forests)])
        return cls(
            np.concatenate(
                [forest.parents + offset for forest, offset in zip(forests, offsets)]
            ),
            np.concatenate([forest.depths for forest in forests]),
            np.concatenate([forest.features for forest in forests]),
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        by_depth = np.argsort(self.depths, kind="stable")
        return np.split(by_depth, np.flatnonzero(np.diff(self.depths[by_depth])) + 1)[
            1:
        ]


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: ``weights[feature, state]`` and ``transitions[parent_state, child_state]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state probabilities and the expected count of each transition."""
        inside = forest.features @ self.weights
        messages = np.zeros_like(inside)
        for nodes in reversed(forest.levels):
            messages[nodes] = _logsumexp(self.transitions + inside[nodes, None, :])
            np.add.at(inside, forest.parents[nodes], messages[nodes])

        beliefs = np.exp(inside - _logsumexp(inside)[:, None])
        expected_counts = np.zeros_like(self.transitions)
        for nodes in forest.levels:
            conditional = np.exp(
                self.transitions + inside[nodes, None, :] - messages[nodes, :, None]
            )
            joint = beliefs[forest.parents[nodes], :, None] * conditional
            beliefs[nodes] = joint.sum(axis=1)
            expected_counts += joint.sum(axis=0)
        return beliefs, expected_counts

    def trained(
        self,
        forest: Forest,
        states: np.ndarray,
        l2_penalty: float = 10.0,
        steps: int = 60,
    ) -> "TreeModel":
        """Return a new model fitted to ``states``, with a Gaussian prior centered on this model.

        ``l2_penalty`` is the prior's precision. Weights of unseen features are left unchanged.
        """
        observed = np.eye(len(self.transitions))[states]
        is_child = forest.depths > 0
        counts = observed[forest.parents[is_child]].T @ observed[is_child]
        prior = np.vstack([self.weights, self.transitions])
        params = prior.copy()
        grad_sq_sum = np.ones_like(prior)
        model = self
        for _ in range(steps):
            beliefs, expected_counts = model.marginals(forest)
            grad = np.vstack(
                [forest.features.T @ (observed - beliefs), counts - expected_counts]
            )
            grad -= l2_penalty * (params - prior)
            grad_sq_sum += grad**2
            params = params + grad / np.maximum(2 * np.sqrt(grad_sq_sum), l2_penalty)
            model = TreeModel(*np.split(params, [len(self.weights)]))
        return model


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_values = values.max(axis=-1)
    return max_values + np.log(np.exp(values - max_values[..., None]).sum(axis=-1))
