"""A binary linear-chain conditional random field (CRF), vectorized over a batch of chains.

Each item has named binary features and a link kind that selects the transition weights from the previous item.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LABELS = 2


class Item(NamedTuple):
    features: Sequence[str]
    link: int


class _Lattice:
    """The flattened items of all chains. ``steps`` groups item indices by chain position, from the second onward."""

    def __init__(self, chains: Sequence[Sequence[Item]], feature_ids: dict[str, int]):
        items = [item for chain in chains for item in chain]
        unknown_id = len(feature_ids)
        self.size = len(items)
        self.feature = np.array(
            [
                feature_ids.get(name, unknown_id)
                for item in items
                for name in item.features
            ],
            np.intp,
        )
        self.owner = np.repeat(
            np.arange(self.size),
            np.array([len(item.features) for item in items], np.intp),
        )
        self.link = np.array([item.link for item in items], np.intp)
        positions = np.array(
            [position for chain in chains for position in range(len(chain))], np.intp
        )
        self.steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self.owner, column[self.feature], self.size)
                for column in weights.T
            ]
        )


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. ``weights`` is indexed by feature and label, with a final zero row for unknown features.

    ``transitions`` is indexed by link kind, previous label and current label.
    """

    numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, chains: Sequence[Sequence[Item]]) -> np.ndarray:
        """Return the most likely labels as a flat array, using the Viterbi algorithm. Ties resolve to label 0."""
        lattice = _Lattice(chains, self.numbers)
        best_scores = lattice.scores(self.weights)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for step in lattice.steps:
            path_scores = (
                best_scores[step - 1, :, None] + self.transitions[lattice.link[step]]
            )
            best_scores[step] += path_scores.max(axis=1)
            backpointers[step] = path_scores.argmax(axis=1)
        labels = best_scores.argmax(axis=1)
        for step in reversed(lattice.steps):
            labels[step - 1] = backpointers[step, labels[step]]
        return labels


def train_chains(
    chains: Sequence[Sequence[Item]],
    labels: Sequence[int],
    link_kinds: int,
    penalty: float = 0.3,
    num_steps: int = 150,
) -> ChainModel:
    """Fit a CRF with Adam, maximizing the log-likelihood of the flattened ``labels`` minus an L2 ``penalty``."""
    feature_names = sorted(
        {name for chain in chains for item in chain for name in item.features}
    )
    parameters = np.zeros((len(feature_names) + 1 + link_kinds * _LABELS, _LABELS))
    weights, transitions = np.split(parameters, [len(feature_names) + 1])
    feature_ids = {name: feature_id for feature_id, name in enumerate(feature_names)}
    model = ChainModel(
        feature_ids, weights, transitions.reshape(link_kinds, _LABELS, _LABELS)
    )
    lattice = _Lattice(chains, feature_ids)
    targets = np.eye(_LABELS)[np.array(labels, np.intp)]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, num_steps + 1):
        gradient = _gradient(model, lattice, targets) + penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        lr = 0.2 * (1 - step / (num_steps + 1))
        parameters -= (
            lr
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
    return model


def _gradient(model: ChainModel, lattice: _Lattice, targets: np.ndarray) -> np.ndarray:
    """Compute expected minus observed counts with forward-backward, stacked as weights followed by transitions."""
    scores = lattice.scores(model.weights)
    forward = scores.copy()
    backward = np.zeros_like(scores)
    transition_grad = np.zeros_like(model.transitions)
    for step in lattice.steps:
        forward[step] += np.logaddexp.reduce(
            forward[step - 1, :, None] + model.transitions[lattice.link[step]], axis=1
        )
    for step in reversed(lattice.steps):
        suffix_scores = (
            model.transitions[lattice.link[step]]
            + (scores[step] + backward[step])[:, None, :]
        )
        backward[step - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
        expected = _softmax(forward[step - 1, :, None] + suffix_scores, (1, 2))
        np.add.at(
            transition_grad,
            lattice.link[step],
            expected - targets[step - 1, :, None] * targets[step, None, :],
        )
    errors = _softmax(forward + backward, 1) - targets
    weight_grad = [
        np.bincount(lattice.feature, column[lattice.owner], len(model.weights))
        for column in errors.T
    ]
    return np.vstack(
        [np.column_stack(weight_grad), transition_grad.reshape(-1, _LABELS)]
    )


def _softmax(logits: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)
