"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over categorical features."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from wayfold.llm.arrays import softmax
from wayfold.llm.training import Adam

_CHAIN_TOKENS = 32
_CHAINS_PER_BATCH = 128
_WEIGHT_DECAY = 2e-5


class ChainCrf(NamedTuple):
    """CRF parameters ``weights[feature, tag]`` and ``transitions[tag, next tag]``. Features have one row per template."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray | list[np.ndarray]) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores

    def gradients(self, features: np.ndarray, tags: np.ndarray) -> "ChainCrf":
        """Compute the gradient of the mean negative log-likelihood of ``tags[step, chain]`` using forward-backward."""
        emission_probs = softmax(self.emissions(features).astype(np.float64))
        transition_weights = np.exp(self.transitions)
        forward = emission_probs.copy()
        backward = np.ones_like(emission_probs)
        for step in range(1, len(tags)):
            forward[step] = _normalise(
                forward[step - 1] @ transition_weights * emission_probs[step]
            )
            backward[-step - 1] = _normalise(
                (backward[-step] * emission_probs[-step]) @ transition_weights.T
            )
        observed = np.eye(len(transition_weights))[tags]
        residuals = (_normalise(forward * backward) - observed).reshape(
            -1, len(transition_weights)
        )
        pair_marginals = _normalise(
            forward[:-1, :, :, None]
            * transition_weights
            * (emission_probs * backward)[1:, :, None, :],
            axis=(-2, -1),
        )

        weight_grads = [
            np.bincount(
                features.ravel(), np.tile(residual, len(features)), len(self.weights)
            )
            for residual in residuals.T
        ]
        transition_grads = pair_marginals.sum(axis=(0, 1)) - np.einsum(
            "sca,scb->ab", observed[:-1], observed[1:]
        )
        return ChainCrf(
            np.column_stack(weight_grads) / tags.shape[1],
            transition_grads / tags.shape[1],
        )


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    n_steps: int = 400,
    seed: int = 0,
) -> ChainCrf:
    """Fit a CRF by maximum likelihood on random subsequences of one long tagged sequence."""
    n_tags = int(tags.max()) + 1
    rng = np.random.default_rng(seed)
    model = ChainCrf(
        np.zeros((n_features, n_tags), np.float32),
        np.zeros((n_tags, n_tags), np.float32),
    )
    optimiser = Adam(model, 0.1, n_steps)
    for _ in range(n_steps):
        positions = np.arange(_CHAIN_TOKENS)[:, None] + rng.integers(
            len(tags) - _CHAIN_TOKENS, size=_CHAINS_PER_BATCH
        )
        grads = model.gradients(features[:, positions], tags[positions])
        optimiser.step(
            [grad + _WEIGHT_DECAY * param for grad, param in zip(grads, model)]
        )
    return model


class Message(NamedTuple):
    """A forward or backward message at a block boundary: each tag's ``best`` path score and ``total`` path weight."""

    best: np.ndarray
    total: np.ndarray

    @classmethod
    def certain(cls, tag: int, n_tags: int) -> "Message":
        return cls(
            np.where(np.arange(n_tags) == tag, 0.0, -np.inf), np.eye(n_tags)[tag]
        )

    @classmethod
    def indifferent(cls, n_tags: int) -> "Message":
        return cls(np.zeros(n_tags), np.ones(n_tags))


class Lattice:
    """The decoding lattice for one non-empty block of an arbitrarily long token sequence.

    A backward pass gives each block the :meth:`message_back` of the following block. A forward pass then decodes
    the blocks in order. This is equivalent to decoding the whole sequence, with only one block in memory at a time.

    The Viterbi recursion is a matrix product in the (max, +) semiring, and forward-backward is one in (+, x). Both
    use a parallel scan (pairwise up-sweep, then down-sweep), which takes a logarithmic number of array operations.
    """

    def __init__(self, emissions: np.ndarray, transitions: np.ndarray):
        scores = np.ascontiguousarray(emissions.T, np.float64)
        self._best = _build_product_tree(
            transitions[:, :, None] + scores,
            lambda a, b: (a[:, :, None] + b).max(axis=1),
        )
        weights = np.exp(transitions[:, :, None]) * np.exp(scores - scores.max(axis=0))
        self._total = _build_product_tree(
            weights,
            lambda a, b: _normalise(np.einsum("ijn,jkn->ikn", a, b), axis=(0, 1)),
        )

    def message_back(self, backward_message: Message) -> Message:
        """Propagate the backward message through this block to the tag that precedes it."""
        best = self._best[-1][:, :, 0]
        total = self._total[-1][:, :, 0]
        return Message(
            (best + backward_message.best).max(axis=1),
            _normalise(total @ backward_message.total),
        )

    def decode(
        self, forward_message: Message, backward_message: Message
    ) -> tuple[np.ndarray, np.ndarray, Message]:
        """Return the Viterbi path, ``marginals[token, tag]`` and the forward message for the next block."""
        start_tag = forward_message.best.argmax()
        end_tag = (self._best[-1][start_tag, :, 0] + backward_message.best).argmax()
        tags = _down_sweep(
            self._best, np.array([start_tag, end_tag]), _best_midpoint_tags
        )

        end_weights = _normalise(forward_message.total @ self._total[-1][:, :, 0])
        boundary_weights = np.array(
            [
                [forward_message.total, end_weights],
                [self.message_back(backward_message).total, backward_message.total],
            ]
        )
        forward, backward = _down_sweep(
            self._total, boundary_weights.transpose(0, 2, 1), _midpoint_weights
        )
        next_message = Message.certain(end_tag, len(end_weights))._replace(
            total=end_weights
        )
        return tags, _normalise(forward * backward, axis=0).T, next_message


def _build_product_tree(matrices: np.ndarray, multiply: Callable) -> list[np.ndarray]:
    """Multiply ``matrices[:, :, n]`` pairwise until one remains, and return every level from the leaves to the root."""
    levels = [matrices]
    while (length := levels[-1].shape[2]) > 1:
        operands = map(
            np.ascontiguousarray,
            (levels[-1][:, :, : length - 1 : 2], levels[-1][:, :, 1::2]),
        )
        levels.append(
            np.concatenate(
                [multiply(*operands), levels[-1][:, :, length - length % 2 :]], axis=2
            )
        )
    return levels


def _down_sweep(
    levels: list[np.ndarray], boundary_values: np.ndarray, midpoint_fn: Callable
) -> np.ndarray:
    """Compute the value after every step, given the ``boundary_values`` before the first step and after the last."""
    for matrices in reversed(levels[:-1]):
        length = matrices.shape[2]
        n_pairs = matrices.shape[2] // 2
        level_values = np.empty(
            (*boundary_values.shape[:-1], length + 1), boundary_values.dtype
        )
        level_values[..., -1], level_values[..., ::2] = (
            boundary_values[..., -1],
            boundary_values[..., : n_pairs + 1],
        )
        first = matrices[:, :, : length - 1 : 2]
        second = matrices[:, :, 1::2]
        level_values[..., 1:length:2] = midpoint_fn(
            boundary_values[..., :n_pairs],
            first,
            second,
            boundary_values[..., 1 : n_pairs + 1],
        )
        boundary_values = level_values
    return boundary_values[..., 1:]


def _best_midpoint_tags(
    left: np.ndarray, first: np.ndarray, second: np.ndarray, right: np.ndarray
) -> np.ndarray:
    pair_indices = np.arange(len(left))
    return (first[left, :, pair_indices] + second[:, right, pair_indices].T).argmax(
        axis=1
    )


def _midpoint_weights(
    left: np.ndarray, first: np.ndarray, second: np.ndarray, right: np.ndarray
) -> np.ndarray:
    messages = [
        np.einsum("in,ijn->jn", left[0], first),
        np.einsum("ijn,jn->in", second, right[1]),
    ]
    return _normalise(np.stack(messages), axis=1)


def _normalise(weights: np.ndarray, axis: int | tuple = -1) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
