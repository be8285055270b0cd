"""A small neural network that predicts a masked token from the tokens on both sides of it."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Layers(NamedTuple):
    """Views into one flat parameter vector. The last embedding is for the padding token at text boundaries."""

    embeddings: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray


def _log_softmax(
    weights: np.ndarray, states: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return log P(target) for each hidden state."""
    logits = weights @ states.T
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(states))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _softmax_gradients(
    weights: np.ndarray, states: np.ndarray, targets: np.ndarray, grads: np.ndarray
) -> np.ndarray:
    """Return the gradient of -log P(target) with respect to ``states``, and add the weight gradient to ``grads``."""
    errors = weights @ states.T
    errors -= np.maximum.reduce(errors)
    np.exp(errors, out=errors)
    errors /= np.add.reduce(errors)
    errors[targets, np.arange(len(states))] -= 1
    grads += errors @ states
    return errors.T @ weights


def _class_and_offset(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    classes = np.sqrt(tokens).astype(int)
    return classes, tokens - classes**2


def _runs_by_class(classes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield the row slice and the class's token id slice for each consecutive run of the same class."""
    bounds = [0, *(np.flatnonzero(np.diff(classes)) + 1).tolist(), len(classes)]
    for (start, stop), class_id in zip(pairwise(bounds), classes[bounds[:-1]].tolist()):
        yield slice(start, stop), slice(class_id**2, (class_id + 1) ** 2)


@dataclass(frozen=True)
class WindowNetwork:
    """A network with embeddings for ``radius`` context tokens on each side, one tanh layer and a two-level softmax.

    Token ids must be assigned in descending order of frequency. Class c holds the ids in [c ** 2, (c + 1) ** 2), so
    prediction cost scales with the square root of the vocabulary size and is lower for frequent tokens. Hidden unit 0
    is fixed at 1 and acts as the bias unit.
    """

    n_tokens: int
    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.n_tokens + 1, self.embedding_size),
            (2 * self.radius * self.embedding_size, self.hidden_size),
            (math.isqrt(self.n_tokens - 1) + 1, self.hidden_size),
            (self.n_tokens, self.hidden_size),
        ]

    def layers(self, parameters: np.ndarray) -> Layers:
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self._shapes()])[:-1]
        )
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        )

    def initial_parameters(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return small random weights, with biases initialised to the smoothed unigram distribution."""
        size = sum(math.prod(shape) for shape in self._shapes())
        parameters = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        layers = self.layers(parameters)
        smoothed_counts = counts + 0.5
        layers.tokens[:, 0] = np.log(smoothed_counts)
        layers.classes[:, 0] = np.log(
            np.bincount(_class_and_offset(np.arange(self.n_tokens))[0], smoothed_counts)
        )
        return parameters

    def pad(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad the texts so no context window spans two of them. Return the padded array and each token's position."""
        positions = np.arange(len(tokens)) + self.radius * np.repeat(
            np.arange(1, len(offsets)), np.diff(offsets)
        )
        padded = np.full(
            len(tokens) + self.radius * len(offsets), self.n_tokens, np.int32
        )
        padded[positions] = tokens
        return padded, positions

    def _read_windows(
        self, layers: Layers, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the context tokens, their concatenated embeddings and the hidden state for each position."""
        windows = padded[
            positions[:, None]
            + np.delete(np.arange(-self.radius, self.radius + 1), self.radius)
        ]
        inputs = layers.embeddings.take(windows, axis=0).reshape(len(positions), -1)
        states = np.tanh(inputs @ layers.hidden)
        states[:, 0] = 1
        return windows, inputs, states

    def log_probabilities(
        self, parameters: np.ndarray, padded: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return log P(token | context) at ``positions``, which should be sorted by token id."""
        layers, (classes, offsets) = self.layers(parameters), _class_and_offset(
            padded[positions]
        )
        _, _, states = self._read_windows(layers, padded, positions)
        log_probs = _log_softmax(layers.classes, states, classes)
        for rows, ids in _runs_by_class(classes):
            log_probs[rows] += _log_softmax(
                layers.tokens[ids], states[rows], offsets[rows]
            )
        return log_probs

    def add_gradient(
        self,
        parameters: np.ndarray,
        padded: np.ndarray,
        positions: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Add the gradient of the summed negative log-likelihood to ``out``, a vector shaped like ``parameters``."""
        layers, grads, (classes, offsets) = (
            self.layers(parameters),
            self.layers(out),
            _class_and_offset(padded[positions]),
        )
        windows, inputs, states = self._read_windows(layers, padded, positions)
        state_grads = _softmax_gradients(layers.classes, states, classes, grads.classes)
        for rows, ids in _runs_by_class(classes):
            state_grads[rows] += _softmax_gradients(
                layers.tokens[ids], states[rows], offsets[rows], grads.tokens[ids]
            )
        state_grads *= 1 - states * states
        grads.hidden[:] += inputs.T @ state_grads
        flat_indices = (
            windows[..., None] * self.embedding_size + np.arange(self.embedding_size)
        ).ravel()
        np.add.at(
            grads.embeddings.reshape(-1),
            flat_indices,
            (state_grads @ layers.hidden.T).ravel(),
        )


class Adagrad:
    """In-place gradient descent with per-parameter learning rates, so rare tokens are learned from few examples."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self.parameters = parameters.copy()
        self.gradient = np.zeros_like(parameters)
        self._squares = np.full_like(parameters, 1e-3)
        self._scratch = np.empty_like(parameters)
        self._learning_rate = learning_rate

    def step(self) -> None:
        """Update the parameters from ``gradient``, then reset it to zero."""
        self._squares += np.square(self.gradient, out=self._scratch)
        self.gradient /= np.sqrt(self._squares, out=self._scratch)
        self.gradient *= self._learning_rate
        self.parameters -= self.gradient
        self.gradient.fill(0)
