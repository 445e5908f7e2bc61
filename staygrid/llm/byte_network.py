"""A small byte-level CNN: embedding, filters of several widths, max pooling and softmax."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 4, 5)
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_BATCH_SIZE = 96


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _width_mask(num_filters: int) -> np.ndarray:
    """Return a mask that zeroes filter padding. Filters are padded to one width so a single matmul applies them all."""
    widths = np.resize(FILTER_WIDTHS, num_filters)
    return (
        np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < widths
    ).astype(np.float32)


class ByteCNN(NamedTuple):
    """Weights of the byte-level CNN. Inputs are byte matrices with one window per row."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams and feature maps, both indexed by position and window."""
        padded = np.pad(
            windows.T, ((0, _MAX_FILTER_WIDTH - 1), (0, 0)), constant_values=ord(" ")
        )
        ngrams = sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=0)
        feature_maps = (
            self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
            @ self.filters
        )
        return ngrams, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        return pooled, _softmax(pooled @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        result = np.empty((len(windows), len(self.output_bias)), self.output.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            result[start : start + _BATCH_SIZE] = self._classify(
                self._convolve(windows[start : start + _BATCH_SIZE])[1]
            )[1]
        return result

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteCNN:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        ngrams, feature_maps = self._convolve(windows)
        pooled, logit_grads = self._classify(feature_maps)
        rows = np.arange(len(windows))
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = (logit_grads @ self.output.T) * (pooled > 0)

        max_ngrams = ngrams[feature_maps.argmax(axis=0), rows[:, None]]
        slots = np.arange(max_ngrams[0].size).reshape(max_ngrams[0].shape)
        byte_grads = np.bincount(
            (max_ngrams + 256 * slots).ravel(),
            pooled_grads.repeat(_MAX_FILTER_WIDTH),
            256 * slots.size,
        )
        byte_grads = byte_grads.reshape(-1, 256).astype(self.embedding.dtype)
        return ByteCNN(
            embedding=byte_grads.T @ self.filters.T.reshape(-1, EMBEDDING_SIZE),
            filters=(byte_grads @ self.embedding).reshape(len(slots), -1).T
            * _width_mask(len(slots)),
            filter_bias=pooled_grads.sum(axis=0),
            output=pooled.T @ logit_grads,
            output_bias=logit_grads.sum(axis=0),
        )


def train_network(
    windows: np.ndarray, labels: np.ndarray, num_filters: int, steps: int, seed: int = 0
) -> ByteCNN:
    """Train a network with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_classes = labels.max() + 1

    def init_weights(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    network = ByteCNN(
        embedding=init_weights(256, EMBEDDING_SIZE, scale=0.3),
        filters=init_weights(_MAX_FILTER_WIDTH * EMBEDDING_SIZE, num_filters, scale=0.2)
        * _width_mask(num_filters),
        filter_bias=np.zeros(num_filters, np.float32),
        output=init_weights(num_filters, num_classes, scale=0.1),
        output_bias=np.zeros(num_classes, np.float32),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_BATCH_SIZE)
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        grads = network.gradients(windows[batch], labels[batch])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
