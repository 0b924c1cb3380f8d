"""A small convolutional network that classifies fixed-length windows of bytes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Token id used to pad a window past the end of its text.
PADDING_ID = 256

_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.99


@dataclass
class ByteCNN:
    """A CNN with byte embeddings, multi-width filters, global max pooling and a softmax output.

    All filters share one matrix, sized for the widest, so a single matrix product applies them all.
    ``reach`` is a mask that is 0 where a row of that matrix lies beyond a filter's own width.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    reach: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embed_dim: int,
        seed: int,
    ) -> ByteCNN:
        """Create a randomly initialised model with ``filters_per_width`` filters of each width."""
        rng = np.random.default_rng(seed)
        fan_in = np.repeat(widths, filters_per_width) * embed_dim
        filter_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = (
            rng.normal(size=(PADDING_ID + 1, embed_dim)),
            rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
            np.zeros(num_classes),
            filter_mask,
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window, using batches that fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            self._convolve(windows[batch])[1].max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def train(
        self, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> None:
        """Minimise cross-entropy with Adam, using class-balanced sampling.

        About a quarter of the windows are randomly truncated so the model also learns short texts.
        """
        rng = np.random.default_rng(seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(windows), (steps, _BATCH_SIZE), p=sample_weights / sample_weights.sum()
        )
        params = (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        window_length = windows.shape[1]
        for step, batch in enumerate(batches, 1):
            keep_mask = np.arange(window_length) < rng.integers(
                4, 4 * window_length, (_BATCH_SIZE, 1)
            )
            gradients = self.gradients(
                np.where(keep_mask, windows[batch], PADDING_ID), labels[batch]
            )
            step_size = _LEARNING_RATE * (1 - (step - 1) / steps)
            step_size *= (1 - _VARIANCE_DECAY**step) ** 0.5 / (
                1 - _MOMENTUM_DECAY**step
            )
            for param, gradient, (momentum, variance) in zip(
                params, gradients, moments
            ):
                momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum)
                variance += (1 - _VARIANCE_DECAY) * (gradient**2 - variance)
                param -= step_size * momentum / (np.sqrt(variance) + 1e-6)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy for each weight array, in field order."""
        patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, 0)[0]
        )
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_features = np.zeros_like(feature_maps)
        np.put_along_axis(grad_features, max_indices, grad_pooled[None], 0)
        grad_features = grad_features.reshape(len(patches), -1)
        grad_channels = (
            (grad_features @ self.filters.T).reshape(-1, self.embedding.shape[1]).T
        )
        token_ids = self._neighbourhoods(windows).ravel()
        grad_embedding = [
            np.bincount(token_ids, channel, PADDING_ID + 1) for channel in grad_channels
        ]
        return (
            np.stack(grad_embedding, axis=1),
            patches.T @ grad_features * self.reach,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _neighbourhoods(self, windows: np.ndarray) -> np.ndarray:
        """Return the token ids covered by the widest filter, indexed by position and window."""
        return sliding_window_view(
            windows.T, len(self.filters) // self.embedding.shape[1], axis=0
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        token_ids = self._neighbourhoods(windows)
        patches = self.embedding.take(token_ids, axis=0).reshape(-1, len(self.filters))
        return patches, (patches @ self.filters).reshape(*token_ids.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
