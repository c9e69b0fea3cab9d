"""A convolutional sequence classifier in NumPy, with embeddings, multiple filter widths and max pooling.

See Kim, "Convolutional Neural Networks for Sentence Classification", 2014. A sequence is a matrix with one row per
token. Each row holds the embedding indices whose vectors are summed to represent that token. Index 0 is padding.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from changelake.llm.training import sigmoid

_POSITIONS_AT_ONCE = 1 << 15
_SEQUENCES_PER_BATCH = 256


@dataclass
class ConvNet:
    """Binary CNN classifier. ``filters`` has shape (filter, tap, dimension); ``taps`` masks each filter to its width."""

    embedding: np.ndarray
    filters: np.ndarray
    taps: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def untrained(
        cls, embedding: np.ndarray, widths: Sequence[int], per_width: int, seed: int
    ) -> ConvNet:
        rng = np.random.default_rng(seed)
        taps = (np.arange(max(widths)) < np.repeat(widths, per_width)[:, None])[
            :, :, None
        ]
        fan_in = taps.sum(axis=1, keepdims=True) * embedding.shape[1]
        filters = (
            rng.normal(size=(*taps.shape[:2], embedding.shape[1]))
            * taps
            / np.sqrt(fan_in)
        )
        params = (
            embedding,
            filters,
            taps,
            np.zeros(len(taps)),
            rng.normal(0, 0.1, len(taps)),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32, copy=False) for param in params))

    def logits(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log-odds of label 1 for each full sequence, independent of the other sequences in the batch."""
        return np.concatenate(
            [
                [],
                *(
                    self._forward(batch)[-1]
                    for batch in batched(sequences, _SEQUENCES_PER_BATCH)
                ),
            ]
        )

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int,
        embedding_rate: float,
        learning_rate: float = 0.1,
        samples_per_class: int = 16,
        seed: int = 0,
    ) -> None:
        """Minimize the logistic loss with Adagrad, on mini-batches of ``samples_per_class`` sequences per label."""
        rng = np.random.default_rng(seed)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        dense_params = (self.filters, self.biases, self.weights, self.intercept)
        accumulators = [np.full_like(param, 1e-3) for param in dense_params]
        for _ in range(steps):
            batch = np.concatenate(
                [rng.choice(indices, samples_per_class) for indices in class_indices]
            )
            embedding_indices, embedding_grads, dense_grads = self.gradients(
                [sequences[index] for index in batch], labels[batch]
            )
            for param, grad, accumulator in zip(
                dense_params, dense_grads, accumulators
            ):
                accumulator += grad**2
                param -= learning_rate * grad / np.sqrt(accumulator)
            # Use plain SGD for the embeddings: Adagrad would apply its largest updates to tokens that occur only once.
            np.subtract.at(
                self.embedding, embedding_indices, embedding_rate * embedding_grads
            )

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Backpropagate the mean loss. Return the embedding indices used, their gradients and the dense gradients."""
        windows, vectors, hidden, logits = self._forward(sequences)
        logit_grads = ((sigmoid(logits) - labels) / len(labels)).astype(
            self.embedding.dtype
        )
        conv_grads = logit_grads[:, None] * self.weights * (hidden > 0)
        filter_grads = np.einsum("sf,sftd->ftd", conv_grads, vectors) * self.taps
        embedding_grads = (
            conv_grads[:, :, None, None, None] * self.filters[:, :, None, :]
        )
        return (
            windows,
            embedding_grads,
            (
                filter_grads,
                conv_grads.sum(axis=0),
                logit_grads @ hidden,
                logit_grads.sum(keepdims=True),
            ),
        )

    def _forward(self, sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        windows = np.stack(
            [self._strongest_windows(sequence) for sequence in sequences]
        )
        vectors = self._embed(windows)
        hidden = np.maximum((vectors * self.filters).sum(axis=(2, 3)) + self.biases, 0)
        return (
            windows,
            vectors,
            hidden,
            (hidden * self.weights).sum(axis=1) + self.intercept,
        )

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return self.embedding.take(np.moveaxis(indices, -1, 0), axis=0).sum(axis=0)

    def _strongest_windows(self, sequence: np.ndarray) -> np.ndarray:
        """Apply max pooling: return the token window with the highest activation for each filter."""
        num_filters, kernel_size, _ = self.filters.shape
        padding = np.zeros((kernel_size, sequence.shape[1]), sequence.dtype)
        padded = np.concatenate([padding, sequence, padding])
        running_max = np.full(num_filters, -np.inf)
        max_positions = np.zeros(num_filters, np.int64)
        for start in range(0, len(padded) - kernel_size + 1, _POSITIONS_AT_ONCE):
            vectors = self._embed(
                padded[start : start + _POSITIONS_AT_ONCE + kernel_size - 1]
            )
            windows = np.hstack(
                [
                    vectors[tap : len(vectors) - kernel_size + 1 + tap]
                    for tap in range(kernel_size)
                ]
            )
            activations = self.filters.reshape(num_filters, -1) @ windows.T
            chunk_max = activations.max(axis=1)
            max_positions = np.where(
                chunk_max > running_max,
                start + activations.argmax(axis=1),
                max_positions,
            )
            running_max = np.maximum(running_max, chunk_max)
        return padded[max_positions[:, None] + np.arange(kernel_size)]
