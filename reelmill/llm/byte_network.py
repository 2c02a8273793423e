"""A small byte-level convolutional text classifier and its training loop, implemented in NumPy.

Each text is split into overlapping chunks. A convolution, global max pooling and a hidden layer produce one logit
per chunk. The text's probability is the sigmoid of its mean chunk logit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelmill.llm.texts import concat_aranges, lengths_to_offsets, utf8_bytes

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
PADDING, ECHO = 256, 257
REPEAT_WINDOW_BYTES = 32
CHUNKS_PER_BATCH = 1024


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split ``texts`` into overlapping chunks and return the chunks (one per row) and the chunk count per text.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = (last_start + CHUNK_STRIDE - 1) // CHUNK_STRIDE + 1
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[text_idx] + np.minimum(
        concat_aranges(counts) * CHUNK_STRIDE, last_start[text_idx]
    )
    raw = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_idx = np.flatnonzero(lengths[text_idx] < CHUNK_BYTES)
    is_text = np.arange(CHUNK_BYTES) < lengths[text_idx[short_idx], None]
    raw[short_idx] *= is_text
    chunks = _mask_repeats(raw)
    chunks[short_idx] = np.where(is_text, chunks[short_idx], PADDING)
    return chunks, counts


def _mask_repeats(raw: np.ndarray) -> np.ndarray:
    """Replace aligned 8-byte blocks that recur within ``REPEAT_WINDOW_BYTES`` with the ``ECHO`` token.

    Max pooling alone cannot distinguish a single occurrence from many.
    """
    width = CHUNK_BYTES - REPEAT_WINDOW_BYTES
    unshifted, *shifted = (
        raw[:, lag : lag + width].view(np.uint64)
        for lag in range(REPEAT_WINDOW_BYTES + 1)
    )
    chunks = raw.astype(np.uint16)
    chunks[:, :width][
        np.any([unshifted == blocks for blocks in shifted], axis=0).repeat(8, axis=1)
    ] = ECHO
    return chunks


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _segment_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (
        np.add.reduceat(values.astype(np.float64), lengths_to_offsets(counts)[:-1])
        / counts
    )


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[i, byte, f]`` is the weight of ``byte`` at kernel position ``i`` in filter ``f``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, width: int = 4, size: int = 32
    ) -> "ByteNetwork":
        """Initialise a network with random weights and a zero output layer, so it predicts 0.5 for every text."""
        filters = rng.normal(0, 0.1, (width, ECHO + 1, size))
        hidden = rng.normal(0, size**-0.5, (size, size))
        weights = filters, hidden, np.full(size, 0.1), np.zeros(size), np.zeros(1)
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def is_trained(self) -> bool:
        return bool(self.output.any())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, counts = split_into_chunks(texts)
        batches = (
            chunks[start : start + CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), CHUNKS_PER_BATCH)
        )
        logits = np.concatenate(
            [
                self._evidence(self._pooled(batch).astype(np.float64))[0]
                for batch in batches
            ]
        )
        return _sigmoid(_segment_means(logits, counts))

    def gradient(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss. ``counts`` holds the number of chunks per text."""
        width, n_symbols, size = self.filters.shape
        n_positions = CHUNK_BYTES - width + 1
        feature_maps = sum(
            table.take(chunks[:, i : i + n_positions], axis=0)
            for i, table in enumerate(self.filters)
        )
        max_positions = feature_maps.argmax(axis=1)
        pooled = np.take_along_axis(feature_maps, max_positions[:, None], axis=1)[:, 0]
        logits, activations = self._evidence(pooled)

        d_logits = np.repeat(
            (_sigmoid(_segment_means(logits, counts)) - labels) / counts / len(labels),
            counts,
        )
        d_preactivations = np.outer(d_logits, self.output) * (activations > 0)
        d_pooled = d_preactivations @ self.hidden.T
        d_filters = np.zeros((width, n_symbols * size))
        for i, d_table in enumerate(d_filters):
            flat_idx = np.take_along_axis(chunks, max_positions + i, axis=1).astype(
                np.int64
            ) * size + np.arange(size)
            np.add.at(d_table, flat_idx.ravel(), d_pooled.ravel())
        return ByteNetwork(
            d_filters.reshape(self.filters.shape),
            pooled.T @ d_preactivations,
            d_preactivations.sum(axis=0),
            d_logits @ activations,
            d_logits.sum(keepdims=True),
        )

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve and max-pool each chunk. Processing one position at a time keeps the arrays in the CPU cache."""
        columns = np.ascontiguousarray(chunks.T, np.intp)
        pooled = np.full(
            (len(chunks), self.filters.shape[2]), -np.inf, self.filters.dtype
        )
        for position in range(CHUNK_BYTES - len(self.filters) + 1):
            response = self.filters[0].take(columns[position], axis=0)
            for table, column in zip(self.filters[1:], columns[position + 1 :]):
                response += table.take(column, axis=0)
            np.maximum(pooled, response, out=pooled)
        return pooled

    def _evidence(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return activations @ self.output + self.output_bias, activations


def fit_network(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    seed: int = 0,
    steps: int = 800,
    texts_per_label: int = 12,
    chunks_per_text: int = 4,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train a network on the chunks of labelled texts, using Adam with class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    indices_by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if indices_by_label else 0):
        batch_idx = np.concatenate(
            [rng.choice(indices, texts_per_label) for indices in indices_by_label]
        )
        batch = [
            examples[i][rng.permutation(len(examples[i]))[:chunks_per_text]]
            for i in batch_idx
        ]
        grads = network.gradient(
            np.concatenate(batch),
            np.array([len(chunks) for chunks in batch]),
            labels[batch_idx],
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network
