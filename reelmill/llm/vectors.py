"""Executor-side embedding utilities: matrix conversion, reproducible dot products and fast random rotations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.llm.texts import list_offsets


def is_finite_nonzero_vector(column: str = "embedding") -> Column:
    """Return a predicate that rejects null, empty and zero vectors, and those with a null, NaN or infinite component."""
    min_value = F.array_min(column)
    max_value = F.array_max(column)
    is_finite = (
        (min_value > float("-inf"))
        & (max_value < float("inf"))
        & ~F.exists(column, F.isnull)
    )
    return F.coalesce(is_finite & ((min_value != 0) | (max_value != 0)), F.lit(False))


def padded_width(dimensions: int) -> int:
    """Round ``dimensions`` up to a power of two, as required by the Hadamard transform."""
    return 1 << max(dimensions - 1, 0).bit_length()


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert ``vectors`` to a float64 matrix with one row per vector, zero-padded to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(list_offsets(vectors))[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially because matmul rounding can vary across machines."""
    return np.cumsum(left * right, axis=1)[:, -1]


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by a power of two to avoid overflow and underflow when squaring."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(rowwise_dot(matrix, matrix))[:, None]


def apply_random_rotation(matrix: np.ndarray, *seed: int) -> np.ndarray:
    """Rotate each row using three rounds of pseudo-random sign flips and a fast Walsh-Hadamard transform."""
    columns, (n_rows, width) = matrix.T.copy(), matrix.shape
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, width, 1)):
        columns *= signs / np.sqrt(width)
        for level in range(width.bit_length() - 1):
            upper, lower = columns.reshape(
                width >> level + 1, 2, n_rows << level
            ).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return columns.T
