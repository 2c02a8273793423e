"""Word- and byte-level text utilities: column expressions, and helpers for Arrow batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_OVERHEAD_BYTES = 256


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of about ``max_bytes`` of ``text`` to bound the size of per-batch arrays."""
    for batch in batches:
        for start, stop in split_ranges_by_bytes(batch["text"], max_bytes):
            yield batch.slice(start, stop - start)


def split_ranges_by_weight(
    weights: np.ndarray, max_weight: int
) -> list[tuple[int, int]]:
    """Split ``weights`` into (start, stop) ranges, each totalling at most ``max_weight`` excluding its first item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // max_weight, prepend=-1)
    )
    return list(pairwise([*starts.tolist(), len(weights)]))


def split_ranges_by_bytes(texts: pa.Array, max_bytes: int) -> list[tuple[int, int]]:
    return split_ranges_by_weight(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, lowercasing only A-Z."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    return filter_lists(parts, pc.binary_length(parts.flatten()).to_numpy() > 0)


def filter_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the elements of ``lists`` by a boolean ``mask`` over the flattened values."""
    indices = np.flatnonzero(mask)
    if len(indices) == len(mask):
        return lists
    return pa.ListArray.from_arrays(
        np.searchsorted(indices, list_offsets(lists)), lists.flatten().take(indices)
    )


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each of ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_indices(values: pa.Array, targets: pa.Array) -> np.ndarray:
    """Return the index in ``values`` of each of the distinct ``targets``, or -1. Only ``targets`` gets a hash table."""
    target_indices = pc.index_in(values, value_set=targets).fill_null(-1).to_numpy()
    matched = np.flatnonzero(target_indices >= 0)
    positions = np.full(len(targets), -1)
    positions[target_indices[matched]] = matched
    return positions
