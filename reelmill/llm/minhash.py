"""Eight-bit MinHash signatures of shingle sets, and multi-index hash keys for finding near-duplicate candidates.

A signature is split into chunks. If two signatures differ in fewer than ``chunks * (chunk_errors + 1)`` symbols, then
by the pigeonhole principle some chunk differs in at most ``chunk_errors``. Each chunk is therefore indexed once for
every combination of error positions, with the symbols at those positions masked out. See Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012), and Li and König, "b-Bit Minwise Hashing" (2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.texts import (
    concat_aranges,
    list_offsets,
    split_lowercase_words,
    lengths_to_offsets,
    split_batches_by_bytes,
    text_or_empty,
)

PARITY_WORDS = 16
TABLE_BITS = 12
SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_digest": pa.binary(),
        "n_shingles": pa.int64(),
        "signature": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
    }
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _ODD_MULTIPLIER
    return hashes ^ hashes >> np.uint64(29)


def _to_int64_lists(rows: np.ndarray) -> pa.ListArray:
    """Reinterpret each row of bytes as a list of 64-bit words."""
    words = rows.reshape(len(rows), -1).view("<i8")
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * words.shape[1], words.ravel()
    )


class Sketches(NamedTuple):
    """A task-local batch of sketches, with one row per document."""

    n_shingles: np.ndarray
    signature: np.ndarray
    parity: np.ndarray

    @classmethod
    def of(cls, structs: pa.StructArray) -> "Sketches":
        sizes, *list_fields = map(structs.field, cls._fields)
        uint64_arrays = (
            words.flatten().to_numpy().view(np.uint64) for words in list_fields
        )
        return cls(
            sizes.to_numpy(),
            *(words.reshape(len(structs), -1) for words in uint64_arrays),
        )


@dataclass(frozen=True)
class MinHash:
    """MinHash index that matches documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    The default index finds every pair that differs in at most 41 of 126 symbols. A pair exceeds that distance with
    probability 0.0003 at exactly 80% similarity and 0.0000001 at 85%. A lower ``percent`` needs shorter chunks.
    """

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 21
    chunk_symbols: int = 6
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and 0 <= self.chunk_errors < self.chunk_symbols < 8
        ):
            raise ValueError(f"no such index: {self}")
        if self.chunks * len(self._masks) > 1 << TABLE_BITS:
            raise ValueError(f"{self} needs too many keys per document")
        n_symbols = self.chunks * self.chunk_symbols
        p_mismatch = 1 - self.percent / 100
        if (
            self.max_distance
            < n_symbols * p_mismatch
            + 3 * (n_symbols * p_mismatch * (1 - p_mismatch)) ** 0.5
        ):
            raise ValueError(
                f"{self} would miss many links; use shorter chunks or allow more errors"
            )

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def _masks(self) -> list[int]:
        masked_positions = combinations(range(self.chunk_symbols), self.chunk_errors)
        return [
            ~sum(0xFF << 8 * position for position in positions)
            for positions in masked_positions
        ]

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a UTF-8 text. A non-empty text with too few words gives one short shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def links(self, left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Return one ``SKETCH_SCHEMA`` row per document. Each shingle flips the ``parity`` bit it hashes to."""

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                hashes, sizes = self._hashed_sets(batch["text"])
                digests = [
                    xxhash.xxh3_128_digest(text)
                    for text in batch["text"].cast(pa.large_binary()).to_pylist()
                ]
                arrays = _to_int64_lists(
                    self._signatures(hashes, sizes)
                ), _to_int64_lists(self._parities(hashes, sizes))
                yield pa.record_batch(
                    [batch["doc_id"], digests, sizes, *arrays], schema=SKETCH_SCHEMA
                )

        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        return texts.mapInArrow(compute_sketches, from_arrow_schema(SKETCH_SCHEMA))

    def keys(self, sketches: DataFrame) -> DataFrame:
        """Return (doc_id, key) rows. Signatures within ``max_distance`` are guaranteed to share a key.

        The lowest ``TABLE_BITS`` bits of a key identify its hash table, i.e. its combination of chunk and mask.
        """
        chunks = sketches.select(
            "doc_id", F.posexplode("signature").alias("chunk_no", "chunk")
        )
        chunk_masks = chunks.select(
            "*",
            F.posexplode(F.lit(self._masks).cast("array<long>")).alias(
                "mask_no", "mask"
            ),
        )
        table_id = F.col("chunk_no") * len(self._masks) + F.col("mask_no")
        key = (
            F.shiftleft(
                F.xxhash64(F.col("chunk").bitwiseAND(F.col("mask"))), TABLE_BITS
            )
            + table_id
        )
        return chunk_masks.select("doc_id", key.alias("key"))

    def first_tables(
        self, sketches: Sketches, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the first hash table in which each pair of ``sketches`` rows collides, or -1 for non-candidates.

        Candidates are within ``max_distance`` and pass the size and parity filters. Both the size difference and the
        Hamming distance between parities are lower bounds on the size of the shingle sets' symmetric difference.
        """
        sizes, signatures, parities = sketches
        max_diff = (
            (sizes[left] + sizes[right]) * (100 - self.percent) // (100 + self.percent)
        )
        pairs = np.flatnonzero(np.abs(sizes[left] - sizes[right]) <= max_diff)
        pairs = pairs[
            np.bitwise_count(parities[left[pairs]] ^ parities[right[pairs]]).sum(axis=1)
            <= max_diff[pairs]
        ]

        is_mismatch = (signatures[left[pairs]] ^ signatures[right[pairs]]).view(
            np.uint8
        ) != 0
        chunk_diffs = is_mismatch.view("<i8")
        errors = np.bitwise_count(chunk_diffs)
        chunk_no = (errors <= self.chunk_errors).argmax(axis=1)
        mask_no = (
            chunk_diffs[np.arange(len(pairs)), chunk_no, None] & self._masks == 0
        ).argmax(axis=1)
        table_ids = np.full(len(left), -1)
        table_ids[pairs] = np.where(
            errors.sum(axis=1) <= self.max_distance,
            chunk_no * len(self._masks) + mask_no,
            -1,
        )
        return table_ids

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, concatenated, and the number of hashes per text."""
        word_lists = split_lowercase_words(texts)
        words = word_lists.flatten().dictionary_encode()
        offsets = list_offsets(word_lists)
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]
        n_words = np.diff(offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = np.repeat(offsets[:-1], counts) + concat_aranges(counts)
        stops = np.repeat(offsets[1:], counts)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            hashes = _mix_hash_bits(
                hashes
                + word_hashes.take(starts + i, mode="clip") * (starts + i < stops)
            )
        bounds = lengths_to_offsets(counts)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        return hashes[is_first[:-1]], np.diff(lengths_to_offsets(is_first[:-1])[bounds])

    def _signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute signatures with one byte per symbol, padding each chunk to eight bytes."""
        rng = np.random.default_rng(self.seed)
        signatures = np.zeros((len(sizes), self.chunks, 8), np.uint8)
        multipliers = (
            rng.integers(
                1 << 32, size=(self.chunks, self.chunk_symbols), dtype=np.uint32
            )
            | 1
        )
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        short_hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        for (chunk, position), multiplier in np.ndenumerate(multipliers):
            min_hashes = np.minimum.reduceat(short_hashes * multiplier, starts)
            signatures[non_empty, chunk, position] = _mix_hash_bits(
                min_hashes
            ) >> np.uint64(56)
        return signatures

    @staticmethod
    def _parities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        bits = 64 * PARITY_WORDS
        counts = np.zeros(len(sizes) * bits, np.uint8)
        np.add.at(
            counts,
            np.repeat(np.arange(len(sizes)) * bits, sizes)
            + (hashes % bits).astype(int),
            np.uint8(1),
        )
        return np.packbits(counts & 1).reshape(len(sizes), -1)
