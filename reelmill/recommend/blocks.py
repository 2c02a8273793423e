"""Partition ratings once before training, so that each ALS half-step shuffles only factor vectors.

Ratings are partitioned into *blocks* twice, by user and by movie. One task processes the blocks of a *shard*
sequentially. Each vector is sent once to each shard that needs it. The block count grows with the data, but shards
are added only when the existing ones are full, so shuffle volume per rating stays constant.

A block always sends a shard the same entities' vectors, sorted by id. Each rating stores the source block of its
other-side vector and that vector's ``slot`` in the message, so ids are never shuffled or looked up.

For a *popular* movie, its raters' vectors are much larger than its normal equations. Its ratings are therefore
colocated with blocks that already receive those user vectors, and partial sums of its equations are shuffled instead.
"""

import math
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import hash_salt
from reelmill.sources.schemas import RATING_KEY, USER_MOVIE_KEY
from reelmill.sources.workspace import create_local_df

MIN_RATINGS_PER_BLOCK = 50_000
MAX_RATINGS_PER_BLOCK = 1_000_000
MAX_BLOCKS_PER_SHARD = 32
SAMPLES_PER_BLOCK = 400
# Each block sends each shard a partial sum of a popular movie's equations; it takes this many ratings to amortise one.
RATINGS_PER_PARTIAL_SUM = 200
SHUFFLE_BATCH_ROWS = 400_000
RECEIVED_BYTES_IN_MEMORY = 8 << 20
BYTES_PER_CHUNK = 64 << 10

EXAMPLE_DTYPE = np.dtype(
    [
        ("entity", "<i8"),
        ("other", "<i8"),
        ("other_block", "<i4"),
        ("slot", "<i4"),
        ("rating", "<f8"),
    ]
)
DELTA_ENCODABLE_FIELDS = ("entity", "other", "slot")
# ``part`` is the fraction of an entity's ratings that the block holds, which is below 1 only for a split entity.
ENTITY_DTYPE = np.dtype([("id", "<i8"), ("n_ratings", "<i4"), ("part", "<f8")])


def compress_array(values: np.ndarray) -> bytes:
    """Losslessly compress ``values``, first grouping bytes of equal significance to improve the compression ratio."""
    planes = np.ascontiguousarray(
        values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    )
    return values.nbytes.to_bytes(8) + pa.compress(planes.ravel(), "zstd", asbytes=True)


def decompress_array(data: bytes, dtype: np.dtype | type) -> np.ndarray:
    decompressed = pa.decompress(
        memoryview(data)[8:], int.from_bytes(data[:8]), "zstd", asbytes=True
    )
    planes = np.frombuffer(decompressed, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    # NumPy copies along the last axis, which is slow when that axis is very short.
    interleaved = (
        np.stack(list(planes), axis=1)
        if len(planes) <= 8
        else np.ascontiguousarray(planes.T)
    )
    return interleaved.ravel().view(dtype)


class SpillableBuffer:
    """Append-only buffer for the values sent to one shard.

    The buffer grows with the shard's rating count, so above ``RECEIVED_BYTES_IN_MEMORY`` it spills to an anonymous
    temporary file. The file is memory-mapped, letting the operating system page it in and out as memory allows.
    """

    def __init__(self, dtype: type) -> None:
        self._dtype = dtype
        self._length = 0
        self._held = bytearray()
        self._file = None

    def add(self, data: bytes) -> int:
        """Decompress and append an array, and return the offset of its first value."""
        values = decompress_array(data, self._dtype)
        start = self._length
        self._length += len(values)
        self._held += values.data
        if self._file or len(self._held) > RECEIVED_BYTES_IN_MEMORY:
            self._file = self._file or tempfile.TemporaryFile()
            self._file.write(self._held)
            self._held = bytearray()
        return start

    def numbers(self) -> np.ndarray:
        """Return all buffered values as a writable array. Nothing can be added afterwards."""
        if not self._file:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r+"))


@dataclass(frozen=True)
class Block:
    """Compressed arrays for one block: ``entities`` by ascending rating count, and per-rating values in that order.

    ``routes`` holds, for each shard, the indices of the entities whose vectors it needs. Only movie blocks store the
    other-side ids in ``others``, which the first half-step uses to initialise its vectors.
    """

    number: int
    entities: bytes
    routes: list[bytes]
    senders: bytes
    slots: bytes
    ratings: bytes
    others: bytes | None


class BlockLayout:
    """User and movie rating blocks. ``shards[side]`` holds (shard number, ``Block``) pairs, partitioned by shard.

    ``split[side]`` maps each entity too large for one block to its rating count. ``in_parts[side]`` does the same for
    all entities that may span multiple blocks, including popular movies.

    Shards are RDDs because Spark reuses an RDD's shuffle output across jobs, but a DataFrame's only within one query.
    """

    def __init__(
        self, ratings: DataFrame, ratings_per_block: int | None = None
    ) -> None:
        n_ratings = ratings.count()
        n_cores = ratings.sparkSession.sparkContext.defaultParallelism
        ratings_per_core = math.ceil(n_ratings / n_cores)
        block_size = ratings_per_block or min(
            max(ratings_per_core, MIN_RATINGS_PER_BLOCK), MAX_RATINGS_PER_BLOCK
        )
        min_blocks = max(1, math.ceil(n_ratings / block_size))
        self.n_shards = min(
            min_blocks,
            n_cores * math.ceil(min_blocks / (n_cores * MAX_BLOCKS_PER_SHARD)),
        )
        self.n_blocks = n_blocks = self.n_shards * math.ceil(min_blocks / self.n_shards)

        skew_threshold = min(
            block_size, RATINGS_PER_PARTIAL_SUM * n_blocks * self.n_shards
        )
        heavy_hitters = (
            _find_heavy_hitters(skew_threshold, ratings, block_size).collect()
            if n_blocks > 1
            else []
        )
        counts = {
            side: {
                entity: n
                for entity_side, entity, n in heavy_hitters
                if entity_side == side
            }
            for side in USER_MOVIE_KEY
        }
        self.split = {
            side: {entity: n for entity, n in counts[side].items() if n > block_size}
            for side in USER_MOVIE_KEY
        }
        self.in_parts = {
            "user_id": self.split["user_id"],
            "movie_id": counts["movie_id"],
        }

        examples = _assign_blocks(ratings, self.split, block_size, n_blocks)
        partitioned = examples.mapInArrow(
            _partition_by_user, "block int, examples binary"
        ).rdd.partitionBy(n_blocks)
        self.shards: dict[str, RDD] = {}
        for side in ("movie_id", "user_id"):
            with_others = side == "movie_id"
            popular = list(self.in_parts[side]) if side == "movie_id" else []
            partitioned = partitioned.mapPartitionsWithIndex(
                partial(_transpose_block, n_blocks, self.n_shards, popular, with_others)
            )
            partitioned = partitioned.partitionBy(n_blocks)
            blocks = partitioned.mapPartitionsWithIndex(
                partial(_build_block, self.n_shards, self.in_parts[side], with_others)
            )
            self.shards[side] = blocks.partitionBy(self.n_shards)

    def delivered(self, parcels: RDD, side: str) -> RDD:
        """Return an RDD with each shard's incoming messages from ``parcels``, followed by its blocks."""
        return prepend_messages(parcels, self.shards[side])


def prepend_messages(parcels: RDD, shards: RDD) -> RDD:
    """Prepend the messages in ``parcels`` to their target partitions of ``shards``, using a co-partitioned union."""
    chunks = parcels.mapPartitionsWithIndex(_split_into_chunks).partitionBy(
        shards.getNumPartitions()
    )
    return chunks.union(shards).mapPartitions(_reassemble_chunks)


class _Chunk(NamedTuple):
    label: tuple[int, int]
    n_pieces: int
    start: int
    data: bytes


def _split_into_chunks(
    task: int, parcels: Iterable[tuple[int, object]]
) -> Iterator[tuple[int, _Chunk]]:
    """Pickle messages and split them into small chunks, because ``partitionBy`` buffers by record count, not size."""
    for message_idx, (shard, message) in enumerate(parcels):
        data = cloudpickle.dumps(message)
        starts = range(0, len(data), BYTES_PER_CHUNK)
        for start in starts:
            yield shard, _Chunk(
                (task, message_idx),
                len(starts),
                start,
                data[start : start + BYTES_PER_CHUNK],
            )


def _reassemble_chunks(
    inbox: Iterable[tuple[int, object]],
) -> Iterator[tuple[int, object]]:
    pending = defaultdict(list)
    for shard, record in inbox:
        if not isinstance(record, _Chunk):
            yield shard, record
            continue
        message_id, n_chunks, start, data = record
        pending[message_id].append((start, data))
        if len(pending[message_id]) == n_chunks:
            yield shard, cloudpickle.loads(
                b"".join(chunk for _, chunk in sorted(pending.pop(message_id)))
            )


def _find_heavy_hitters(
    threshold: int, ratings: DataFrame, block_size: int
) -> DataFrame:
    """Return (side, entity, count) rows for the few users and movies with more than ``threshold`` ratings.

    To avoid shuffling all ids, only entities whose sample-estimated count exceeds half the threshold are counted
    exactly. An entity missed by the sample stays in a single block and still gets the same vector.
    """
    keys = ["side", "entity"]
    fraction = min(1.0, SAMPLES_PER_BLOCK / block_size)
    all_ids, sampled_ids = (
        df.unpivot([], USER_MOVIE_KEY, *keys)
        for df in (ratings, ratings.sample(fraction, seed=0))
    )
    candidates = (
        sampled_ids.groupBy(keys)
        .count()
        .filter(F.col("count") > fraction * threshold / 2)
        .select(keys)
    )
    return (
        all_ids.join(F.broadcast(candidates), keys)
        .groupBy(keys)
        .count()
        .filter(F.col("count") > threshold)
    )


def _assign_blocks(
    ratings: DataFrame, split: dict[str, dict[int, int]], block_size: int, n_blocks: int
) -> DataFrame:
    examples = ratings.select(*RATING_KEY, F.col("rating").cast("double"))
    for side, name in zip(USER_MOVIE_KEY, ("block", "other_block")):
        block = hash_salt(n_blocks, side)
        if split[side]:
            part_counts = [
                (entity, math.ceil(2 * count / block_size))
                for entity, count in split[side].items()
            ]
            part_counts_df = create_local_df(
                ratings.sparkSession, part_counts, f"{side} bigint, n_parts int"
            )
            examples = examples.join(F.broadcast(part_counts_df), side, "left")
            block = (
                block + hash_salt(F.coalesce("n_parts", F.lit(1)), *RATING_KEY)
            ) % n_blocks
        examples = examples.withColumn(name, block).drop("n_parts")
    return examples.selectExpr(
        "block", "user_id AS entity", "movie_id AS other", "other_block", "rating"
    )


def _partition_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches):
        table = table.sort_by("entity")
        examples = np.zeros(len(table), EXAMPLE_DTYPE)
        for name in ("entity", "other", "other_block", "rating"):
            examples[name] = table[name].to_numpy()
        blocks, payloads = zip(
            *_serialize_by_block(table["block"].to_numpy(), examples)
        )
        yield pa.record_batch(
            {
                "block": pa.array(blocks, pa.int32()),
                "examples": pa.array(payloads, pa.binary()),
            }
        )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int = SHUFFLE_BATCH_ROWS
) -> Iterator[pa.Table]:
    """Combine Arrow batches into larger tables; Spark's batches are too small to compress well once split by block."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending).combine_chunks()


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices, downcasting first because NumPy uses radix sort for narrow integer types."""
    return np.argsort(values.astype(np.min_scalar_type(values.max())), kind="stable")


def _serialize_by_block(
    blocks: np.ndarray, examples: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    order = _stable_argsort(blocks)
    for rows in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        yield int(blocks[rows[0]]), _serialize_examples(examples.take(rows))


def _serialize_examples(examples: np.ndarray) -> bytes:
    """Delta-encode sorted columns in place to save space, then compress. A header flags the encoded columns."""
    is_sorted = [
        bool((examples[name][1:] >= examples[name][:-1]).all())
        for name in DELTA_ENCODABLE_FIELDS
    ]
    for name in compress(DELTA_ENCODABLE_FIELDS, is_sorted):
        examples[name][1:] = np.diff(examples[name])
    return bytes(is_sorted) + compress_array(examples)


def _deserialize_examples(data: bytes) -> np.ndarray:
    examples = np.require(
        decompress_array(data[len(DELTA_ENCODABLE_FIELDS) :], EXAMPLE_DTYPE),
        requirements="W",
    )
    for name in compress(DELTA_ENCODABLE_FIELDS, data):
        examples[name] = examples[name].cumsum()
    return examples


def _sort_by_entity(
    parcels: Iterable[tuple[int, bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's examples sorted by entity id, and each example's block-local entity index."""
    examples = np.frombuffer(
        b"".join(_deserialize_examples(data) for _, data in parcels), EXAMPLE_DTYPE
    )
    examples = examples.take(np.argsort(examples["entity"]))
    entity_idx = np.zeros(len(examples), np.int32)
    entity_idx[1:] = np.cumsum(examples["entity"][1:] != examples["entity"][:-1])
    return examples, entity_idx


def _build_routes(
    examples: np.ndarray, entity_idx: np.ndarray, n_shards: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the entity indices that each shard needs, and the slot of each example's entity in its shard's list."""
    shards = examples["other_block"] % n_shards
    routes = []
    slots = np.empty(len(examples), np.int32)
    for rows in np.split(
        _stable_argsort(shards), np.bincount(shards, minlength=n_shards).cumsum()[:-1]
    ):
        is_first = np.diff(entity_idx[rows], prepend=-1) > 0
        routes.append(entity_idx[rows[is_first]])
        slots[rows] = is_first.cumsum() - 1
    return routes, slots


def _colocate_popular_ratings(
    examples: np.ndarray, user_idx: np.ndarray, popular: list[int], n_blocks: int
) -> None:
    """Reassign each user's ratings of ``popular`` movies to the blocks that hold their regular ratings.

    Each regular rating is paired with at most one popular rating, so no block more than doubles in size. The starting
    block rotates by user, and the assignment is independent of input order, so task retries are deterministic.
    """
    is_popular = np.isin(examples["other"], np.array(popular, np.int64))
    regular_user_idx = user_idx[~is_popular].astype(np.int64)
    target_keys = np.sort(
        regular_user_idx * n_blocks
        + (examples["other_block"][~is_popular] - regular_user_idx) % n_blocks
    )
    rows = np.flatnonzero(is_popular)
    rows = rows[
        np.lexsort(
            [
                examples[name][rows]
                for name in ("rating", "other_block", "other", "entity")
            ]
        )
    ]
    users = user_idx[rows]
    positions = (
        np.searchsorted(regular_user_idx, users)
        + np.arange(len(rows))
        - np.searchsorted(users, users)
    )
    has_target = positions < np.searchsorted(regular_user_idx, users, "right")
    examples["other_block"][rows[has_target]] = (
        target_keys[positions[has_target]] + users[has_target]
    ) % n_blocks


def _transpose_block(
    n_blocks: int,
    n_shards: int,
    popular: list[int],
    with_others: bool,
    block: int,
    parcels: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[int, bytes]]:
    """Swap the user and movie sides of a block's examples, and yield them keyed by target block."""
    examples, entity_idx = _sort_by_entity(parcels)
    if not len(examples):
        return
    if popular:
        _colocate_popular_ratings(examples, entity_idx, popular, n_blocks)
    examples["slot"] = _build_routes(examples, entity_idx, n_shards)[1]
    target_blocks = examples["other_block"].copy()
    other_ids = examples["entity"].copy() if with_others else 0
    examples["entity"] = examples["other"]
    examples["other"], examples["other_block"] = other_ids, block
    yield from _serialize_by_block(target_blocks, examples)


def _build_block(
    n_shards: int,
    split: dict[int, int],
    with_others: bool,
    block: int,
    parcels: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[int, Block]]:
    examples, entity_idx = _sort_by_entity(parcels)
    if not len(examples):
        return
    counts = np.bincount(entity_idx)
    entities = np.ones(len(counts), ENTITY_DTYPE)
    entities["id"], entities["n_ratings"] = (
        examples["entity"][counts.cumsum() - 1],
        counts,
    )
    for i in np.flatnonzero(np.isin(entities["id"], np.array(list(split), np.int64))):
        entities["part"][i] = counts[i] / split[entities["id"][i]]

    entity_order = _stable_argsort(counts)
    rating_order = _stable_argsort(counts[entity_idx])
    positions = np.argsort(entity_order).astype(np.int32)
    routes = [
        compress_array(positions[route])
        for route in _build_routes(examples, entity_idx, n_shards)[0]
    ]
    rating_arrays = (
        compress_array(examples[name][rating_order])
        for name in ("other_block", "slot", "rating")
    )
    other_ids = compress_array(examples["other"][rating_order]) if with_others else None
    yield block % n_shards, Block(
        block,
        compress_array(entities.take(entity_order)),
        routes,
        *rating_arrays,
        other_ids,
    )
