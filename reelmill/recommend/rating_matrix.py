"""Matrix-vector products with the user-movie matrix of rating counts.

Ratings use the block layout described in ``blocks``, so a product shuffles one unkeyed value per entity and shard.
A vector is a DataFrame with the ``id`` of every user, or every movie, that has a rating.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import hash_salt
from reelmill.recommend.blocks import (
    ENTITY_DTYPE,
    Block,
    BlockLayout,
    SpillableBuffer,
    compress_array,
    decompress_array,
)

ELEMENT_DTYPE = np.dtype([("id", "<i8"), ("value", "<f8")])


class RatingMatrix:
    """Distributed matrix of rating counts. ``ratings`` is scanned several times, so pass a materialized table."""

    def __init__(
        self, ratings: DataFrame, ratings_per_block: int | None = None
    ) -> None:
        ratings = ratings.withColumns(
            {side: F.col(side).cast("bigint") for side in ("user_id", "movie_id")}
        )
        self._spark = ratings.sparkSession
        self._layout = BlockLayout(ratings, ratings_per_block)

    def to_users(self, movies: DataFrame, value: Column) -> DataFrame:
        """Return (id, pull) per user, where ``pull`` sums the movie's ``value`` over the user's ratings."""
        return self._table(self._sent(movies, value, "movie_id"), "user_id")

    def to_movies(self, users: DataFrame, value: Column) -> DataFrame:
        """Return (id, pull) per movie, where ``pull`` sums the user's ``value`` over the movie's ratings."""
        return self._table(self._sent(users, value, "user_id"), "movie_id")

    def to_users_and_back(
        self, movies: DataFrame, value: Column, penalty: float
    ) -> DataFrame:
        """Apply ``to_users``, divide each user's sum by their rating count plus ``penalty``, then apply ``to_movies``."""
        inbox = self._layout.delivered(self._sent(movies, value, "movie_id"), "user_id")
        return self._table(
            inbox.mapPartitions(partial(_scatter_updates, penalty)), "movie_id"
        )

    def _sent(self, vector: DataFrame, value: Column, side: str) -> RDD:
        """Build the messages from ``side`` to the opposite side.

        Split entities are replicated to all shards, since any shard may hold some of their ratings.
        """
        layout = self._layout
        entity_id = F.col("id").cast("bigint")
        hash_shard = hash_salt(layout.n_blocks, entity_id) % layout.n_shards
        all_shards = F.lit(list(range(layout.n_shards)))
        shards = F.when(
            entity_id.isin(list(layout.in_parts[side])), all_shards
        ).otherwise(F.array(hash_shard))
        sharded_df = vector.select(
            entity_id.alias("id"),
            value.alias("value"),
            F.explode(shards).alias("shard"),
        )
        serialized_rdd = sharded_df.mapInArrow(
            _serialize_by_shard, "shard int, elements binary"
        ).rdd
        return layout.delivered(serialized_rdd, side).mapPartitions(_scatter_values)

    def _table(self, messages: RDD, side: str) -> DataFrame:
        binary_df = self._spark.createDataFrame(
            self._layout.delivered(messages, side).mapPartitions(_serialize_sums),
            "binary",
        )
        partial_sums = binary_df.mapInArrow(
            _deserialize_batches, "id bigint, value double"
        )
        return partial_sums.groupBy("id").agg(F.sum("value").alias("pull"))


@dataclass(frozen=True)
class _Message:
    """The ``values`` sent along one route. ``parts`` holds (id, sender's partial sum, slots) for each split entity."""

    sender: int
    values: bytes
    parts: list[tuple[int, float, np.ndarray]]


def _serialize_elements(ids: np.ndarray, values: np.ndarray) -> bytes:
    elements = np.empty(len(ids), ELEMENT_DTYPE)
    elements["id"], elements["value"] = ids, values
    return compress_array(elements)


def _serialize_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("shard")
        shards, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
        ids, values = (
            np.split(batch[name].to_numpy(), starts)[1:] for name in ELEMENT_DTYPE.names
        )
        yield pa.record_batch(
            {
                "shard": shards,
                "elements": pa.array(
                    map(_serialize_elements, ids, values), pa.binary()
                ),
            }
        )


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch.column(0):
            elements = decompress_array(payload.as_py(), ELEMENT_DTYPE)
            yield pa.record_batch(
                {name: elements[name].copy() for name in ELEMENT_DTYPE.names}
            )


def _build_messages(
    block: Block, ids: np.ndarray, values: np.ndarray, split_indices: Iterable[int]
) -> Iterator[tuple[int, _Message]]:
    for dest_shard, route in enumerate(
        decompress_array(route, np.int32) for route in block.routes
    ):
        partial_sums = [
            (ids[idx], values[idx], np.flatnonzero(route == idx))
            for idx in split_indices
        ]
        yield dest_shard, _Message(
            block.number, compress_array(values.take(route)), partial_sums
        )


def _scatter_values(
    inbox: Iterable[tuple[int, bytes | Block]],
) -> Iterator[tuple[int, _Message]]:
    chunks, ids, values = [], None, None
    for _, payload in inbox:
        if not isinstance(payload, Block):
            chunks.append(decompress_array(payload, ELEMENT_DTYPE))
            continue
        if ids is None:
            ids, values = (
                np.concatenate([elements[name] for elements in chunks])
                for name in ELEMENT_DTYPE.names
            )
            order = np.argsort(ids)
            chunks, ids, values = [], ids[order], values[order]
        entity_ids = decompress_array(payload.entities, ENTITY_DTYPE)["id"]
        yield from _build_messages(
            payload, entity_ids, values[np.searchsorted(ids, entity_ids)], []
        )


def _sum_messages(
    inbox: Iterable[tuple[int, _Message | Block]],
) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Yield (block, entities, sums) for each block in a shard, summing the received values over each entity's ratings."""
    inbox = iter(inbox)
    buffer = SpillableBuffer(np.float64)
    sender_offsets = {}
    partial_sums = defaultdict(list)
    for shard, payload in inbox:
        if isinstance(payload, Block):
            break
        offset = sender_offsets[payload.sender] = buffer.add(payload.values)
        for entity_id, partial_sum, slots in payload.parts:
            partial_sums[entity_id].append((partial_sum, offset + slots))
    else:
        return

    received_values = buffer.numbers()
    offsets = np.zeros(max(sender_offsets) + 1, np.int64)
    offsets[list(sender_offsets)] = list(sender_offsets.values())
    for summands, positions in (
        zip(*entity_parts) for entity_parts in partial_sums.values()
    ):
        received_values[np.concatenate(positions)] = sum(sorted(summands))
    for _, block in chain([(shard, payload)], inbox):
        entities = decompress_array(block.entities, ENTITY_DTYPE)
        indices = offsets[decompress_array(block.senders, np.int32)] + decompress_array(
            block.slots, np.int32
        )
        counts = entities["n_ratings"]
        yield block, entities, np.add.reduceat(
            received_values.take(indices), counts.cumsum() - counts
        )


def _scatter_updates(
    penalty: float, inbox: Iterable[tuple[int, _Message | Block]]
) -> Iterator[tuple[int, _Message]]:
    for block, entities, sums in _sum_messages(inbox):
        n_ratings = np.rint(entities["n_ratings"] / entities["part"])
        split_indices = np.flatnonzero(entities["part"] < 1)
        yield from _build_messages(
            block, entities["id"], sums / (n_ratings + penalty), split_indices
        )


def _serialize_sums(inbox: Iterable[tuple[int, _Message | Block]]) -> Iterator[bytes]:
    return (
        _serialize_elements(entities["id"], sums)
        for _, entities, sums in _sum_messages(inbox)
    )
