"""Store a corpus as compressed token ids in doc_id order, written and read in parallel across executors.

``segments/`` holds Parquet rows of consecutive whole documents: their doc_ids, token counts, and concatenated token
ids in range-coded blocks. Each segment records its offset within its shard, the output of one task.
``shards/`` holds each shard's start offset in the corpus. It is written last, so it marks the store as complete.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from reelmill.llm.texts import lengths_to_offsets, text_or_empty
from reelmill.llm.tokenizing import ID_TYPE, BroadcastTokenizer

Item = TypeVar("Item")

SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "position": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
SHARD_SCHEMA = "shard int, shard_start long"
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

IDS_PER_SEGMENT = 1 << 18
IDS_PER_BATCH = 1 << 23


def _batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], target_weight: int
) -> Iterator[list[Item]]:
    """Batch consecutive ``items``, yielding each batch as soon as its total weight reaches ``target_weight``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += weight_fn(item)
        if total >= target_weight:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def _build_uncompressed_segments(
    documents: Iterable[tuple[int | None, np.ndarray]], block_ids: int
) -> Iterator[dict]:
    position = 0
    for batch in _batch_by_weight(
        documents, lambda document: len(document[1]), IDS_PER_SEGMENT
    ):
        doc_ids, id_arrays = zip(*batch)
        ids = np.concatenate(id_arrays)
        yield {
            "shard": TaskContext.get().partitionId(),
            "position": position,
            "n_ids": len(ids),
            "doc_ids": doc_ids,
            "doc_tokens": [len(array) for array in id_arrays],
            "blocks": [
                ids[start : start + block_ids]
                for start in range(0, len(ids), block_ids)
            ],
        }
        position += len(ids)


def _transcode_segments(
    segments: Iterable[dict], codec_fn: Callable[[list], list]
) -> Iterator[dict]:
    """Apply ``codec_fn`` to the blocks of ``segments``, batching many segments into each call."""
    for batch in _batch_by_weight(
        segments, lambda segment: segment["n_ids"], IDS_PER_BATCH
    ):
        blocks = iter(
            codec_fn([block for segment in batch for block in segment["blocks"]])
        )
        yield from [
            segment | {"blocks": list(islice(blocks, len(segment["blocks"])))}
            for segment in batch
        ]
        batch.clear()


def write_token_files(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 4096,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to the new directory ``store_dir``.

    Null or empty text is stored as just ``end_id``. Each row is a separate document; null doc_ids sort first, and
    duplicate doc_ids are ordered deterministically. Other columns are ignored. Empty input produces an empty store.
    """
    if not 0 < block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _transcode_segments(
            _build_uncompressed_segments(tokenizer.documents(batches), block_ids),
            encode_blocks,
        ):
            yield pa.RecordBatch.from_pylist([segment], SEGMENT_SCHEMA)

    sort_keys = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(encode, from_arrow_schema(SEGMENT_SCHEMA)).write.parquet(
        f"{store_dir}/segments", compression="none"
    )

    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = (
        _read_segments(spark, store_dir)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_offsets = shard_sizes.select(
        "shard",
        F.zeroifnull(F.sum("n_ids").over(preceding_window)).alias("shard_start"),
    )
    shard_offsets.write.parquet(f"{store_dir}/shards")


def read_token_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a token store as (doc_id, start, n_tokens, ids) rows. A corrupt block fails the read.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds four little-endian bytes per id.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = chain.from_iterable(
            batch.slice(i, 1).to_pylist()
            for batch in batches
            for i in range(len(batch))
        )
        for segment in _transcode_segments(segments, decode_blocks):
            ids, offsets = np.concatenate(
                segment["blocks"], dtype=ID_TYPE
            ), lengths_to_offsets(segment["doc_tokens"])
            if len(ids) != offsets[-1]:
                raise CorruptBlockError(
                    "a segment's blocks do not add up to its documents"
                )
            documents = [
                document.tobytes() for document in np.split(ids, offsets[1:-1])
            ]
            starts = segment["shard_start"] + segment["position"] + offsets[:-1]
            yield pa.record_batch(
                [segment["doc_ids"], starts, segment["doc_tokens"], documents],
                schema=DOCUMENT_SCHEMA,
            )

    shard_offsets = F.broadcast(
        spark.read.schema(SHARD_SCHEMA).parquet(f"{store_dir}/shards")
    )  # Only one row per write task.
    return (
        _read_segments(spark, store_dir)
        .join(shard_offsets, "shard")
        .mapInArrow(decode, from_arrow_schema(DOCUMENT_SCHEMA))
    )


def _read_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(
        f"{store_dir}/segments"
    )
