"""A byte-level document quality classifier, trained on a bounded sample and applied to the full corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    fit_network,
)
from reelmill.llm.texts import (
    lengths_to_offsets,
    split_ranges_by_bytes,
    split_batches_by_bytes,
    text_or_empty,
)
from reelmill.operators.ranking import first_per_key


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_chunks: int = 24,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier to predict ``labels`` (doc_id, label: 0 or 1) from the text of ``docs``.

    Training uses at most ``max_documents`` labelled documents, sampled by a seeded hash, and at most ``max_chunks``
    evenly spaced chunks of each: up to 25 MB by default, regardless of corpus size. Null labels and ids are ignored.
    Documents are deduplicated by doc_id, keeping the lowest label. With no labelled documents, every text scores 0.5.
    """

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            chunks, counts = split_into_chunks(batch["text"])
            sampled_chunks = [
                chunks[
                    offset
                    + np.linspace(0, count - 1, min(count, max_chunks)).astype(int)
                ].tobytes()
                for offset, count in zip(lengths_to_offsets(counts), counts)
            ]
            yield batch.select(["doc_id", "label"]).append_column(
                "chunks", pa.array(sampled_chunks, pa.binary())
            )

    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    chunked = texts.mapInArrow(sample_chunks, "doc_id long, label int, chunks binary")
    table = first_per_key(chunked, ["doc_id"], ["chunks"]).toArrow().sort_by("doc_id")
    examples = [
        np.frombuffer(chunks, np.uint16).reshape(-1, CHUNK_BYTES)
        for chunks in table["chunks"].to_pylist()
    ]
    return fit_network(examples, table["label"].to_numpy(), seed)


def quality_score(network: ByteNetwork) -> Column:
    """Return a column with the probability of label 1, computed from every byte of the ``text`` column.

    Selecting or filtering by it needs no shuffle. Null text is treated as empty, and equal texts get equal scores.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            network.probabilities(texts[start:stop])
            for start, stop in split_ranges_by_bytes(texts, 4 << 20)
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text_or_empty())
