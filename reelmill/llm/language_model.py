"""Score documents with a byte-level context-tree model and a word-level unigram baseline.

Both models are tables with one value per *unit* (a word or a byte n-gram), and both grow with the corpus. The most
frequent units are broadcast, up to a size limit, and summed map-side. The remaining units are joined; they are rare,
so none is a hot key. The document text is never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.context_tree import with_log10_probability
from reelmill.llm.texts import (
    filter_lists,
    list_offsets,
    split_lowercase_words,
    find_indices,
    split_batches_by_bytes,
    text_or_empty,
    utf8_bytes,
)
from reelmill.sources.workspace import materialize, materialize_with_metrics

# Texts are lowercased, so uppercase letters are safe to use as document start and end markers.
START, END = "S", "E"


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words and append the ``END`` token."""
    words = split_lowercase_words(texts)
    offsets = list_offsets(words)
    flat_words = words.flatten()
    indices = np.insert(np.arange(len(flat_words)), offsets[1:], len(flat_words))
    tokens = pa.concat_arrays([flat_words, pa.array([END], flat_words.type)]).take(
        indices
    )
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), tokens)


def _extract_byte_ngrams(tokens: pa.ListArray, depth: int) -> pa.ListArray:
    """Return one n-gram per byte of the space-joined ``tokens``, left-padding the context with ``START``."""
    data, offsets = utf8_bytes(
        pc.binary_join(tokens, pa.scalar(" ", tokens.type.value_type))
    )
    padded = np.pad(data, (depth, 8))
    ngrams = (
        np.ndarray(len(data), "<i8", padded, strides=1) & (1 << 8 * (depth + 1)) - 1
    )
    for position in range(depth):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        n_pad = depth - position
        ngrams[indices] = ngrams[indices] >> 8 * n_pad << 8 * n_pad | int.from_bytes(
            START.encode() * n_pad
        )
    return pa.ListArray.from_arrays(offsets, ngrams)


def _counts(
    texts: DataFrame,
    extract_units: Callable[[pa.ListArray], pa.ListArray],
    unit_type: str,
) -> DataFrame:
    """Count each unit's occurrences in all texts and in the training set, returning (unit, n_all, n_train) rows."""

    def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            unit_lists = extract_units(_tokenize(batch["text"]))
            units = unit_lists.flatten().dictionary_encode()
            indices = units.indices.to_numpy()
            held_out = np.repeat(
                batch["held_out"].to_numpy(zero_copy_only=False),
                np.diff(list_offsets(unit_lists)),
            )
            n_all = np.bincount(indices)
            n_train = n_all - np.bincount(indices[held_out], minlength=len(n_all))
            yield pa.record_batch(
                {"unit": units.dictionary, "n_all": n_all, "n_train": n_train}
            )

    partial_counts = texts.mapInArrow(
        count_units, f"unit {unit_type}, n_all long, n_train long"
    )
    return partial_counts.groupBy("unit").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def _select_frequent_units(model: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent units, taking whole frequency buckets while they fit within ``max_bytes``."""
    bucket = F.floor(4 * F.log2("n_all"))
    sizes = (
        model.groupBy(bucket)
        .agg(F.sum(F.octet_length(F.col("unit").cast("string")) + 16))
        .collect()
    )
    sizes.sort(reverse=True)
    buckets = [
        row[0]
        for row, total in zip(sizes, accumulate(row[1] for row in sizes))
        if total <= max_bytes
    ]
    return (
        model.filter(bucket.isin(buckets))
        .select("unit", "value", (F.col("n_train") > 0).alias("is_known"))
        .toArrow()
    )


def _sum_frequent_units(unit_lists: pa.ListArray, frequent: pa.Table) -> pa.StructArray:
    """Return each list's length, partial sums over its frequent units, and its rare units. Lists must be non-empty."""
    units = unit_lists.flatten().dictionary_encode()
    offsets = list_offsets(unit_lists)
    positions = find_indices(
        frequent["unit"].cast(units.dictionary.type), units.dictionary
    )
    matched = frequent.take(pa.array(positions, mask=positions < 0))
    indices = units.indices.to_numpy().astype(np.intp)
    value = matched["value"].fill_null(0.0).to_numpy()
    is_known = matched["is_known"].fill_null(False).to_numpy()
    cumulative_unknown = np.searchsorted(
        np.flatnonzero(~is_known.take(indices)), offsets
    )
    sums = {
        "n_units": np.diff(offsets),
        "total": np.add.reduceat(value.take(indices), offsets[:-1]),
        "n_known": np.diff(offsets - cumulative_unknown),
        "rare": filter_lists(unit_lists, (positions < 0).take(indices)),
    }
    return pa.record_batch(sums).to_struct_array()


def _with_rare_units(
    df: DataFrame, partials: DataFrame, struct_col: str, model: DataFrame
) -> DataFrame:
    """Look up the rare units of ``partials`` in ``model`` and add them to the partial sums in ``df[struct_col]``."""
    rare_sums = (
        partials.select("row_no", F.explode(f"{struct_col}.rare").alias("unit"))
        .join(model, "unit")
        .groupBy("row_no")
        .agg(
            F.sum("value").alias("total"),
            F.count_if(F.col("n_train") > 0).alias("n_known"),
        )
    )
    sums = [
        (F.col(f"{struct_col}.{field}") + F.zeroifnull(field)).alias(field)
        for field in ("total", "n_known")
    ]
    totals = F.struct(f"{struct_col}.n_units", *sums)
    return (
        df.join(rare_sums, "row_no", "left")
        .withColumn(struct_col, totals)
        .drop("total", "n_known")
    )


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 4, broadcast_bytes: int = 24 << 20
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) that are not ``held_out``, then score every row.

    Each text is tokenized into words, with A-Z lowercased, plus an end marker; a null or empty text has only the
    marker. Every row is counted and scored separately, including duplicates and null doc_ids. Output columns:

    - doc_id, held_out (null is treated as false), n_tokens, n_known (tokens seen in training), train_tokens;
    - base_score: unigram log10 probability, with add-0.5 smoothing over the vocabulary and an unknown token;
    - score: log10 probability of the space-joined tokens under context-tree weighting with ``depth`` context bytes;
    - n_bytes and bits_per_byte: the length of that string and its code length per byte.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty(),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    words, metrics = materialize_with_metrics(
        _counts(texts, lambda tokens: tokens, "string"),
        tokens=F.zeroifnull(F.sum("n_train")),
        vocabulary=F.count_if(F.col("n_train") > 0),
    )
    smoothed_total = metrics["tokens"] + 0.5 * (metrics["vocabulary"] + 1)
    words = words.withColumn(
        "value", F.log10((F.col("n_train") + 0.5) / smoothed_total)
    )
    ngrams = materialize(
        _counts(texts, partial(_extract_byte_ngrams, depth=depth), "long")
    )
    ngrams = materialize(with_log10_probability(ngrams, depth))
    frequent = docs.sparkSession.sparkContext.broadcast(
        [_select_frequent_units(model, broadcast_bytes) for model in (words, ngrams)]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_ngrams = (
            table.combine_chunks() for table in frequent.value
        )
        for batch in split_batches_by_bytes(batches):
            tokens = _tokenize(batch["text"])
            sums = batch.drop_columns("text").append_column(
                "words", _sum_frequent_units(tokens, frequent_words)
            )
            yield sums.append_column(
                "grams",
                _sum_frequent_units(
                    _extract_byte_ngrams(tokens, depth), frequent_ngrams
                ),
            )

    sums_type = "struct<n_units: long, total: double, n_known: long, rare: array<{}>>"
    schema = f"doc_id long, held_out boolean, words {sums_type.format('string')}, grams {sums_type.format('long')}"
    partials = materialize(
        texts.mapInArrow(score_batches, schema).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    return _with_rare_units(
        _with_rare_units(partials, partials, "words", words), partials, "grams", ngrams
    ).select(
        "doc_id",
        "held_out",
        F.col("words.n_units").alias("n_tokens"),
        "words.n_known",
        F.lit(metrics["tokens"]).cast("long").alias("train_tokens"),
        F.col("words.total").alias("base_score"),
        F.col("grams.total").alias("score"),
        F.col("grams.n_units").alias("n_bytes"),
        (F.col("grams.total") / F.col("grams.n_units") / F.log10(F.lit(0.5))).alias(
            "bits_per_byte"
        ),
    )
