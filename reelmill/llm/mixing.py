"""Mix sources by target weight, using subset sums to match each token budget as closely as possible.

A source's target is met by full passes over it plus one partial pass. For the partial pass, documents are counted
by exact length, a bounded knapsack decides how many of each length to sample, and a seeded hash selects them. A task
only needs a source's length histogram; a source with ``n`` tokens has fewer than ``sqrt(2 n) + 1`` distinct lengths.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import with_global_row_number
from reelmill.operators.sequences import with_history
from reelmill.sources.workspace import materialize

WeightingFunction = Callable[[DataFrame], DataFrame]

KNAPSACK_TOKENS = 1 << 16


def make_cyclic_weighting(pattern: Sequence[float]) -> WeightingFunction:
    """Return a function that assigns the ``pattern`` weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((F.col("_position") - 1) % len(pattern)).cast("int")
        weight = F.lit([float(value) for value in pattern])[weight_index]
        return with_global_row_number(
            sources, [F.asc_nulls_last("source")], "_position"
        ).withColumn("weight", weight)

    return assign_weights


def compute_source_targets(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Add ``target`` to (source_size, weight) rows, allocating ``budget`` times the total size by weight.

    Each target is capped at ``max_passes`` times its source size, and the excess is redistributed to the other
    sources by weight. A source without a positive weight gets a target of 0.
    """
    weight = F.greatest("weight", F.lit(0.0))
    max_target = F.col("source_size") * float(max_passes)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_target
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", F.least(weight * scale, max_target))
        scale = next_scale


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count into groups of 1, 2, 4, ... that can sum to any count that fits in ``limit`` tokens."""
    for index, remaining in enumerate(np.minimum(counts, limit // lengths).tolist()):
        size = 1
        while remaining > 0:
            yield index, min(size, remaining)
            remaining, size = remaining - size, 2 * size


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return document counts per positive length with the token total closest to ``budget``, the lower on ties."""
    limit, items = 2 * budget, []
    reachable = np.zeros(limit + 1, bool)
    last_item = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for index, size in _binary_split_counts(lengths, counts, limit):
        tokens = size * int(lengths[index])
        new_totals = tokens + np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:])
        reachable[new_totals], last_item[new_totals] = True, len(items)
        items.append((index, size, tokens))
        if reachable[budget]:
            break
    totals = np.flatnonzero(reachable)
    total = int(totals[np.abs(totals - budget).argmin()])
    selected = np.zeros_like(counts)
    while total:
        index, size, tokens = items[last_item[total]]
        selected[index] += size
        total -= tokens
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive length to sample for ``budget`` tokens, without length bias.

    Every length is first sampled at the same rate with stochastic rounding, leaving at least ``KNAPSACK_TOKENS``
    (or all of a smaller budget) unfilled. The knapsack fills the remainder, so its table does not grow with the source.
    """
    dither = rng.random(len(lengths))
    low = 0.0
    high = 1.0
    for _ in range(60):
        fraction = (low + high) / 2
        fits = (counts * fraction + dither).astype(
            np.int64
        ) @ lengths <= budget - KNAPSACK_TOKENS
        low, high = (fraction, high) if fits else (low, fraction)
    selected = (counts * low + dither).astype(np.int64)
    remaining = counts - selected
    order = np.argsort(rng.exponential(size=len(lengths)) / np.maximum(remaining, 1))
    selected[order] += nearest_subset_sum(
        lengths[order], remaining[order], budget - int(selected @ lengths)
    )
    return selected


def _compute_quotas(size_counts: DataFrame, seed: int) -> DataFrame:
    """Add the source's number of full ``passes`` and the partial pass's document ``quota`` to each (source, size)."""

    def compute_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        source, source_size, target = (
            group[column][0].as_py() for column in ("_source", "source_size", "target")
        )
        passes, remainder = (
            divmod(round(target), source_size) if source_size else (0, 0)
        )
        lengths = group["size"].to_numpy()
        counts = group["count"].to_numpy()
        rng = np.random.default_rng([seed, zlib.crc32(repr(source).encode())])
        quotas = np.zeros_like(counts)
        has_tokens = lengths > 0
        quotas[has_tokens] = fit_budget(
            lengths[has_tokens], counts[has_tokens], remainder, rng
        )
        return group.append_column(
            "passes", [np.full_like(counts, passes)]
        ).append_column("quota", [quotas])

    schema = f"{size_counts.schema.toNullable().toDDL()}, passes long, quota long"
    return size_counts.groupBy("_source").applyInArrow(compute_source_quotas, schema)


def with_copy_counts(
    docs: DataFrame,
    size: Column,
    weigh: WeightingFunction,
    budget: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``mix``, a struct of (size, source_size, target, copies), on rows with doc_id and source.

    ``size`` is a document's token count, with null treated as 0. ``weigh`` adds ``weight`` to (source, source_size)
    rows; null is treated as its own source. ``copies`` is how many times the document appears in the mix: at most
    ``max_passes``, and differing by at most one within a source. Documents without tokens are only included in full
    passes. Rows with the same source, size and doc_id (including nulls) are selected or skipped together, so duplicates
    may overshoot the target. The result depends on ``seed``, but not on row order or partitioning.
    """
    keys = ["_source", "size"]
    sampling_key = F.struct(
        F.struct("source").alias("_source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    draws = materialize(docs.select(sampling_key.alias("ticket")).select("ticket.*"))
    size_counts = materialize(draws.groupBy(*keys).count())
    sources = size_counts.groupBy("_source.source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = compute_source_targets(materialize(weigh(sources)), budget, max_passes)
    targets = targets.select(
        F.struct("source").alias("_source"), "source_size", "target"
    )
    quotas = _compute_quotas(lookup_join(size_counts, targets, "_source"), seed)

    ranked = with_history(draws, keys, ["draw"], totals={"before": F.lit(1)})
    cutoffs = ranked.select(
        *keys, (F.col("before") + 1).alias("quota"), F.col("draw").alias("last_draw")
    )
    sampling_plans = materialize(
        quotas.join(cutoffs, [*keys, "quota"], "left").select(
            F.struct(*keys).alias("_class"),
            F.struct("source_size", "target", "passes", "last_draw").alias("_plan"),
        )
    )

    keyed_docs = docs.select(
        F.struct("*").alias("_row"),
        F.struct(*(sampling_key[key].alias(key) for key in keys)).alias("_class"),
        sampling_key["draw"].alias("_draw"),
    )
    copies = F.col("_plan.passes") + F.when(
        F.col("_draw") <= F.col("_plan.last_draw"), 1
    ).otherwise(0)
    mix = F.struct(
        "_class.size", "_plan.source_size", "_plan.target", copies.alias("copies")
    )
    joined = lookup_join(keyed_docs, sampling_plans, "_class", spread_by=["_draw"])
    return joined.select(F.col("_row").withField("mix", mix).alias("_row")).select(
        "_row.*"
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weigh: WeightingFunction,
    budget: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its copy count from ``with_copy_counts``."""
    sized_docs = docs.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("row")
    )
    counted = with_copy_counts(
        sized_docs, F.col("size"), weigh, budget, max_passes, seed
    )
    return counted.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    ).select("row.*")
