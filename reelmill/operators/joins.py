"""Join and union helpers, mainly for joining a large fact table to a dimension table on a skewed key.

Throughout the library, a *share* is a salt value: the rows of a hot key are distributed across its salt values, and
the matching rows on the other side of the join are replicated for each one.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.session import get_task_count
from reelmill.sources.workspace import cached, materialize

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 10_000
SKEW_SAMPLE_INTERVAL = 100
ROWS_PER_PORTION = 500_000
SALT_COLUMN = "_share"


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes, which is negative if it allows none."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(rows.sparkSession)
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def hash_salt(n_shares: Column | int, *columns: Column | str) -> Column:
    """Compute a salt in [0, ``n_shares``) by hashing ``columns``, so it is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_shares)).cast("int")


def every_share(n_shares: Column) -> Column:
    """Explode into one row for each possible ``hash_salt`` value."""
    return F.explode(F.sequence(F.lit(0), n_shares.cast("int") - 1))


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join (inner, left, left_semi or left_anti) by broadcast if ``dimension`` is small enough, otherwise by salting.

    ``spread_by`` lists the columns hashed into the salt, which should distinguish rows with the same join key. It defaults
    to all columns except maps and those with floating-point values, whose rounding may differ when a lost task is recomputed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    hashable_columns = [
        name
        for name, data_type in facts.dtypes
        if not re.search("float|double|map<", data_type)
    ]
    return salted_join(facts, dimension, keys, how, spread_by or hashable_columns)


def pruned_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``lookup_join`` after pruning a large ``dimension`` to the keys in ``facts``, which costs an extra scan of ``facts``.

    When the facts reference few keys, as recommendations do, the pruned dimension may be small enough to broadcast.
    """
    if not fits_broadcast(dimension):
        dimension = materialize(
            dimension.join(facts.select(on).distinct(), on, "left_semi")
        )
    return lookup_join(facts, dimension, on, how, spread_by)


def bounded_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    spread_by: Sequence[str],
    is_stored: bool = False,
) -> DataFrame:
    """Run an inner lookup join with at most about ``ROWS_PER_PORTION`` fact rows per partition, regardless of input size.

    Spark sizes partitions by compressed input bytes. That makes them too large if the joined rows are then exploded
    and grouped by high-cardinality keys, since a task keeps every group in memory.
    ``facts`` is materialized first, unless ``is_stored`` indicates that it already is.
    """
    facts = facts if is_stored else materialize(facts)
    n_tasks = estimate_partition_count(facts)
    if fits_broadcast(dimension):
        return facts.repartition(n_tasks, *spread_by).join(F.broadcast(dimension), on)
    return salted_join(facts, dimension, [on], "inner", spread_by, n_tasks=n_tasks)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
    rows_per_share: int = ROWS_PER_SALT,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across several partitions and replicates only their dimension rows.

    Key frequencies are estimated from one in ``SKEW_SAMPLE_INTERVAL`` fact rows, and the top ``MAX_HOT_KEYS`` are
    broadcast. The estimates affect only partitioning, never the result: other keys are joined unsalted. If ``n_tasks``
    is omitted, Spark chooses the partition count.
    """
    salted, replicated = salt_join_inputs(
        facts, dimension, keys, spread_by, rows_per_share
    )
    if n_tasks:
        salted, replicated = (
            side.repartition(n_tasks, *keys, SALT_COLUMN)
            for side in (salted, replicated)
        )
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def salt_join_inputs(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    rows_per_share: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Return the salted facts and replicated dimension for a ``salted_join``, each with ``SALT_COLUMN`` added."""
    assigner = _SaltAssigner(
        _find_hot_keys(facts, keys, spread_by, rows_per_share), keys, spread_by
    )
    return assigner.dealt(facts), assigner.copied(dimension)


@contextmanager
def held_by_key(
    facts: DataFrame,
    key: str,
    spread_by: Sequence[str],
    columns: Sequence[str],
    source: DataFrame,
) -> Iterator[tuple[DataFrame, Callable[[DataFrame, DataFrame], DataFrame]]]:
    """Repartition ``columns`` of ``facts`` by salted ``key`` and cache them for repeated joins and aggregations.

    Yields the cached rows, including ``key`` and ``SALT_COLUMN``, and a left join function that shuffles only the dimension.
    ``source`` is a materialized table with one row per fact, used to count rows and detect hot keys.
    """
    assigner = _SaltAssigner(
        materialize(_find_hot_keys(source, [key], spread_by, ROWS_PER_SALT)),
        [key],
        spread_by,
    )
    n_tasks = estimate_partition_count(source)

    def left_join(rows: DataFrame, dimension: DataFrame) -> DataFrame:
        return rows.join(
            assigner.copied(dimension).repartition(n_tasks, key, SALT_COLUMN),
            [key, SALT_COLUMN],
            "left",
        )

    salted = (
        assigner.dealt(facts)
        .select(key, SALT_COLUMN, *columns)
        .repartition(n_tasks, key, SALT_COLUMN)
    )
    with cached(salted.sortWithinPartitions(key, SALT_COLUMN)) as cached_facts:
        yield cached_facts, left_join


def repartition_by_salted_key(
    facts: DataFrame,
    key: str,
    spread_by: Sequence[str],
    columns: Sequence[str],
    source: DataFrame,
) -> DataFrame:
    """Repartition like ``held_by_key`` without caching, for a single use such as aggregating by ``key`` and ``SALT_COLUMN``."""
    assigner = _SaltAssigner(
        _find_hot_keys(source, [key], spread_by, ROWS_PER_SALT), [key], spread_by
    )
    return (
        assigner.dealt(facts)
        .select(key, SALT_COLUMN, *columns)
        .repartition(estimate_partition_count(source), key, SALT_COLUMN)
    )


def estimate_partition_count(facts: DataFrame) -> int:
    """Return a partition count that uses all cores and keeps partitions within about ``ROWS_PER_PORTION`` rows."""
    return max(
        math.ceil(facts.count() / ROWS_PER_PORTION),
        facts.sparkSession.sparkContext.defaultParallelism,
    )


def _find_hot_keys(
    facts: DataFrame, keys: list[str], spread_by: Sequence[str], rows_per_share: int
) -> DataFrame:
    return (
        facts.filter(hash_salt(SKEW_SAMPLE_INTERVAL, *spread_by) == 0)
        .groupBy(*keys)
        .agg(
            F.ceil(F.count("*") * SKEW_SAMPLE_INTERVAL / rows_per_share).alias(
                "_shares"
            )
        )
        .filter(F.col("_shares") > 1)
        .orderBy(F.desc("_shares"), *keys)
        .limit(MAX_HOT_KEYS)
    )


@dataclass(frozen=True)
class _SaltAssigner:
    """Adds ``SALT_COLUMN`` to both sides of a join: one hashed salt per fact row, every salt per dimension row."""

    hot_keys: DataFrame
    keys: list[str]
    spread_by: Sequence[str]

    def dealt(self, facts: DataFrame) -> DataFrame:
        return self._with_share(
            facts, lambda n_shares: hash_salt(n_shares, *self.spread_by)
        )

    def copied(self, dimension: DataFrame) -> DataFrame:
        return self._with_share(dimension, every_share)

    def _with_share(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        n_shares = F.least(
            F.coalesce("_shares", F.lit(1)),
            F.lit(4 * get_task_count(rows.sparkSession)),
        )
        with_salt_counts = rows.join(F.broadcast(self.hot_keys), self.keys, "left")
        return with_salt_counts.withColumn(SALT_COLUMN, salt_fn(n_shares)).drop(
            "_shares"
        )
