"""Skew-tolerant window operations over ordered groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.calendar import period_index
from reelmill.operators.joins import lookup_join
from reelmill.session import get_task_count
from reelmill.sources.workspace import materialize


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    latest: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. ``keys`` must not be null.

    Each ``latest`` column is the last non-null preceding value; each ``totals`` column is the sum of preceding values.

    A plain window processes a whole group in one task. Instead, the table is range-partitioned by (keys, order_by)
    and windows run within each partition. Only a partition's first and last groups can span other partitions, so two
    summary rows per partition are enough to carry the aggregates across partition boundaries.
    """
    latest, totals = latest or {}, totals or {}
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    segment_keys = ["_range", *keys]
    group_key = F.struct(*keys)

    boundary_keys = partitioned.groupBy("_range").agg(
        F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
    )
    boundary_aggs = (
        partitioned.join(F.broadcast(boundary_keys), "_range")
        .filter((group_key == F.col("_first")) | (group_key == F.col("_last")))
        .groupBy(*segment_keys)
        .agg(
            *(
                F.max_by(c, F.when(c.isNotNull(), F.struct(*order_by))).alias(name)
                for name, c in latest.items()
            ),
            *(F.sum(expr).alias(name) for name, expr in totals.items()),
        )
    )
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_expr = F.struct(
        *(
            F.last(name, ignorenulls=True).over(preceding_ranges).alias(name)
            for name in latest
        ),
        *(F.sum(name).over(preceding_ranges).alias(name) for name in totals),
    )
    carry_over = F.broadcast(
        boundary_aggs.select(*segment_keys, carry_expr.alias("_carried"))
    )

    preceding_rows = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    repartitioned = partitioned.repartitionById(
        get_task_count(df.sparkSession), "_range"
    )
    return repartitioned.join(carry_over, segment_keys, "left").select(
        *df.columns,
        *(
            F.coalesce(
                F.last(expr, ignorenulls=True).over(preceding_rows), f"_carried.{name}"
            ).alias(name)
            for name, expr in latest.items()
        ),
        *(
            (
                F.zeroifnull(F.sum(expr).over(preceding_rows))
                + F.zeroifnull(f"_carried.{name}")
            ).alias(name)
            for name, expr in totals.items()
        ),
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time.

    The state is added as the struct ``output_col``, which is null if there is no match. Events and states are
    unioned into one timeline and forward-filled, so no event is ever paired with more than one state.
    """
    states = lookup_join(states, events.select(*keys).distinct(), keys, "left_semi")
    timeline = states.select(
        *keys, time_col, F.struct(*states.drop(*keys).columns).alias("_state")
    ).unionByName(events, allowMissingColumns=True)
    timeline = timeline.withColumn("_is_event", F.col("_state").isNull())
    forward_filled = with_history(
        timeline, keys, [time_col, "_is_event"], latest={output_col: F.col("_state")}
    )
    return forward_filled.filter("_is_event").select(*events.columns, output_col)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_s: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (start_s, end_s) that are at most ``max_gap_s`` apart, summing ``sum_cols``.

    Intervals that start in the same time bucket of ``max_gap_s`` always merge, so they are pre-aggregated before the
    window. This bounds the rows per key by the number of time buckets, even for hot keys.
    """
    aggs = [
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        *(F.sum(c).alias(c) for c in sum_cols),
    ]
    time_buckets = spans.groupBy(
        *keys, period_index(max_gap_s, "start_s").alias("_slot")
    ).agg(*aggs)
    window = Window.partitionBy(*keys).orderBy("_slot")
    prev_max_end_s = F.max("end_s").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.try_subtract(F.col("start_s"), prev_max_end_s) <= max_gap_s
    return (
        time_buckets.withColumn("_opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn(
            "_span",
            F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_span")
        .agg(*aggs)
        .drop("_span")
    )
