"""Compute whole-table aggregates as observed metrics of another action, avoiding an extra scan."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelmill.sources.workspace import materialize

# The low bits of ``monotonically_increasing_id`` hold the row number within a partition.
ROW_NUMBER_BITS = 33


def run_with_metrics(
    action: Callable[[DataFrame], object],
    df: DataFrame,
    aggregates: Mapping[str, Column],
) -> dict[str, Any]:
    """Run ``action`` on ``df`` and return exact ``aggregates``. It must read all rows in one Spark action.

    Spark double-counts a partition when it reruns a task whose output was lost. To detect this, the id of each
    partition's first row is also collected. If any id is duplicated, fall back to a separate aggregation.
    """
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    first_row_ids = F.collect_list(
        F.when(F.col("_serial") % 2**ROW_NUMBER_BITS == 0, F.col("_serial"))
    )
    with_ids = df.withColumn("_serial", F.monotonically_increasing_id())
    action(
        with_ids.observe(
            observation, first_row_ids.alias("_first_rows"), *agg_exprs
        ).drop("_serial")
    )

    # Metrics are unavailable if Spark pruned the observed stage from the plan because it produced no rows.
    with suppress(Py4JJavaError):
        metrics = observation.get
        observed_ids = metrics.pop("_first_rows", None)
        if observed_ids and len(observed_ids) == len(set(observed_ids)):
            return metrics
    return df.agg(*agg_exprs).first().asDict()


def materialize_filtered(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``filter_fn(df)`` and compute ``aggregates`` over the unfiltered ``df`` in the same pass.

    ``filter_fn`` must not shuffle: Spark deduplicates metrics from retried tasks only in the write stage.
    """
    observation = Observation()
    observed = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(filter_fn(observed)), observation.get
