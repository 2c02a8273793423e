"""Repeated sparse matrix-vector multiplication and a conjugate gradient solver built on it.

A vector is a DataFrame of nodes with an ``id``, a salt count (``n_shares``) and any other numeric columns.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import ROWS_PER_SALT, every_share, lookup_join, hash_salt
from reelmill.session import get_task_count
from reelmill.sources.workspace import cached, materialize_with_metrics

MAX_ITERATIONS = 500
MIN_ENTRIES_PER_TASK = 50_000


class ConvergenceError(RuntimeError):
    """Raised when an iterative job reaches its iteration limit without converging."""


def compute_salt_count(n_entries: Column) -> Column:
    """Compute ``n_shares``, the number of salt values that a source node's entries are distributed across."""
    return F.greatest(F.ceil(n_entries / ROWS_PER_SALT), F.lit(1)).alias("n_shares")


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix stored as salted ``entries`` (source, share, target, weight)."""

    entries: DataFrame

    def multiply(
        self, sources: DataFrame, value: Column, targets: DataFrame, output_column: str
    ) -> DataFrame:
        """Return ``targets`` with ``output_column`` set to the weighted sum of ``value`` over each target's sources."""
        salt = every_share(F.col("n_shares"))
        replicated = sources.select(
            F.col("id").alias("source"), salt.alias("share"), value.alias("x")
        )
        products = self.entries.join(replicated, ["source", "share"]).select(
            F.col("target").alias("id"),
            (F.col("weight") * F.col("x")).alias(output_column),
        )
        passthrough_columns = targets.drop("id", output_column).columns
        return (
            targets.withColumn(output_column, F.lit(0.0))
            .unionByName(products, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                *(F.max(column).alias(column) for column in passthrough_columns),
                F.sum(output_column).alias(output_column),
            )
        )


@contextmanager
def sparse_matrix(entries: DataFrame, sources: DataFrame) -> Iterator[SparseMatrix]:
    """Cache ``entries`` partitioned and sorted by join key, so each multiplication's join shuffles only the vector.

    ``entries`` must be materialized, distinct (source, target, weight) rows. High-degree sources are salted across
    several partitions; high-degree targets are partially aggregated before the shuffle.
    """
    n_tasks = min(
        get_task_count(entries.sparkSession),
        entries.count() // MIN_ENTRIES_PER_TASK + 1,
    )
    sorted_entries = (
        lookup_join(
            entries, sources.select(F.col("id").alias("source"), "n_shares"), "source"
        )
        .select(
            "source",
            hash_salt(F.col("n_shares"), "target").alias("share"),
            "target",
            "weight",
        )
        .repartition(n_tasks, "source", "share")
        .sortWithinPartitions("source", "share")
    )
    with cached(sorted_entries) as cached_entries:
        yield SparseMatrix(cached_entries)


def solve(
    nodes: DataFrame, matvec: Callable[[DataFrame], DataFrame], max_residual: float
) -> DataFrame:
    """Solve A @ x = ``constant`` for a symmetric positive definite matrix A, returning ``nodes`` with x as ``solution``.

    ``matvec`` must add the column ``image``, equal to A @ ``direction``. Uses the conjugate gradient method with the
    ``diagonal`` column as a Jacobi preconditioner. Dot products are collected as observed metrics while the state is
    materialized, so each iteration needs only one write.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    image = F.col("image")
    diagonal = F.col("diagonal")
    state = nodes.withColumnRenamed("constant", "residual").withColumns(
        {"solution": F.lit(0.0), "direction": residual / diagonal}
    )
    for _ in range(MAX_ITERATIONS):
        if state.filter(F.abs(residual) > max_residual).isEmpty():
            return state.drop("residual", "direction", "image")
        state, metrics = materialize_with_metrics(
            matvec(state),
            energy=F.sum(residual * residual / diagonal),
            curvature=F.sum(direction * image),
            overlap=F.sum(residual * image / diagonal),
            image_energy=F.sum(image * image / diagonal),
        )
        step_size = metrics["energy"] / metrics["curvature"]
        next_norm_sq = max(
            0.0,
            metrics["energy"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["image_energy"],
        )
        state = state.withColumns(
            {
                "solution": F.col("solution") + step_size * direction,
                "residual": residual - step_size * image,
            }
        ).withColumn(
            "direction",
            residual / diagonal + next_norm_sq / metrics["energy"] * direction,
        )
    raise ConvergenceError(
        f"a residual above {max_residual} is left after {MAX_ITERATIONS} iterations"
    )
