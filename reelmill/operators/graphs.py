"""Connected components and PageRank as iterative joins, with each step materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join, union_by_name
from reelmill.operators.linear import (
    MAX_ITERATIONS,
    ConvergenceError,
    compute_salt_count,
    sparse_matrix,
)
from reelmill.sources.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for the undirected ``edges`` (two id columns), where ``root`` is the component's smallest id.

    Root nodes have no row of their own. Uses the algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (SoCC 2014), which takes a logarithmic number of iterations on chains and never builds adjacency lists.
    """
    src, dst = (F.col(name) for name in edges.columns)
    oriented_edge = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    edges = materialize(edges.filter(src != dst).select(*oriented_edge).distinct())
    for _ in range(MAX_ITERATIONS):
        edges, n_large_star_changes = _large_star(edges)
        edges, n_small_star_changes = _small_star(edges)
        if n_large_star_changes == n_small_star_changes == 0:
            return edges
    raise ConvergenceError(f"components still change after {MAX_ITERATIONS} iterations")


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("parent"))


def _large_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Connect each node's larger neighbours to its smallest neighbour. Return the edges and the number changed."""
    joined, metrics = materialize_with_metrics(
        lookup_join(
            edges,
            _find_parents(edges).withColumnRenamed("node", "root"),
            "root",
            "left",
        ),
        moved=F.count("parent"),
    )
    return (
        joined.select("node", F.coalesce("parent", "root").alias("root")),
        metrics["moved"],
    )


def _small_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Connect each node's smaller neighbours to its smallest neighbour. Return the edges and the number changed."""
    is_changed = F.col("root") != F.col("parent")
    joined, metrics = materialize_with_metrics(
        lookup_join(edges.distinct(), _find_parents(edges), "node")
        .groupBy(
            F.when(is_changed, F.col("root")).otherwise(F.col("node")).alias("child"),
            "parent",
        )
        .agg(F.bool_or(is_changed).alias("has_moved")),
        moved=F.count_if("has_moved"),
    )
    return joined.select("child", "parent").toDF("node", "root"), metrics["moved"]


def pagerank(
    ids: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank as (id, in_weight, score) for the node ``ids`` and distinct ``edges`` (source, target, weight).

    Dangling nodes redistribute their score uniformly. Iteration stops when no score changes by more than ``tolerance``
    times a node's minimum teleport contribution, which puts every score within ``tolerance`` of its limit.
    """
    edges = materialize(edges)
    endpoints = union_by_name(
        ids,
        edges.select(F.col("source").alias("id"), F.col("weight").alias("out_weight")),
        edges.select(F.col("target").alias("id"), F.col("weight").alias("in_weight")),
    )
    is_dangling = F.col("out_weight").isNull()
    nodes, counts = materialize_with_metrics(
        endpoints.groupBy("id").agg(
            compute_salt_count(F.count("out_weight")),
            F.sum("out_weight").alias("out_weight"),
            F.zeroifnull(F.sum("in_weight")).alias("in_weight"),
        ),
        nodes=F.count("*"),
        dead_ends=F.count_if(is_dangling),
    )
    uniform_score = 1 / max(counts["nodes"], 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    dangling_mass = counts["dead_ends"] * uniform_score
    with sparse_matrix(edges, nodes) as matrix:
        for _ in range(MAX_ITERATIONS):
            new_score = (
                1 - damping + damping * dangling_mass
            ) * uniform_score + damping * F.col("inflow")
            updated = matrix.multiply(
                scores, F.col("score") / F.col("out_weight"), scores, "inflow"
            )
            updated, metrics = materialize_with_metrics(
                updated.withColumns(
                    {"score": new_score, "change": F.abs(new_score - F.col("score"))}
                ).drop("inflow"),
                change=F.zeroifnull(F.max("change")),
                stranded=F.zeroifnull(F.sum(F.when(is_dangling, F.col("score")))),
            )
            scores, dangling_mass = updated.drop("change"), metrics["stranded"]
            if metrics["change"] <= tolerance * (1 - damping) * uniform_score:
                return scores.select("id", "in_weight", "score")
    raise ConvergenceError(f"scores still change after {MAX_ITERATIONS} iterations")
