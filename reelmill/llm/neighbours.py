"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each hash rotates a unit vector and returns the nearest signed axis; see Andoni et al., "Practical and Optimal LSH
for Angular Distance" (2015). Every vector is assigned to one bucket per table. A query probes its top-scoring buckets,
and the candidates are ranked by exact inner product. Buckets are shuffle-joined, with skewed ones split into tiles.

The probe count is calibrated on the data: brute-force search gives the ground truth for a bounded sample of queries,
and the search uses the fewest probes that reach the target recall on that sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.buckets import assign_tiles
from reelmill.llm.vectors import (
    as_matrix,
    is_finite_nonzero_vector,
    padded_width,
    apply_random_rotation,
    rowwise_dot,
    normalise_rows,
)
from reelmill.operators.joins import lookup_join, union_by_name
from reelmill.sources.workspace import materialize, materialize_with_metrics

MATCH_SCHEMA = "query_id long, vec_id long, score double"
MATRIX_CELLS_PER_BATCH = 1 << 21


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``k`` largest entries, in descending order."""
    columns = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, kind="stable")[:, :k]
    )
    return columns, np.take_along_axis(values, columns, axis=1)


@dataclass(frozen=True)
class CrossPolytopes:
    """Cross-polytope LSH index. Bucket ids combine one hash per entry of ``axes``, which gives its number of axes."""

    width: int
    axes: tuple[int, ...]
    tables: int
    seed: int

    @classmethod
    def for_buckets(
        cls, target_buckets: float, width: int, tables: int, seed: int
    ) -> "CrossPolytopes":
        """Start with one full-width hash and add more to approach ``target_buckets``; the last may use fewer axes."""
        axes = [width]
        while next_n_axes := min(
            width, int(target_buckets / math.prod(2 * n_axes for n_axes in axes) / 2)
        ):
            axes.append(next_n_axes)
        return cls(width, tuple(axes), tables, seed)

    @property
    def n_buckets(self) -> int:
        return math.prod(2 * n_axes for n_axes in self.axes)

    def buckets(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return each vector's top ``probes`` buckets by summed projection onto their axes, its own bucket first."""
        buckets = np.zeros((len(unit_vectors), 1), np.int64)
        scores = np.zeros((len(unit_vectors), 1))
        for hash_no, n_axes in enumerate(self.axes):
            coordinates = apply_random_rotation(
                unit_vectors, self.seed, table, hash_no
            )[:, :n_axes]
            vertices, proj = _top_k_per_row(
                np.hstack([coordinates, -coordinates]), probes
            )
            candidates = (buckets[:, :, None] * 2 * n_axes + vertices[:, None]).reshape(
                len(unit_vectors), -1
            )
            top_k, scores = _top_k_per_row(
                (scores[:, :, None] + proj[:, None]).reshape(len(unit_vectors), -1),
                probes,
            )
            buckets = np.take_along_axis(candidates, top_k, axis=1)
        return buckets

    def entries(self, vectors: DataFrame, probes: int) -> DataFrame:
        """Return (vec_id, bucket) rows, with bucket ids that are unique across tables."""

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(self._rows_at_once(probes)):
                    unit_vectors = normalise_rows(
                        as_matrix(chunk["embedding"], self.width)
                    )
                    for table in range(self.tables):
                        buckets = (
                            self.buckets(unit_vectors, table, probes)
                            + table * self.n_buckets
                        )
                        ids = np.repeat(chunk["vec_id"].to_numpy(), buckets.shape[1])
                        yield pa.record_batch(
                            {"vec_id": ids, "bucket": buckets.ravel()}
                        )

        return vectors.select("vec_id", "embedding").mapInArrow(
            assign_buckets, "vec_id long, bucket long"
        )

    def probes_for(
        self,
        recall: float,
        queries: np.ndarray,
        query_indices: np.ndarray,
        neighbours: np.ndarray,
    ) -> int:
        """Return the fewest probes per table for ``queries[query_indices]`` to reach ``recall`` on ``neighbours``."""
        neighbour_buckets = [
            self.buckets(neighbours, table, 1) for table in range(self.tables)
        ]
        max_probes = 32
        while True:
            required_probes = np.full(len(neighbours), max_probes + 1)
            batch_size = self._rows_at_once(max_probes)
            for table, buckets in enumerate(neighbour_buckets):
                for start in range(0, len(queries), batch_size):
                    batch_pairs = np.flatnonzero(
                        (query_indices >= start) & (query_indices < start + batch_size)
                    )
                    probed = self.buckets(
                        queries[start : start + batch_size], table, max_probes
                    )
                    hits, probe_ranks = np.nonzero(
                        probed[query_indices[batch_pairs] - start]
                        == buckets[batch_pairs]
                    )
                    np.minimum.at(required_probes, batch_pairs[hits], probe_ranks + 1)
            if (
                probes := int(np.quantile(required_probes, recall, method="higher"))
            ) <= max_probes:
                return probes
            max_probes *= 4

    def _rows_at_once(self, probes: int) -> int:
        return max(1, MATRIX_CELLS_PER_BATCH // (2 * self.width * probes))


def _find_nearest_candidates(
    queries: pa.Table, candidates: pa.Table, width: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates, prefiltered by a matrix product with a rounding error tolerance."""
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    query_vecs = as_matrix(queries["embedding"], width)
    candidate_vecs = as_matrix(candidates["embedding"], width)
    is_not_self = query_ids[:, None] != ids
    approx = np.where(is_not_self, query_vecs @ candidate_vecs.T, -np.inf)
    kth = -min(k, len(ids))
    tolerance = (
        4
        * width
        * np.finfo(float).eps
        * np.abs(query_vecs).sum(axis=1)
        * np.abs(candidate_vecs).max()
    )
    rows, columns = np.nonzero(
        is_not_self
        & ~(approx < (np.partition(approx, kth)[:, kth] - tolerance)[:, None])
    )
    chunks = np.array_split(
        np.arange(len(rows)), len(rows) * width // MATRIX_CELLS_PER_BATCH + 1
    )
    scores = np.concatenate(
        [
            rowwise_dot(query_vecs[rows[chunk]], candidate_vecs[columns[chunk]])
            for chunk in chunks
        ]
    )
    order = np.lexsort((ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` matches. Dense rank counts cross-table duplicates once and can limit pre-shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _calibrate_probe_count(
    vectors: DataFrame, sample: pa.Table, index: CrossPolytopes, k: int, recall: float
) -> int:
    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_candidates(
                sample, pa.table(batch), index.width, k
            ).to_batches()

    vectors = vectors.select("vec_id", "embedding")
    exact_top_k = F.broadcast(
        _rank_matches(vectors.mapInArrow(brute_force_search, MATCH_SCHEMA), k)
    )
    ground_truth = vectors.join(exact_top_k, "vec_id").toArrow()
    if not len(ground_truth):
        return 1
    queries, neighbours = (
        normalise_rows(as_matrix(tbl["embedding"], index.width))
        for tbl in (sample, ground_truth)
    )
    return index.probes_for(
        recall,
        queries,
        np.searchsorted(sample["vec_id"], ground_truth["query_id"]),
        neighbours,
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    rows_per_bucket: int = 500,
    sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's ``k`` approximate nearest neighbours, excluding itself.

    ``score`` is the inner product of the original vectors in double precision; ties go to the smaller vec_id. Every
    row is indexed; only ``recall`` is measured on a sample of at most ``sample_queries``. Queries with too few
    candidates are retried with more probes, so each gets ``k`` results or all available rows. Rows with a null vec_id
    or an invalid vector (null, zero, or with a null or non-finite component) are dropped. Rows are deduplicated by
    vec_id, keeping the greatest vector. Shorter vectors are zero-padded.
    """
    valid_vectors, metrics = materialize_with_metrics(
        vectors.filter(F.col("vec_id").isNotNull() & is_finite_nonzero_vector())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max("embedding").alias("embedding"), F.bool_or(is_query).alias("is_query")
        ),
        rows=F.count("*"),
        dimensions=F.max(F.size("embedding")),
    )
    width = padded_width(metrics["dimensions"] or 0)
    index = CrossPolytopes.for_buckets(
        metrics["rows"] / rows_per_bucket, width, tables, seed
    )
    index_entries = materialize(index.entries(valid_vectors, 1)).withColumn(
        "is_left", F.lit(False)
    )

    queries = valid_vectors.filter("is_query")
    sample = (
        queries.orderBy(F.xxhash64(F.lit(seed), "vec_id"))
        .limit(sample_queries)
        .toArrow()
        .sort_by("vec_id")
    )
    probes = (
        _calibrate_probe_count(valid_vectors, sample, index, k, recall)
        if len(sample)
        else 1
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_left = tile["is_left"].to_numpy()
        return _find_nearest_candidates(
            tile.filter(is_left), tile.filter(~is_left), width, k
        )

    results = []
    expected_count = min(k, metrics["rows"] - 1)
    while True:
        probe_entries = materialize(index.entries(queries, probes)).withColumn(
            "is_left", F.lit(True)
        )
        tiles = assign_tiles(
            probe_entries.union(index_entries),
            ["bucket"],
            "vec_id",
            2 * rows_per_bucket,
        )
        tiles = lookup_join(tiles, valid_vectors.drop("is_query"), "vec_id").groupBy(
            "bucket", "tile"
        )
        matches = _rank_matches(tiles.applyInArrow(search_tile, MATCH_SCHEMA), k)
        matches = matches.withColumn(
            "found", F.count("*").over(Window.partitionBy("query_id"))
        )
        results.append(
            materialize(matches.filter(F.col("found") == expected_count).drop("found"))
        )
        completed = (
            results[-1]
            .filter(F.col("rank") == 1)
            .select(F.col("query_id").alias("vec_id"))
        )
        queries, pending = materialize_with_metrics(
            queries.join(completed, "vec_id", "left_anti"), rows=F.count("*")
        )
        if not pending["rows"] or probes >= index.n_buckets:
            return union_by_name(*results)
        probes *= 8
