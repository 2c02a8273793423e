"""Cosine nearest neighbours of sparse non-negative vectors, without materializing or shuffling all pairs.

A few common terms make nearly all vectors overlap, so bound-based pruning is ineffective. The vectors are instead
hash-partitioned into groups of bounded size, and each *tile* (a pair of groups) is multiplied within one task: common
terms as dense matrices, rare terms through an inverted index. Each tile emits only the top ``k`` per vector.
Computation is quadratic in the number of vectors; per-task memory is independent of it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmill.operators.joins import every_share, lookup_join, hash_salt
from reelmill.operators.ranking import top_k
from reelmill.sources.workspace import materialize

CELLS_PER_GROUP = 1_000_000
MIN_CELLS_PER_GROUP = 20_000
VECTOR_BATCH_SIZE = 64
OTHERS_AT_ONCE = 4_096
# A term is common if it occurs in at least 1 / COMMON_TERM_DIVISOR of the vectors.
COMMON_TERM_DIVISOR = 20
SINGLE_PRECISION_QUALITY = 0.99


def find_sparse_neighbours(
    cells: DataFrame,
    k: int,
    min_quality: float = 0.9,
    cells_per_group: int = CELLS_PER_GROUP,
) -> DataFrame:
    """Return each vector's top ``k`` neighbours as (id, other_id, cosine, rank_no).

    ``cells`` holds the sparse matrix entries (id, term, weight), one row per id and term.

    Cosines are exact and positive. Their sum is at least ``min_quality`` times that of the true top ``k``: only
    rounding error can displace a neighbour, and selection uses the faster float32 if ``min_quality`` allows it.
    """
    postings = _build_postings(cells.filter(F.col("weight") > 0))
    n_cells = postings.count()
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    min_parallel_groups = min(
        math.ceil(math.sqrt(2 * n_cores)), n_cells // MIN_CELLS_PER_GROUP + 1
    )
    n_groups = max(min_parallel_groups, math.ceil(n_cells / cells_per_group))
    dtype = np.float32 if min_quality <= SINGLE_PRECISION_QUALITY else np.float64

    def group_by_tile(tile_id: Column) -> GroupedData:
        """Replicate postings and group by tile. ``toDF`` re-aliases the columns to avoid self-join ambiguity."""
        replicated = (
            postings.withColumn("met", every_share(F.lit(n_groups)))
            .withColumn("tile", tile_id)
            .drop("met")
        )
        return (
            replicated.toDF(*replicated.columns)
            .repartitionById(n_groups**2, "tile")
            .groupBy("tile")
        )

    group = hash_salt(n_groups, "id")
    other_group = F.col("met")
    id_type = cells.schema["id"].dataType.simpleString()
    tiles = group_by_tile(group * n_groups + other_group).cogroup(
        group_by_tile(other_group * n_groups + group)
    )
    candidates = tiles.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k, dtype),
        f"id {id_type}, other_id {id_type}, score double",
    )
    pairs = materialize(
        top_k(candidates, ["id"], [F.desc("score"), "other_id"], k).select(
            "id", "other_id"
        )
    )
    return top_k(
        _with_cosines(pairs, postings), ["id"], [F.desc("cosine"), "other_id"], k
    )


def _build_postings(cells: DataFrame) -> DataFrame:
    """L2-normalize the vectors and drop terms that occur in only one vector."""
    cells = materialize(cells)
    norms = cells.groupBy("id").agg(F.sqrt(F.sum(F.pow("weight", 2))).alias("length"))
    shared_terms = cells.groupBy("term").count().filter(F.col("count") > 1)
    with_norms = lookup_join(
        lookup_join(cells, norms, "id"), shared_terms, "term", "left_semi"
    )
    return materialize(
        with_norms.select(
            "id", "term", (F.col("weight") / F.col("length")).alias("weight")
        )
    )


@dataclass(frozen=True)
class _Matrix:
    """Sparse matrix of ``n_rows`` vectors in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, cells: pa.Table, ids: pa.Array, vocabulary: pa.Array, dtype: type
    ) -> "_Matrix":
        rows = pc.index_in(cells["id"], ids).to_numpy()
        terms = pc.index_in(cells["term"], vocabulary).to_numpy()
        order = np.argsort(rows.astype(np.int64) << 32 | terms)
        return cls(
            len(ids),
            rows[order],
            terms[order],
            cells["weight"].to_numpy()[order].astype(dtype),
        )

    def slices(self, n_rows: int) -> Iterator[tuple[int, "_Matrix"]]:
        starts = range(0, self.n_rows, n_rows)
        bounds = np.searchsorted(self.rows, [*starts, self.n_rows])
        for start, s in zip(starts, map(slice, bounds, bounds[1:])):
            yield start, _Matrix(
                min(n_rows, self.n_rows - start),
                self.rows[s] - start,
                self.terms[s],
                self.weights[s],
            )


class _TermIndex:
    """Index for computing dot products: a dense matrix for common terms and posting lists for rare terms."""

    def __init__(self, vectors: _Matrix, n_terms: int) -> None:
        term_counts = np.bincount(vectors.terms, minlength=n_terms)
        is_common = term_counts * COMMON_TERM_DIVISOR >= vectors.n_rows
        self._columns = np.where(is_common, is_common.cumsum() - 1, -1)
        self._n_common = is_common.sum()
        self._common = self._common_part(vectors).T
        self._lengths = np.where(is_common, 0, term_counts)
        self._ends = self._lengths.cumsum()
        rare_idx = np.flatnonzero(~is_common[vectors.terms])
        rare_idx = rare_idx[np.argsort(vectors.terms[rare_idx], kind="stable")]
        self._rows = vectors.rows[rare_idx].astype(np.intp)
        self._weights = vectors.weights[rare_idx]

    def products(self, vectors: _Matrix) -> np.ndarray:
        """Return the dot products, with one row per input vector and one column per indexed vector."""
        scores = self._common_part(vectors) @ self._common
        lengths = self._lengths[vectors.terms]
        posting_idx = np.repeat(
            self._ends[vectors.terms] - lengths.cumsum(), lengths
        ) + np.arange(lengths.sum())
        flat_idx = (
            np.repeat(vectors.rows.astype(np.intp) * scores.shape[1], lengths)
            + self._rows[posting_idx]
        )
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            np.repeat(vectors.weights, lengths) * self._weights[posting_idx],
        )
        return scores

    def _common_part(self, vectors: _Matrix) -> np.ndarray:
        dense = np.zeros((vectors.n_rows, self._n_common), vectors.weights.dtype)
        columns = self._columns[vectors.terms]
        dense[vectors.rows[columns >= 0], columns[columns >= 0]] = vectors.weights[
            columns >= 0
        ]
        return dense


def _top_k_in_tile(
    cells: pa.Table, other_cells: pa.Table, k: int, dtype: type
) -> pa.Table:
    """Return each vector's top ``k`` neighbours with a positive ``score``, breaking ties by smaller id."""
    ids, other_ids = (table["id"].unique().sort() for table in (cells, other_cells))
    vocabulary = other_cells["term"].unique().sort()
    vectors = _Matrix.of(
        cells.filter(pc.is_in(cells["term"], vocabulary)), ids, vocabulary, dtype
    )
    batches = list(vectors.slices(VECTOR_BATCH_SIZE))
    self_idx = pc.index_in(ids, other_ids).fill_null(-1).to_numpy()

    # The first k columns hold the running top k; the last k hold the top k of the current block.
    top_idx = np.zeros((len(ids), 2 * k), np.int32)
    top_scores = np.zeros((len(ids), 2 * k), dtype)
    for offset, block in _Matrix.of(other_cells, other_ids, vocabulary, dtype).slices(
        OTHERS_AT_ONCE
    ):
        index = _TermIndex(block, len(vocabulary))
        in_block = self_idx // OTHERS_AT_ONCE == offset // OTHERS_AT_ONCE
        for start, batch in batches:
            scores = index.products(batch)
            rows = np.arange(batch.n_rows)
            batch_slice = slice(start, start + batch.n_rows)
            scores[
                in_block[batch_slice],
                self_idx[batch_slice][in_block[batch_slice]] - offset,
            ] = 0
            for slot in range(k, 2 * k):
                columns = scores.argmax(axis=1)
                top_idx[batch_slice, slot], top_scores[batch_slice, slot] = (
                    offset + columns,
                    scores[rows, columns],
                )
                scores[rows, columns] = 0
        order = np.argsort(-top_scores, axis=1, kind="stable")
        top_idx = np.take_along_axis(top_idx, order, 1)
        top_scores = np.take_along_axis(top_scores, order, 1)

    rows, slots = np.nonzero(top_scores[:, :k])
    scores = top_scores[rows, slots].astype(float)
    return pa.table(
        {
            "id": ids.take(rows),
            "other_id": other_ids.take(top_idx[rows, slots]),
            "score": scores,
        }
    )


def _with_cosines(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute each pair's exact cosine. Look up the shorter vector in the longer to avoid replicating large vectors."""
    cells = postings.select("id", "term", "weight")
    keys = pairs.columns
    sizes = cells.groupBy("id").agg(F.count("*").alias("size"))
    sized = lookup_join(
        lookup_join(pairs, sizes, "id"),
        sizes.toDF("other_id", "other_size"),
        "other_id",
        spread_by=keys,
    )
    ids = F.when(
        F.col("size") <= F.col("other_size"), F.array("id", "other_id")
    ).otherwise(F.array("other_id", "id"))
    ordered_pairs = sized.select(*keys, ids[0].alias("short"), ids[1].alias("long"))
    short_terms = lookup_join(
        materialize(ordered_pairs),
        cells.toDF("short", "term", "x"),
        "short",
        spread_by=keys,
    )
    matched_terms = lookup_join(
        short_terms, cells.toDF("long", "term", "y"), ["long", "term"], spread_by=keys
    )
    return matched_terms.groupBy(*keys).agg(
        F.least(F.sum(F.col("x") * F.col("y")), F.lit(1.0)).alias("cosine")
    )
