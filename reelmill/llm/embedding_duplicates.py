"""Group near-duplicate embeddings with an exact similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity of at least ``t`` are within squared distance ``2 - 2 t``. After rotating them
and splitting their coordinates into blocks, at least one block must be within its proportional share of that
distance. Each block is range-joined separately, and the union of candidates is verified on the original vectors.

The range join partitions each block's subspace into grid cells. A vector is assigned to one cell and probes the
cells within range. Oversized cells are split into tiles, which emit counts and a spanning forest instead of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.buckets import assign_tiles
from reelmill.llm.texts import concat_aranges
from reelmill.llm.vectors import (
    as_matrix,
    is_finite_nonzero_vector,
    padded_width,
    apply_random_rotation,
    normalise_rows,
)
from reelmill.operators.graphs import connected_components
from reelmill.operators.joins import lookup_join
from reelmill.sources.workspace import materialize, materialize_with_metrics

# Rotated coordinates are quantised to multiples of 1 / GRID_SIZE. Squared distances are then integers that float32
# represents exactly, so all tasks agree on the first block in which a pair is within range and count it only there.
GRID_SIZE = 1900
VECTORS_PER_BATCH = 1024


@dataclass(frozen=True)
class _Subspaces:
    threshold: float
    width: int
    block_width: int
    seed: int

    @property
    def budget(self) -> float:
        """The maximum squared distance per block in grid units, allowing for worst-case rounding error."""
        block_sq_dist = (2 - 2 * self.threshold) * self.block_width / self.width
        return float(
            np.ceil(
                (GRID_SIZE * np.sqrt(block_sq_dist) + np.sqrt(self.block_width)) ** 2
            )
        )

    def blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        coordinates = np.rint(
            GRID_SIZE * apply_random_rotation(unit_vectors, self.seed)
        ).astype(np.float32)
        return np.split(coordinates, self.width // self.block_width, axis=1)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (right**2).sum(axis=1) - (2 * left) @ right.T <= self.budget - (
            left**2
        ).sum(axis=1)[:, None]

    def cells(
        self, block: np.ndarray, depth: int, budget: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) pairs within squared distance ``budget``, over ``2 ** depth`` equiprobable cells."""
        rows, cells, slack = (
            np.arange(len(block)),
            np.zeros(len(block), np.int64),
            np.full(len(block), float(budget)),
        )
        normal = NormalDist(0, GRID_SIZE / np.sqrt(self.width))
        for axis in range(min(depth, self.block_width)):
            n_bins = 1 << len(range(axis, depth, self.block_width))
            edges = np.array(
                [
                    -np.inf,
                    *(
                        round(normal.inv_cdf(i / n_bins)) + 0.5
                        for i in range(1, n_bins)
                    ),
                    np.inf,
                ]
            )
            first, last = (
                np.searchsorted(edges, block[rows, axis] + sign * np.sqrt(slack)) - 1
                for sign in (-1, 1)
            )
            n_probes = last - first + 1
            rows, cells, slack, bin_idx = (
                np.repeat(values, n_probes) for values in (rows, cells, slack, first)
            )
            bin_idx += concat_aranges(n_probes)
            delta = block[rows, axis] - np.clip(
                block[rows, axis], edges[bin_idx], edges[bin_idx + 1]
            )
            cells, slack = cells * n_bins + bin_idx, np.maximum(slack - delta**2, 0)
        return rows, cells

    def placements(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield cell assignments for both sides of the join.

        Each point is on the build (right) side of its own cell, and on the probe (left) side of that cell and any
        higher-numbered cells within range.
        """
        for batch in batches:
            for depth in np.unique(batch["depth"]).tolist():
                points_at_depth = pa.table(
                    batch.filter(batch["depth"].to_numpy() == depth)
                )
                for points in points_at_depth.to_batches(VECTORS_PER_BATCH):
                    yield from self._place(points, depth)

    def _place(self, points: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
        for block_idx, block in enumerate(
            self.blocks(normalise_rows(as_matrix(points["embedding"], self.width)))
        ):
            build_rows, build_cells = self.cells(block, depth, 0)
            probe_rows, probe_cells = self.cells(block, depth, self.budget)
            mask = probe_cells >= build_cells[probe_rows]
            for rows, cells, is_left in (build_rows, build_cells, False), (
                probe_rows[mask],
                probe_cells[mask],
                True,
            ):
                assignments = (
                    points.select(["point", "label"])
                    .take(rows)
                    .append_column("cell", pa.array(cells))
                )
                assignments = assignments.append_column(
                    "block", pa.repeat(block_idx, len(rows))
                )
                yield assignments.append_column(
                    "is_left", pa.repeat(is_left, len(rows))
                )

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Return (point, vec_id, n_links, root) rows for the points with at least one match in this tile."""
        block_idx, cell, depth = (
            tile[name][0].as_py() for name in ("block", "cell", "depth")
        )
        points, ids, copies, is_left = (
            tile[name].to_numpy() for name in ("point", "vec_id", "copies", "is_left")
        )
        unit_vectors = normalise_rows(as_matrix(tile["embedding"], self.width))
        *previous_blocks, block = self.blocks(unit_vectors)[: block_idx + 1]
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(~is_left)

        is_from_other_cell = self.cells(block[left], depth, 0)[1] != cell
        pairs = self.are_close(block[left], block[right])
        pairs &= np.where(is_from_other_cell, -1, points[left])[:, None] < points[right]
        row_mask = pairs.any(axis=1)
        column_mask = pairs.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        pairs = pairs[row_mask][:, column_mask]
        for previous_block in previous_blocks:
            pairs &= ~self.are_close(previous_block[left], previous_block[right])
        pairs &= unit_vectors[left] @ unit_vectors[right].T >= self.threshold

        src, dst = np.nonzero(pairs)
        members = np.concatenate([left, right])
        n_links = np.concatenate([pairs @ copies[right], copies[left] @ pairs])
        roots = _find_component_roots(ids[members], src, len(left) + dst)
        matches = pa.table(
            {
                "point": points[members],
                "vec_id": ids[members],
                "n_links": n_links,
                "root": roots,
            }
        )
        return matches.filter(n_links > 0)


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each ID to the smallest in its connected component. Edge endpoints ``src`` and ``dst`` index into ``ids``."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    parents = np.arange(len(unique_ids))
    src = nodes[src]
    dst = nodes[dst]
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return unique_ids[parents[nodes]]


def find_duplicate_embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    block_width: int = 8,
    rows_per_cell: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Two rows match if they share a label and their cosine similarity is at least ``threshold``; there are no false
    negatives. ``component_id`` is the smallest vec_id in the connected component, and that vector is marked ``kept``.
    Rows with a null label, a null vec_id or an invalid vector (null, zero, or with a null or non-finite element)
    never match and are always kept. Duplicate rows count as separate vectors. Shorter vectors are zero-padded.
    """
    if not -1 <= threshold <= 1 or block_width != padded_width(block_width):
        raise ValueError(
            "the threshold must be a cosine, and the block width a power of two"
        )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite_nonzero_vector()
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    valid_rows = rows.filter(F.col("digest").isNotNull())
    distinct_vectors, metrics = materialize_with_metrics(
        valid_rows.groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("point", F.monotonically_increasing_id()),
        dimensions=F.max(F.size("embedding")),
    )
    subspaces = _Subspaces(
        threshold,
        max(padded_width(metrics["dimensions"] or 0), block_width),
        block_width,
        seed,
    )

    depth = F.greatest(F.ceil(F.log2(F.count("*") / rows_per_cell)), F.lit(0))
    depths = materialize(distinct_vectors.groupBy("label").agg(depth.alias("depth")))
    points = lookup_join(
        distinct_vectors.drop("digest"), depths, "label", spread_by=["point"]
    )
    schema = f"point long, label {vectors.schema['label'].dataType.simpleString()}, cell long, block long"
    assignments = materialize(
        points.mapInArrow(subspaces.placements, f"{schema}, is_left boolean")
    )
    cell_keys = ["label", "block", "cell"]
    tiles = lookup_join(
        assign_tiles(assignments, cell_keys, "point", rows_per_cell),
        points.drop("label"),
        "point",
    )
    matches = materialize(
        tiles.groupBy(*cell_keys, "tile").applyInArrow(
            lambda tile: subspaces.join_tile(tile),
            "point long, vec_id long, n_links long, root long",
        )
    )

    components = connected_components(matches.select("vec_id", "root")).toDF(
        "vec_id", "root"
    )
    link_counts = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    results_by_digest = (
        distinct_vectors.join(link_counts, "point", "left")
        .join(components, "vec_id", "left")
        .select(
            "digest",
            F.zeroifnull("n_links") + F.col("copies") - 1,
            F.coalesce("root", "vec_id"),
        )
        .toDF("digest", "n_links", "root")
    )
    component_id = F.coalesce("root", "vec_id")
    invalid_rows = rows.filter(F.col("digest").isNull()).select("vec_id")
    return (
        lookup_join(valid_rows.select("vec_id", "digest"), results_by_digest, "digest")
        .unionByName(invalid_rows, allowMissingColumns=True)
        .select(
            "vec_id",
            F.zeroifnull("n_links"),
            component_id,
            F.col("vec_id").eqNullSafe(component_id),
        )
        .toDF("vec_id", "n_links", "component_id", "kept")
    )
