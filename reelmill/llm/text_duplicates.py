"""Group near-duplicate texts using a multi-index Hamming join on their MinHash signatures.

Only the connected components are needed, so pairs of already connected documents can be skipped:

1. Identical texts are deduplicated.
2. Each index bucket has a pivot, and each document is compared with a few of its pivots. Documents linked to the
   same pivot form a *star* graph, so a group of any size is connected with a linear number of comparisons.
3. Buckets that span multiple stars are searched exhaustively, in tiles, comparing only pairs from different stars.

Every link is verified against the full shingle sets, and the groups are the same as if all candidates were checked.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.llm.buckets import filter_by_ids, assign_tiles
from reelmill.llm.minhash import TABLE_BITS, MinHash, Sketches
from reelmill.llm.texts import (
    concat_aranges,
    list_offsets,
    split_ranges_by_weight,
    split_batches_by_bytes,
    text_or_empty,
)
from reelmill.operators.graphs import connected_components
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import first_per_key, top_k
from reelmill.session import get_task_count
from reelmill.sources.workspace import materialize

PIVOTS_TRIED_FIRST = 3
ANY_TABLE = -1
PAIRS_PER_BATCH = 50_000
SETS_PER_BATCH = 32
LINKS_PER_BATCH = 10_000


def _find_shared_buckets(distinct_sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (key, doc_id, pivot) rows for buckets with at least two members.

    The pivot, a (buckets, doc_id) struct, is the member in the most shared buckets, and so the most representative.
    """
    keys = minhash.keys(distinct_sketches.select("doc_id", "sketch.signature"))
    shared_keys = materialize(
        keys.groupBy("key").count().where(F.col("count") > 1).select("key")
    )
    members = lookup_join(keys, shared_keys, "key", "left_semi", spread_by=["doc_id"])
    members = materialize(
        members.withColumn("buckets", F.count("*").over(Window.partitionBy("doc_id")))
    )
    pivots = members.groupBy("key").agg(
        F.max(F.struct("buckets", "doc_id")).alias("pivot")
    )
    return materialize(
        lookup_join(members.drop("buckets"), pivots, "key", spread_by=["doc_id"])
    )


def _build_pivot_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per pivot (right side), assigning each document (left side) to its most frequent pivots."""
    non_pivots = members.where(F.col("doc_id") != F.col("pivot.doc_id"))
    pivot_counts = (
        non_pivots.repartition("doc_id")
        .groupBy("doc_id", F.col("pivot").alias("bucket"))
        .count()
    )
    top_pivots = top_k(
        pivot_counts,
        ["doc_id"],
        [F.desc("count"), F.desc("bucket")],
        PIVOTS_TRIED_FIRST,
    )
    buckets = top_pivots.select(
        "bucket", F.explode(F.array("doc_id", "bucket.doc_id")).alias("doc_id")
    ).distinct()
    is_left = F.col("doc_id") != F.col("bucket.doc_id")
    return buckets.withColumns(
        {
            "is_left": is_left,
            "star": F.when(is_left, F.col("doc_id")),
            "table": F.lit(ANY_TABLE),
        }
    )


def _build_cross_component_buckets(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Build index buckets with all members on the right side, and those outside the pivot's star on the left."""
    buckets = members.select(
        F.col("key").alias("bucket"), "doc_id", F.col("pivot.doc_id").alias("pivot")
    )
    buckets = lookup_join(
        buckets, stars.toDF("pivot", "pivot_star"), "pivot", "left"
    ).join(stars, "doc_id", "left")
    star = F.nullif(F.coalesce("star", "doc_id"), F.coalesce("pivot_star", "pivot"))
    is_left = F.explode(
        F.when(star.isNull(), F.lit([False])).otherwise(F.lit([True, False]))
    )
    table = F.pmod("bucket", 1 << TABLE_BITS)
    return buckets.select(
        "bucket",
        "doc_id",
        is_left.alias("is_left"),
        star.alias("star"),
        table.alias("table"),
    )


def _candidates(tiles: pa.RecordBatch, minhash: MinHash) -> pa.RecordBatch:
    """Return (tile, doc_id, partners) rows for the members of ``tiles`` that belong to a candidate pair."""
    members = tiles["members"].flatten()
    offsets = list_offsets(tiles["members"])
    tile_idx = np.repeat(np.arange(len(tiles)), np.diff(offsets))
    sketches = Sketches.of(members.field("sketch"))
    ids, is_left = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("doc_id", "is_left")
    )
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    right_offsets = np.searchsorted(right, offsets)
    n_right = np.diff(right_offsets)[tile_idx[left]]
    src = np.repeat(left, n_right)
    dst = right[
        np.repeat(right_offsets[tile_idx[left]], n_right) + concat_aranges(n_right)
    ]

    # Pairs between two left-side stars appear twice, so keep one. The pivot's star, null here, is only on the right.
    stars = members.field("star")
    is_canonical = (
        pc.less(stars.take(src), stars.take(dst))
        .fill_null(True)
        .to_numpy(zero_copy_only=False)
    )
    src, dst = src[is_canonical], dst[is_canonical]
    first_table = minhash.first_tables(sketches, src, dst)
    tile_table = tiles["table"].to_numpy()[tile_idx[src]]
    is_candidate = (first_table >= 0) & (
        (tile_table == first_table) | (tile_table == ANY_TABLE)
    )
    src, dst = src[is_candidate], dst[is_candidate]

    candidate_idx = np.union1d(src, dst)
    partners = pa.ListArray.from_arrays(
        np.append(np.searchsorted(src, candidate_idx), len(src)), ids[dst]
    )
    columns = {
        "tile": tiles["tile"].take(tile_idx[candidate_idx]),
        "doc_id": ids[candidate_idx],
        "partners": partners,
    }
    return pa.record_batch(columns)


def _find_spanning_links(
    rows: list[dict], minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of one tile's verified links, skipping pairs that are already connected."""
    texts = defaultdict(set)
    components = {}
    get_shingles = lru_cache(SETS_PER_BATCH)(minhash.shingles)
    for row in rows:
        texts[row["doc_id"]].add(row["text"])
        components[row["doc_id"]] = {row["doc_id"]}
    for src, dst in (
        (row["doc_id"], partner) for row in rows for partner in row["partners"]
    ):
        text_pairs = product(texts[src], texts[dst])
        if dst not in components[src] and any(
            minhash.links(get_shingles(a), get_shingles(b)) for a, b in text_pairs
        ):
            smaller, larger = sorted([components[src], components[dst]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
            yield src, dst


def _find_verified_links(
    buckets: DataFrame,
    distinct_sketches: DataFrame,
    docs: DataFrame,
    minhash: MinHash,
    rows_per_side: int,
) -> DataFrame:
    """Return (tile, doc_id, partner) rows for verified links between the left and right sides of ``buckets``.

    Each tile is processed twice: first with sketches to generate candidates, then with only the candidates' texts to
    verify them. Candidate pairs are never exploded into rows, and a pair that shares multiple buckets is emitted
    only in the first.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_pairs = np.diff(list_offsets(batch["members"])) ** 2 // 4
            yield from (
                _candidates(batch[start:stop], minhash)
                for start, stop in split_ranges_by_weight(max_pairs, PAIRS_PER_BATCH)
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches)
            for row in batch.to_pylist()
        )
        links = (
            {"tile": tile, "doc_id": src, "partner": dst}
            for tile, tile_rows in groupby(rows, itemgetter("tile"))
            for src, dst in _find_spanning_links(list(tile_rows), minhash)
        )
        while link_batch := list(islice(links, LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(link_batch, to_arrow_schema(link_schema))

    tiles = (
        assign_tiles(materialize(buckets), ["bucket"], "doc_id", rows_per_side)
        .join(distinct_sketches, "doc_id")
        .groupBy(F.struct("bucket", "tile").alias("tile"), "table")
        .agg(
            F.collect_list(F.struct("doc_id", "is_left", "star", "sketch")).alias(
                "members"
            )
        )
    )
    key_ddl = f"tile {tiles.schema['tile'].dataType.simpleString()}, doc_id long"
    link_schema = StructType.fromDDL(f"{key_ddl}, partner long")
    candidates = materialize(
        tiles.mapInArrow(generate_candidates, f"{key_ddl}, partners array<long>")
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    with_texts = candidates.join(
        filter_by_ids(texts, candidates.select("doc_id")).distinct(), "doc_id"
    )
    return materialize(
        with_texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_candidates, link_schema)
    )


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), rows_per_side: int = 250
) -> DataFrame:
    """Return one (doc_id, n_shingles, component_id, kept) row for each (doc_id, text) row in ``docs``.

    ``component_id`` is the smallest doc_id in the connected component, and that document is flagged as ``kept``.
    Words are split on ASCII whitespace, with A-Z lowercased. Null, empty or blank texts are never linked. Nor are
    rows with a null doc_id, which are kept with a null ``component_id``. Rows with the same doc_id share a group.
    """
    sketches = materialize(minhash.sketches(docs))
    can_link = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    canonical_docs = materialize(
        sketches.where(can_link)
        .groupBy(
            "text_digest", F.struct("n_shingles", "signature", "parity").alias("sketch")
        )
        .agg(F.min("doc_id").alias("original"))
        .repartition(get_task_count(docs.sparkSession), "original")
    )
    distinct_sketches = canonical_docs.select(
        F.col("original").alias("doc_id"), "sketch"
    )

    members = _find_shared_buckets(distinct_sketches, minhash)
    pivot_links = _find_verified_links(
        _build_pivot_buckets(members), distinct_sketches, docs, minhash, rows_per_side
    )
    stars = materialize(
        pivot_links.groupBy("doc_id").agg(F.max("tile.bucket")["doc_id"].alias("star"))
    )
    cross_links = _find_verified_links(
        _build_cross_component_buckets(members, stars),
        distinct_sketches,
        docs,
        minhash,
        rows_per_side,
    )
    components = connected_components(
        pivot_links.drop("tile").union(cross_links.drop("tile"))
    ).toDF("original", "root")

    digest_groups = canonical_docs.join(components, "original", "left").select(
        "text_digest", F.coalesce("root", "original")
    )
    digest_groups = digest_groups.toDF("text_digest", "group")
    rows = lookup_join(
        sketches.select("doc_id", "n_shingles", "text_digest"),
        digest_groups,
        "text_digest",
        "left",
    )
    component_id = F.when(can_link, F.col("group")).otherwise(F.col("doc_id"))
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs`` to one unchanged row per group, even if that row repeats. Keep all null-doc_id rows."""
    groups = find_near_duplicate_groups(docs, minhash)
    doc_status = materialize(
        groups.groupBy("doc_id").agg(
            F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
        )
    )
    has_duplicate_id = F.col("rows") > 1
    unique_id_docs = filter_by_ids(
        docs,
        doc_status.where(~F.col("kept") | has_duplicate_id).select("doc_id"),
        "left_anti",
    )
    duplicate_id_docs = filter_by_ids(
        docs, doc_status.where(F.col("kept") & has_duplicate_id).select("doc_id")
    )
    deduplicated = first_per_key(
        duplicate_id_docs.select("doc_id", "text", F.struct("*").alias("row")),
        ["doc_id"],
        [F.desc("text")],
    )
    return unique_id_docs.union(deduplicated.select("row.*"))
