"""Select each user's top unseen movies from a global ranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import top_k

BITMAP_PAGE_BITS = 64


def _page_start_marker(page: Column) -> Column:
    return F.struct(
        page.cast("bigint").alias("page"),
        F.expr("0L").alias("mask"),
        F.lit(True).alias("is_open"),
    )


def top_k_unseen(seen: DataFrame, ranking: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` unseen movies for each user in ``seen`` (user_id, movie_id), numbered by ``rank_no``.

    ``ranking`` has movie_id, a consecutive 1-based ``position``, and any pass-through columns.

    To avoid a cross join of users and the ranking, the ranking is split into pages of 64 and each user's seen movies
    are encoded as one bitmask per page. A page is scanned only if it is the first page or the previous page has
    fewer than ``k`` unseen movies.
    """
    if k > BITMAP_PAGE_BITS:
        raise ValueError(f"k must be at most {BITMAP_PAGE_BITS}")
    movie_offsets = ranking.select("movie_id", (F.col("position") - 1).alias("place"))
    seen_masks = (
        lookup_join(seen, movie_offsets, "movie_id", "left")
        .groupBy(
            "user_id",
            F.expr(f"coalesce(place div {BITMAP_PAGE_BITS}, 0)").alias("page"),
        )
        .agg(
            F.expr(
                f"coalesce(bit_or(shiftleft(1L, int(place % {BITMAP_PAGE_BITS}))), 0L)"
            ).alias("mask")
        )
    )
    needs_next_page = BITMAP_PAGE_BITS - F.bit_count("mask") < k
    page_entries = F.array(
        F.struct("page", "mask", F.lit(False).alias("is_open")),
        _page_start_marker(F.lit(0)),
        _page_start_marker(F.when(needs_next_page, F.col("page") + 1).otherwise(0)),
    )
    pages_to_scan = (
        seen_masks.select("user_id", F.inline(page_entries))
        .groupBy("user_id", "page")
        .agg(F.bit_or("mask").alias("mask"), F.bool_or("is_open").alias("is_open"))
        .filter("is_open")
    )
    last_bit = F.least(F.bit_count("mask") + k, F.lit(BITMAP_PAGE_BITS)) - 1
    unseen_positions = (
        pages_to_scan.withColumn("bit", F.explode(F.sequence(F.lit(0), last_bit)))
        .filter(F.getbit("mask", "bit") == 0)
        .select(
            "user_id",
            (F.col("page") * BITMAP_PAGE_BITS + F.col("bit") + 1).alias("position"),
        )
    )
    top_positions = top_k(unseen_positions, ["user_id"], ["position"], k)
    return lookup_join(top_positions, ranking, "position", spread_by=["user_id"]).drop(
        "position"
    )
