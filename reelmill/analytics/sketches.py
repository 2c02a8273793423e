"""Approximate aggregations using bounded-size sketches, built independently per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.movies import explode_ratings_by_genre

AUDIENCE_SKETCH_BITS = 15
QUANTILE_ACCURACY = 10_000
MAX_TRACKED_TAGS = 4_096


def build_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings and build a HyperLogLog sketch of user IDs (standard error 0.6%) per genre and year."""
    return (
        explode_ratings_by_genre(ratings, movies)
        .groupBy("genre", "rating_year")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("raters"),
        )
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre, yearly and overall (period 'all'), from ``build_audience_sketches``."""
    periods = F.explode(F.array(F.col("rating_year").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_users"),
        )
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate yearly percentiles of rating counts per movie and per user, with at most 0.01% rank error."""
    entities = ratings.select(
        "rating_year", F.col("movie_id").alias("movie"), F.col("user_id").alias("user")
    )
    estimates = F.percentile_approx(
        "count", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        entities.unpivot("rating_year", ["movie", "user"], "kind", "entity_id")
        .groupBy("rating_year", "kind", "entity_id")
        .count()
        .groupBy("rating_year", "kind")
        .agg(
            F.count("*").alias("n_entities"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("found"),
        )
        .select(
            "rating_year",
            "kind",
            F.explode("found").alias("pct", "approx_count"),
            "n_entities",
        )
        .select("rating_year", "kind", "pct", "n_entities", "approx_count")
    )


def find_frequent_tags(tags: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all tags with at least ``min_share`` of a year's uses and none with less than half that share.

    The frequent-items sketch error is below 0.1% of a year's uses. The threshold is midway between the two bounds.
    """
    threshold = 0.75 * min_share
    top_tags = F.expr(
        f"approx_top_k(tag_clean, {round(2 / min_share)}, {max(MAX_TRACKED_TAGS, round(40 / min_share))})"
    )
    return (
        tags.groupBy("tag_year")
        .agg(F.count("*").alias("n_year_uses"), top_tags.alias("leaders"))
        .select(
            "tag_year",
            "n_year_uses",
            F.inline("leaders").alias("tag_clean", "approx_uses"),
        )
        .filter(F.col("approx_uses") >= threshold * F.col("n_year_uses"))
        .select("tag_year", "tag_clean", "n_year_uses", "approx_uses")
    )
