"""Data profiling and quality checks for records that cleaning must resolve or drop."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions import validity
from reelmill.functions.ratings import RatingRule, label_by_rule, rating_category
from reelmill.operators.joins import union_by_name
from reelmill.sources.schemas import RATING_KEY


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each column's type, row count, null or empty count and character count in one pass per table."""

    def build_metrics(name: str, data_type: str) -> Column:
        value = F.col(name)
        is_text = data_type == "string"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(
                value.isNull() | (value == "") if is_text else value.isNull()
            ).alias("n_missing"),
            (F.zeroifnull(F.sum(F.length(value))) if is_text else F.lit(None))
            .cast("bigint")
            .alias("n_chars"),
        )

    profiles = (
        df.agg(
            F.array(*(build_metrics(*column) for column in df.dtypes)).alias("columns")
        ).select(F.lit(table_name).alias("table_name"), F.inline("columns"))
        for table_name, df in tables.items()
    )
    return union_by_name(*profiles)


def rating_profile_aggregates() -> dict[str, Column]:
    """Return the ``rating_profile`` aggregates. Null, NaN and infinity are counted but excluded from statistics."""
    rating = F.col("rating")
    finite_rating = F.when(F.abs(rating) < math.inf, rating)
    return {
        "n_rows": F.count("*"),
        "n_null": F.count_if(rating.isNull()),
        "n_not_finite": F.count(rating) - F.count(finite_rating),
        "n_values": F.count(finite_rating),
        "mean_rating": F.avg(finite_rating),
        "stddev_rating": F.stddev_samp(finite_rating),
        "min_rating": F.min(finite_rating),
        "max_rating": F.max(finite_rating),
    }


def rating_profile(raw_ratings: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the raw rating column."""
    return raw_ratings.agg(
        *(expr.alias(name) for name, expr in rating_profile_aggregates().items())
    )


def summarise_by_year(ratings: DataFrame) -> DataFrame:
    """Summarise counts, mean rating and date range per year to detect missing, truncated or inflated years."""
    return ratings.groupBy("rating_year").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating_date").alias("first_date"),
        F.max("rating_date").alias("last_date"),
    )


def value_counts(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` per distinct ``rating``, for reuse across category aggregations."""
    return ratings.groupBy("rating").agg(F.count("*").alias("n_ratings"))


def count_by_category(ratings: DataFrame, are_counted: bool = False) -> DataFrame:
    """Count ratings per built-in category. Set ``are_counted`` if ``ratings`` is the output of ``value_counts``."""
    n_ratings = F.sum("n_ratings") if are_counted else F.count("*")
    return ratings.groupBy(rating_category().alias("rating_category")).agg(
        n_ratings.alias("n_ratings")
    )


def count_by_category_rule(
    ratings: DataFrame, rule: RatingRule, are_counted: bool = False
) -> DataFrame:
    """Count ratings per label assigned by a Python ``rule``, which must depend only on the rating.

    Ratings are pre-aggregated so the rule runs once per distinct value instead of once per row. Set ``are_counted``
    if ``ratings`` is already the output of ``value_counts``.
    """
    counts = ratings if are_counted else value_counts(ratings)
    labelled = counts.withColumn("rating_category", label_by_rule(rule))
    return labelled.groupBy("rating_category").agg(
        F.sum("n_ratings").alias("n_ratings")
    )


def find_key_conflicts(
    raw_movies: DataFrame, raw_ratings: DataFrame, raw_links: DataFrame
) -> DataFrame:
    """Find keys with multiple distinct valid rows, which cleaning deduplicates to one."""

    def find_conflicts(
        table_name: str, valid_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        versions = valid_df.groupBy(*valid_df.columns).agg(F.count("*").alias("n_rows"))
        key_counts = versions.groupBy(*keys).agg(
            F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_versions")
        )
        return key_counts.filter(F.col("n_versions") > 1).withColumn(
            "table_name", F.lit(table_name)
        )

    return union_by_name(
        find_conflicts(
            "ratings", raw_ratings.filter(validity.is_valid_rating()), RATING_KEY
        ),
        find_conflicts(
            "movies", raw_movies.filter(validity.is_valid_movie()), ["movie_id"]
        ),
        find_conflicts(
            "movie_links", raw_links.filter(validity.is_valid_link()), ["movie_id"]
        ),
    ).select("table_name", "movie_id", "user_id", "epoch_s", "n_rows", "n_versions")


def find_orphan_movies(
    raw_movies: DataFrame, ratings: DataFrame, tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Find movies referenced by ratings, tags or links but 'dropped' by cleaning or 'absent' from the catalogue.

    All references are unioned and counted in one aggregation, which avoids joins and skew from popular movies.
    """
    origin = F.col("origin")
    sources = [
        (ratings, F.lit("rating")),
        (tags, F.lit("tag")),
        (links, F.lit("link")),
        (
            raw_movies,
            F.when(validity.is_valid_movie(), "catalogued").otherwise("dropped"),
        ),
    ]
    references = union_by_name(
        *(df.select("movie_id", label.alias("origin")) for df, label in sources)
    )
    return (
        references.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count_if(origin == "rating").alias("n_ratings"),
            F.count_if(origin == "tag").alias("n_tags"),
            F.bool_or(origin == "link").alias("has_link"),
            F.when(F.bool_or(origin == "dropped"), "dropped")
            .otherwise("absent")
            .alias("cause"),
            F.bool_or(origin == "catalogued").alias("is_catalogued"),
        )
        .filter(
            ~F.col("is_catalogued")
            & ((F.col("n_ratings") + F.col("n_tags") > 0) | F.col("has_link"))
        )
        .drop("is_catalogued")
    )
