"""Validation and deduplication of raw tables.

Invalid rows are filtered out first so they never displace valid ones. Each key is then deduplicated using a total
ordering, so the result is independent of input order and partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions import validity
from reelmill.functions.calendar import instant, utc_date, utc_year
from reelmill.functions.text import normalise_tag
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import first_per_key
from reelmill.session import get_task_count
from reelmill.sources.schemas import (
    LINKS,
    MOVIES,
    RATING_KEY,
    RATINGS,
    TAGS,
    USER_MOVIE_KEY,
)

COPIES_PER_CHUNK = 10_000


def with_rating_dates(ratings: DataFrame) -> DataFrame:
    return ratings.withColumns({"rating_date": utc_date(), "rating_year": utc_year()})


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Keep the highest valid rating per user, movie and epoch second, and add its UTC date and year."""
    deduplicated = (
        raw.filter(validity.is_valid_rating())
        .groupBy(*RATING_KEY)
        .agg(F.max("rating").alias("rating"))
    )
    return with_rating_dates(deduplicated)


def latest_ratings(raw: DataFrame) -> DataFrame:
    """Return the latest clean rating per user and movie, using a single shuffle of the raw rows."""
    latest = F.max(F.struct("epoch_s", "rating"))["rating"]
    return (
        raw.filter(validity.is_valid_rating())
        .groupBy(*USER_MOVIE_KEY)
        .agg(latest.alias("rating"))
    )


def clean_movies(raw: DataFrame) -> DataFrame:
    """Keep the first valid row per movie, ordered by title and then genres in code point order."""
    valid = raw.filter(validity.is_valid_movie()).select(*MOVIES.columns)
    return first_per_key(valid, ["movie_id"], ["title", "genres"])


def clean_tags(raw: DataFrame) -> DataFrame:
    """Deduplicate valid rows and add the normalised tag, timestamp and UTC year, keeping the original tag."""
    deduplicated = raw.filter(validity.is_valid_tag()).select(*TAGS.columns).distinct()
    return deduplicated.withColumns(
        {"tag_clean": normalise_tag(), "tag_time": instant(), "tag_year": utc_year()}
    )


def clean_links(raw: DataFrame) -> DataFrame:
    """Keep the first valid row per movie, ordered by IMDb id and then TMDb id, nulls last."""
    valid = raw.filter(validity.is_valid_link()).select(*LINKS.columns)
    return first_per_key(
        valid, ["movie_id"], [F.asc_nulls_last("imdb_id"), F.asc_nulls_last("tmdb_id")]
    )


def find_rejected_ratings(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the rows dropped from ``raw`` to produce ``cleaned``, one per dropped occurrence, with a rejection reason.

    The reasons are 'missing_value', 'out_of_range', 'conflict' (the key has a higher rating) and 'duplicate'.
    """
    raw = raw.select(*RATINGS.columns)
    invalid = raw.filter(~validity.is_valid_rating()).withColumn(
        "reason",
        F.when(validity.is_complete_rating(), "out_of_range").otherwise(
            "missing_value"
        ),
    )
    row_counts = (
        raw.filter(validity.is_valid_rating())
        .groupBy(*RATINGS.columns)
        .agg(F.count("*").alias("copies"))
    )
    is_retained = F.col("rating") == F.col("kept_rating")
    cleaned = cleaned.select(*RATING_KEY, F.col("rating").alias("kept_rating"))
    dropped = lookup_join(
        row_counts, cleaned, RATING_KEY, spread_by=list(RATINGS.columns)
    ).select(
        *RATINGS.columns,
        F.when(is_retained, "duplicate").otherwise("conflict").alias("reason"),
        (F.col("copies") - is_retained.cast("int")).alias("copies"),
    )
    return invalid.unionByName(repeat_rows(dropped, "copies"))


def repeat_rows(
    df: DataFrame, count_column: str, copies_per_piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row by its value in ``count_column``. Large counts are split into chunks and exploded in parallel."""
    count = F.col(count_column)
    chunks = df.filter(count > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), count, F.lit(copies_per_piece)))
    )
    copy_indices = F.sequence(
        "_from", F.least(F.col("_from") + (copies_per_piece - 1), count)
    )
    repartitioned = chunks.repartition(get_task_count(df.sparkSession), *chunks.columns)
    return repartitioned.withColumn("_copy", F.explode(copy_indices)).drop(
        count_column, "_from", "_copy"
    )
