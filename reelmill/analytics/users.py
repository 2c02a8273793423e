"""Reports on user rating behaviour. None requires all of a user's ratings to be processed in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.calendar import utc_month
from reelmill.functions.ratings import is_positive
from reelmill.functions.text import split_genres
from reelmill.operators.joins import (
    SALT_COLUMN,
    repartition_by_salted_key,
    lookup_join,
    bounded_lookup_join,
    estimate_partition_count,
)
from reelmill.operators.ranking import top_k
from reelmill.operators.sequences import with_history
from reelmill.sources.schemas import RATING_KEY, USER_MOVIE_KEY
from reelmill.sources.workspace import materialize


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's activity, mean rating and ``crowd_mean``, the all-user average for the same movies."""
    movie_means = materialize(
        ratings.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    )
    return (
        bounded_lookup_join(ratings, movie_means, "movie_id", spread_by=RATING_KEY)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.count_distinct("rating_date").alias("n_days"),
            F.min("rating_date").alias("first_date"),
            F.max("rating_date").alias("last_date"),
            F.avg("rating").alias("mean_rating"),
            (F.count_if(is_positive()) / F.count("*")).alias("positive_share"),
            F.avg("movie_mean").alias("crowd_mean"),
        )
    )


def favourite_genres(ratings: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """Return each user's top ``k`` genres by positive rating count, breaking ties by fewest total ratings.

    The join, aggregation and ranking are partitioned so the number of groups per task does not grow with the table.
    """
    ratings = materialize(ratings.select(*RATING_KEY, "rating"))
    genres = movies.select("movie_id", split_genres().alias("genres"))
    with_genres = bounded_lookup_join(
        ratings, genres, "movie_id", RATING_KEY, is_stored=True
    )
    genre_counts = (
        repartition_by_salted_key(
            with_genres, "user_id", RATING_KEY, ["rating", "genres"], ratings
        )
        .withColumn("genre", F.explode("genres"))
        .groupBy("user_id", SALT_COLUMN, "genre")
        .agg(
            F.count_if(is_positive()).alias("n_positive"),
            F.count("*").alias("n_ratings"),
        )
        .repartition(estimate_partition_count(ratings), "user_id")
        .groupBy("user_id", "genre")
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_ratings").alias("n_ratings"),
        )
        .filter(F.col("n_positive") > 0)
    )
    ranked = top_k(
        genre_counts, ["user_id"], [F.desc("n_positive"), "n_ratings", "genre"], k
    )
    return ranked.select("user_id", "rank_no", "genre", "n_positive", "n_ratings")


def find_rating_revisions(ratings: DataFrame) -> DataFrame:
    """Return each repeat rating of a movie by the same user, along with the previous rating."""
    revised_pairs = (
        ratings.groupBy(*USER_MOVIE_KEY)
        .agg(F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s"))
        .filter(F.col("first_s") < F.col("last_s"))
        .drop("first_s")
    )
    rating_history = with_history(
        lookup_join(
            ratings.select(*RATING_KEY, "rating"),
            materialize(revised_pairs),
            USER_MOVIE_KEY,
        ),
        USER_MOVIE_KEY,
        ["epoch_s"],
        latest={"previous_rating": F.col("rating"), "previous_s": F.col("epoch_s")},
        totals={"n_earlier": F.lit(1)},
    )
    return rating_history.filter(F.col("n_earlier") > 0).select(
        *RATING_KEY,
        F.col("n_earlier").cast("int").alias("revision_no"),
        "rating",
        "previous_rating",
        F.try_subtract("epoch_s", "previous_s").alias("gap_s"),
        (F.col("epoch_s") == F.col("last_s")).alias("is_current"),
    )


def compute_cohort_retention(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute monthly active users and retention, with cohorts defined by the month of the first rating or tag."""
    events = ratings.select("user_id", "epoch_s").union(
        tags.select("user_id", "epoch_s")
    )
    active_months = events.select("user_id", utc_month().alias("month")).distinct()
    months_since = (
        12 * (F.year("month") - F.year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_users"))
        .withColumn(
            "retention",
            F.col("n_users")
            / F.max("n_users").over(Window.partitionBy("cohort_month")),
        )
    )
