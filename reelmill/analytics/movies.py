"""Movie-level and genre-level reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.analytics.rankings import top_rated, aggregate_votes
from reelmill.functions.calendar import (
    SECONDS_PER_DAY,
    date_from_epoch_day,
    period_index,
    utc_month,
)
from reelmill.functions.ratings import WHOLE_STARS, is_positive
from reelmill.functions.text import split_genres
from reelmill.operators.joins import lookup_join, bounded_lookup_join
from reelmill.operators.sequences import with_history
from reelmill.sources.schemas import RATING_KEY

MIN_BURST_VOTES = 10


def explode_ratings_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per rating and ``genre``, excluding movies missing from the catalogue."""
    genres = movies.select("movie_id", split_genres().alias("genre"))
    return bounded_lookup_join(
        ratings, genres, "movie_id", spread_by=RATING_KEY
    ).withColumn("genre", F.explode("genre"))


def build_movie_overview(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Build a serving table with one row per catalogued movie. Inputs are reduced to that grain before joining."""
    tag_counts = tags.groupBy("movie_id").agg(
        F.count_distinct("tag_clean").alias("n_tags")
    )
    return (
        movies.join(links, "movie_id", "left")
        .join(top_rated(ratings, min_votes=1), "movie_id", "left")
        .join(tag_counts, "movie_id", "left")
        .fillna(0, ["n_votes", "n_tags"])
    )


def genre_year_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating and audience metrics per genre and year, including the previous calendar year's mean."""
    previous_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return (
        explode_ratings_by_genre(ratings, movies)
        .groupBy("genre", "rating_year")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            (F.count_if(is_positive()) / F.count("*")).alias("positive_share"),
        )
        .withColumn("previous_mean", F.max("mean_rating").over(previous_year_window))
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's star histogram, exact median and standard deviation from its rating value counts."""
    rating = F.col("rating")
    freq = F.col("copies")
    n_below = F.col("n_below")
    counts = ratings.groupBy("movie_id", "rating").agg(F.count("*").alias("copies"))
    cumulative_counts = with_history(
        counts, ["movie_id"], ["rating"], totals={"n_below": freq}
    )
    totals = cumulative_counts.groupBy("movie_id").agg(
        F.sum(freq).alias("n_votes"), (F.sum(rating * freq) / F.sum(freq)).alias("mean")
    )

    def rating_at(position: Column) -> Column:
        return F.max(F.when(n_below <= position, rating))

    n_votes = F.col("n_votes")
    sum_of_squares = F.when(
        F.count("*") > 1, F.sum(freq * F.pow(rating - F.col("mean"), 2))
    ).otherwise(0.0)
    return (
        lookup_join(
            cumulative_counts, totals, "movie_id", spread_by=["movie_id", "rating"]
        )
        .groupBy("movie_id", "n_votes")
        .agg(
            *(
                F.sum(F.when(F.ceil(rating) == n, freq).otherwise(0)).alias(
                    f"n_star{n}"
                )
                for n in WHOLE_STARS
            ),
            ((rating_at((n_votes - 1) / 2) + rating_at(n_votes / 2)) / 2).alias(
                "median_rating"
            ),
            F.sqrt(F.try_divide(sum_of_squares, n_votes - 1)).alias("stddev_rating"),
        )
    )


def compute_monthly_rating_trends(ratings: DataFrame) -> DataFrame:
    """Compute monthly and cumulative vote counts and means per movie. Monthly pre-aggregation limits window skew."""
    window = (
        Window.partitionBy("movie_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_votes = F.sum("n_votes").over(window)
    return aggregate_votes(
        ratings.withColumn("month_start", utc_month()), "month_start"
    ).select(
        "movie_id",
        "month_start",
        "n_votes",
        (F.col("rating_sum") / F.col("n_votes")).alias("month_mean"),
        total_votes.alias("total_votes"),
        (F.sum("rating_sum").over(window) / total_votes).alias("running_mean"),
    )


def detect_rating_bursts(
    ratings: DataFrame, min_votes: int = MIN_BURST_VOTES
) -> DataFrame:
    """Find days when a movie's vote count is at least ``min_votes`` and exceeds its previous seven-day total."""
    return (
        _aggregate_daily_votes(ratings, min_votes)
        .filter("is_burst")
        .select(
            "movie_id",
            date_from_epoch_day(F.col("day_no")).alias("rating_date"),
            "n_votes",
            "n_week_before",
            (F.col("rating_sum") / F.col("n_votes")).alias("day_mean"),
            "earlier_mean",
        )
    )


def compute_burst_impact(
    ratings: DataFrame, min_votes: int = MIN_BURST_VOTES
) -> DataFrame:
    """For movies with bursts, compare the overall mean rating with ``quiet_mean``, which excludes burst days."""
    in_burst = F.col("is_burst").cast("int")
    n_votes = F.col("n_votes")
    rating_sum = F.col("rating_sum")
    return (
        _aggregate_daily_votes(ratings, min_votes)
        .groupBy("movie_id")
        .agg(
            F.count_if("is_burst").alias("n_bursts"),
            F.sum(n_votes).alias("n_votes"),
            F.sum(n_votes * in_burst).alias("n_burst_votes"),
            (F.sum(rating_sum) / F.sum(n_votes)).alias("mean_rating"),
            F.try_divide(
                F.sum(rating_sum * (1 - in_burst)), F.sum(n_votes * (1 - in_burst))
            ).alias("quiet_mean"),
        )
        .filter(F.col("n_bursts") > 0)
    )


def _aggregate_daily_votes(ratings: DataFrame, min_votes: int) -> DataFrame:
    """Aggregate votes per movie and day and flag bursts. Daily pre-aggregation limits window skew."""
    window = Window.partitionBy("movie_id").orderBy("day_no")
    prior_week = window.rangeBetween(-7, -1)
    all_prior_days = window.rowsBetween(Window.unboundedPreceding, -1)
    daily = aggregate_votes(
        ratings.withColumn("day_no", period_index(SECONDS_PER_DAY)), "day_no"
    ).withColumns(
        {
            "n_week_before": F.zeroifnull(F.sum("n_votes").over(prior_week)),
            "earlier_mean": F.sum("rating_sum").over(all_prior_days)
            / F.sum("n_votes").over(all_prior_days),
        }
    )
    return daily.withColumn(
        "is_burst",
        (F.col("n_votes") >= min_votes) & (F.col("n_votes") > F.col("n_week_before")),
    )
