"""Movie rankings by mean rating. Ratings are aggregated per movie before any joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.tags import taggers_per_movie
from reelmill.functions.ratings import MIN_VOTES, best_rated_first, round_half_up
from reelmill.functions.text import split_genres, extract_release_year
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import with_global_row_number, top_k
from reelmill.operators.unseen import top_k_unseen
from reelmill.sources.schemas import RATING_KEY
from reelmill.sources.workspace import materialize, materialize_with_metrics

DEFAULT_TOP_K = 3


def aggregate_votes(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_votes`` and ``rating_sum``, grouped by movie and any additional ``keys``."""
    return ratings.groupBy("movie_id", *keys).agg(
        F.count("*").alias("n_votes"), F.sum("rating").alias("rating_sum")
    )


def filter_by_min_votes(totals: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Keep rows with at least ``min_votes`` votes and replace the rating sum with a mean rounded to two decimals."""
    mean = round_half_up(F.col("rating_sum") / F.col("n_votes"), 2)
    return (
        totals.filter(F.col("n_votes") >= min_votes)
        .withColumn("mean_rating", mean)
        .drop("rating_sum")
    )


def top_rated(ratings: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return unsorted vote counts and mean ratings for movies meeting ``min_votes``, including uncatalogued ones."""
    return filter_by_min_votes(aggregate_votes(ratings), min_votes)


def top_rated_merged(
    ratings: DataFrame, groups: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Compute ``top_rated`` with votes merged by group ID, using the ``groups`` (movie_id, group_id) mapping.

    ``n_ids`` counts the rated IDs in a group. Duplicates can meet ``min_votes`` together even if none does alone.
    """
    group_totals = (
        aggregate_votes(ratings)
        .join(groups, "movie_id", "left")
        .groupBy(F.coalesce("group_id", "movie_id").alias("movie_id"))
        .agg(
            F.count("*").alias("n_ids"),
            F.sum("n_votes").alias("n_votes"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return filter_by_min_votes(group_totals, min_votes)


def with_titles(movie_stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join ``top_rated`` output to the catalogue. Spark decides whether to broadcast based on measured size."""
    return movie_stats.join(movies, "movie_id").select(
        "movie_id", "title", "genres", "n_votes", "mean_rating"
    )


def top_by_genre(rated_movies: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` movies per genre from ``with_titles`` output. Movies are ranked in all their genres."""
    ranked = top_k(
        rated_movies.withColumn("genre", F.explode(split_genres())),
        ["genre"],
        best_rated_first(),
        k,
    )
    return ranked.select(
        "genre", "rank_no", "movie_id", "title", "n_votes", "mean_rating"
    )


def top_by_year(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_TOP_K,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return the top ``k`` movies per rating year. Uncatalogued movies are included with a null title."""
    ranked = top_k(
        filter_by_min_votes(aggregate_votes(ratings, "rating_year"), min_votes),
        ["rating_year"],
        best_rated_first(),
        k,
    )
    enriched = ranked.join(movies, "movie_id", "left")
    return enriched.select(
        "rating_year", "rank_no", "movie_id", "title", "n_votes", "mean_rating"
    )


def top_by_decade(rated_movies: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` movies per release decade from ``with_titles`` output, excluding titles with no year."""
    year = F.col("release_year")
    with_year = rated_movies.withColumn("release_year", extract_release_year()).filter(
        year.isNotNull()
    )
    ranked = top_k(
        with_year.withColumn("decade", year - year % 10),
        ["decade"],
        best_rated_first(),
        k,
    )
    return ranked.select(
        "decade",
        "rank_no",
        "movie_id",
        "title",
        "release_year",
        "n_votes",
        "mean_rating",
    )


def top_by_tag(
    ratings: DataFrame,
    tags: DataFrame,
    k: int = DEFAULT_TOP_K,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return the top ``k`` movies per tag, regardless of how many users applied the tag."""
    tagged = lookup_join(
        taggers_per_movie(tags), materialize(top_rated(ratings, min_votes)), "movie_id"
    )
    ranked = top_k(tagged, ["tag_clean"], best_rated_first(), k)
    return ranked.select(
        "tag_clean", "rank_no", "movie_id", "n_taggers", "n_votes", "mean_rating"
    )


def rank_by_bayesian_average(
    ratings: DataFrame, prior_votes: int = MIN_VOTES
) -> DataFrame:
    """Rank all rated movies by Bayesian average, with a prior of ``prior_votes`` votes at the global mean."""
    totals, metrics = materialize_with_metrics(
        aggregate_votes(ratings), mean=F.sum("rating_sum") / F.sum("n_votes")
    )
    score = (F.col("rating_sum") + prior_votes * F.lit(metrics["mean"])) / (
        F.col("n_votes") + prior_votes
    )
    scored = totals.select("movie_id", "n_votes", score.alias("score"))
    return with_global_row_number(
        scored, [F.round("score", 6).desc(), F.desc("n_votes"), "movie_id"]
    )


def top_rated_unseen(
    ratings: DataFrame, k: int = DEFAULT_TOP_K, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Recommend the top ``k`` movies each user has not rated, without requiring a model."""
    ranking = materialize(
        with_global_row_number(
            top_rated(ratings, min_votes), best_rated_first(), "position"
        )
    )
    seen = ratings.select(*RATING_KEY)
    return top_k_unseen(seen, ranking, k).select(
        "user_id", "rank_no", "movie_id", "n_votes", "mean_rating"
    )


def compute_rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each movie's rank change between two ``top_by_genre`` results."""
    old_rank = F.col("rank_before")
    new_rank = F.col("rank_after")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    join_keys = ["genre", "movie_id"]
    return (
        before.select(*join_keys, F.col("rank_no").alias("rank_before"))
        .join(
            after.select(*join_keys, F.col("rank_no").alias("rank_after")),
            join_keys,
            "full",
        )
        .withColumn("movement", movement)
    )
