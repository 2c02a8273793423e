"""Movie and user similarity analysis.

``latest_ratings`` contains (user_id, movie_id, rating) rows with each user's latest rating of each movie.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.tags import tag_weights
from reelmill.functions.ratings import is_positive, round_half_up
from reelmill.operators.cooccurrence import count_cooccurrences
from reelmill.operators.graphs import connected_components
from reelmill.operators.itemsets import find_frequent_itemsets
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import top_k
from reelmill.operators.set_similarity import SimilarSets, find_similar_sets
from reelmill.operators.sparse_cosine import find_sparse_neighbours
from reelmill.sources.schemas import USER_MOVIE_KEY
from reelmill.sources.workspace import materialize


def get_likes(latest_ratings: DataFrame) -> DataFrame:
    """Return the user-movie pairs whose latest rating is positive."""
    return latest_ratings.filter(is_positive()).select(*USER_MOVIE_KEY)


def find_co_liked_movies(
    latest_ratings: DataFrame, k: int = 10, min_common: int = 2
) -> DataFrame:
    """Find each movie's top ``k`` co-liked movies. Counts are exact and include even the most active users."""
    likes = materialize(get_likes(latest_ratings))
    like_counts = likes.groupBy("movie_id").agg(F.count("*").alias("n_fans"))
    ranked = top_k(
        count_cooccurrences(likes, min_common),
        ["movie_id"],
        [F.desc("n_common"), "other_movie_id"],
        k,
    )
    return ranked.join(like_counts, "movie_id").select(
        "movie_id",
        "rank_no",
        "other_movie_id",
        F.col("n_common").alias("n_both"),
        (F.col("n_common") / F.col("n_fans")).alias("fan_share"),
    )


def find_correlated_movies(
    latest_ratings: DataFrame, k: int = 10, min_common: int = 10
) -> DataFrame:
    """Find each movie's top ``k`` positively correlated movies, based on users who rated both."""
    pairs = count_cooccurrences(materialize(latest_ratings), min_common, "rating")
    correlated = pairs.withColumn(
        "agreement", round_half_up(F.col("correlation"), 6)
    ).filter(F.col("agreement") > 0)
    ranked = top_k(
        correlated,
        ["movie_id"],
        [F.desc("agreement"), F.desc("n_common"), "other_movie_id"],
        k,
    )
    return ranked.select(
        "movie_id", "rank_no", "other_movie_id", "n_common", "correlation"
    )


def mine_association_rules(
    latest_ratings: DataFrame, min_users: int = 10, support_divisor: int = 1000
) -> DataFrame:
    """Mine association rules from frequent itemsets of liked movies, using each item in turn as the consequent.

    At any data size, the number of frequent movies is at most ``support_divisor`` times the mean likes per user.
    """
    likes = materialize(get_likes(latest_ratings))
    total_users = likes.select("user_id").distinct().count()
    itemsets = find_frequent_itemsets(
        likes, max(min_users, math.ceil(total_users / support_divisor))
    )
    set_size = F.array_size("movie_ids")
    like_counts = (
        itemsets.filter(set_size == 1)
        .select(F.col("movie_ids")[0], "n_users")
        .toDF("movie_id", "n_fans")
    )
    rules = (
        itemsets.filter(set_size > 1)
        .withColumn("movie_id", F.explode("movie_ids"))
        .select(
            F.array_remove("movie_ids", F.col("movie_id")).alias("given_movie_ids"),
            "movie_id",
            "n_users",
        )
    )
    with_antecedent_counts = lookup_join(
        rules, itemsets.toDF("given_movie_ids", "n_given"), "given_movie_ids"
    )
    confidence = F.col("n_users") / F.col("n_given")
    return lookup_join(
        with_antecedent_counts, like_counts, "movie_id", spread_by=["given_movie_ids"]
    ).select(
        *rules.columns,
        confidence.alias("confidence"),
        (confidence * total_users / F.col("n_fans")).alias("lift")
    )


def find_lookalike_users(
    ratings: DataFrame, min_movies: int = 20, min_jaccard: float = 0.8
) -> SimilarSets:
    """Find accounts that rated nearly identical sets of movies, a sign of vote manipulation."""
    return find_similar_sets(
        ratings.select(*USER_MOVIE_KEY).distinct(), min_movies, min_jaccard
    )


def find_account_rings(lookalikes: SimilarSets) -> DataFrame:
    """Return the connected components of ``find_lookalike_users`` output as (user_id, ring_id, ring_size) rows.

    ``ring_id`` is the lowest user ID in the component.
    """
    members = connected_components(lookalikes.links()).toDF("user_id", "ring_id")
    rings = members.groupBy("ring_id").agg((F.count("*") + 1).alias("ring_size"))
    roots = rings.select(F.col("ring_id").alias("user_id"), "ring_id", "ring_size")
    return roots.unionByName(lookup_join(members, rings, "ring_id"))


def find_similar_movies_by_tags(
    tags: DataFrame, k: int = 5, min_tags: int = 5, min_quality: float = 0.9
) -> DataFrame:
    """Find up to ``k`` neighbours by tag similarity for each movie with at least ``min_tags`` tags.

    See ``find_sparse_neighbours`` for the definition of ``min_quality``.
    """
    weights = materialize(
        tag_weights(tags).select("movie_id", "tag_clean", "weight")
    ).toDF("id", "term", "weight")
    eligible_movies = weights.groupBy("id").count().filter(F.col("count") >= min_tags)
    neighbours = find_sparse_neighbours(
        lookup_join(weights, eligible_movies, "id", "left_semi"), k, min_quality
    )
    return neighbours.select(
        F.col("id").alias("movie_id"),
        F.col("other_id").alias("other_movie_id"),
        "cosine",
    )
