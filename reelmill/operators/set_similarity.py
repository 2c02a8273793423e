"""Find users with similar movie sets: MinHash LSH generates candidates, and exact Jaccard similarity verifies them.

Users with identical sets are deduplicated first. Only each group's representative (``leader``, the smallest user id)
is hashed and compared, so a group of duplicates costs no more than a single user.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import every_share, lookup_join, hash_salt
from reelmill.session import get_task_count
from reelmill.sources.schemas import USER_MOVIE_KEY
from reelmill.sources.workspace import materialize, materialize_with_metrics

FALSE_NEGATIVE_RATE = 0.001
BACKGROUND_SIMILARITY = 0.1
MOVIES_PER_CHUNK = 4_096
USERS_PER_TILE = 256


@dataclass(frozen=True)
class SimilarSets:
    """Result of a set similarity search.

    ``twins`` (user_id, leader, size) maps each user to the representative of all users with an identical set.
    ``leader_pairs`` (user_id, other_user_id, n_common, jaccard) holds the similar pairs of representatives.
    """

    twins: DataFrame
    leader_pairs: DataFrame

    def pairs(self) -> DataFrame:
        """Return all similar or identical user pairs, using the schema of ``leader_pairs``, smaller id first."""
        duplicate_groups = (
            self.twins.filter(F.col("user_id") != F.col("leader"))
            .select("leader", "size")
            .distinct()
        )
        group_pairs = self.leader_pairs.toDF(
            "leader", "other_leader", "n_common", "jaccard"
        )
        group_pairs = group_pairs.union(
            duplicate_groups.select("leader", "leader", "size", F.lit(1.0))
        )
        users = self.twins.select("leader", "user_id")
        expanded = lookup_join(users, group_pairs, "leader").repartition(
            get_task_count(users.sparkSession), "user_id"
        )
        id_cols = "user_id", "other_user_id"
        return (
            lookup_join(
                expanded,
                users.toDF("other_leader", "other_user_id"),
                "other_leader",
                spread_by=["user_id"],
            )
            .filter(
                (F.col("leader") != F.col("other_leader"))
                | (F.col("user_id") < F.col("other_user_id"))
            )
            .select(F.least(*id_cols), F.greatest(*id_cols), "n_common", "jaccard")
            .toDF(*self.leader_pairs.columns)
        )

    def links(self) -> DataFrame:
        """Return edges with the same connectivity as ``pairs``, linking duplicates only to their representative."""
        return self.leader_pairs.select("user_id", "other_user_id").union(
            self.twins.select("leader", "user_id")
        )


def find_similar_sets(
    user_movies: DataFrame, min_size: int, min_jaccard: float
) -> SimilarSets:
    """Find users with similar movie sets, given distinct ``user_movies`` (user_id, movie_id).

    Intersection sizes and Jaccard similarities are exact, and no pair below ``min_jaccard`` is returned.
    """
    user_movies = materialize(user_movies)
    is_leader = F.col("user_id") == F.col("leader")
    users, stats = materialize_with_metrics(
        _group_identical_sets(user_movies, min_size), n_sets=F.count_if(is_leader)
    )
    leaders = users.filter(is_leader).select("user_id", "size")
    banding = choose_lsh_bands(stats["n_sets"], min_jaccard)
    candidates = _generate_candidate_pairs(
        _assign_lsh_buckets(lookup_join(user_movies, leaders, "user_id"), *banding)
    )
    passes_size_filter = (
        F.least("size", "other_size") / F.greatest("size", "other_size") >= min_jaccard
    )
    candidates = materialize(candidates.filter(passes_size_filter).distinct())

    right_side = user_movies.select(F.col("user_id").alias("other_user_id"), "movie_id")
    right_side = lookup_join(
        right_side,
        candidates.select("other_user_id").distinct(),
        "other_user_id",
        "left_semi",
    )
    verified_pairs = (
        lookup_join(user_movies.select(*USER_MOVIE_KEY), candidates, "user_id")
        .join(right_side, ["other_user_id", "movie_id"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_common"))
        .withColumn(
            "jaccard",
            F.col("n_common")
            / (F.col("size") + F.col("other_size") - F.col("n_common")),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
    return SimilarSets(
        users,
        materialize(
            verified_pairs.select("user_id", "other_user_id", "n_common", "jaccard")
        ),
    )


def choose_lsh_bands(n_sets: int, min_jaccard: float) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands.

    Band length grows with the number of sets, so each set collides with about one unrelated set per band at any scale.
    The number of bands limits the probability of missing a pair at ``min_jaccard`` to ``FALSE_NEGATIVE_RATE``.
    """
    band_length = max(
        5, math.ceil(math.log(max(n_sets, 1)) / -math.log(BACKGROUND_SIMILARITY))
    )
    collision_prob = min(min_jaccard**band_length, 1 - FALSE_NEGATIVE_RATE)
    return band_length, math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob)
    )


def _group_identical_sets(user_movies: DataFrame, min_size: int) -> DataFrame:
    """Map users to representatives, grouping by set size and an order-independent 128-bit fingerprint."""
    fingerprint = {
        f"half_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "movie_id"))
        for seed in range(2)
    }
    user_sets = materialize(
        user_movies.groupBy("user_id")
        .agg(
            F.count("*").alias("size"),
            *(expr.alias(name) for name, expr in fingerprint.items()),
        )
        .filter(F.col("size") >= min_size)
    )
    leaders = user_sets.groupBy("size", *fingerprint).agg(
        F.min("user_id").alias("leader")
    )
    return lookup_join(user_sets, leaders, ["size", *fingerprint]).select(
        "user_id", "leader", "size"
    )


def _assign_lsh_buckets(
    user_movies: DataFrame, band_length: int, n_bands: int
) -> DataFrame:
    """Assign each user to one LSH bucket per band.

    Each set is repartitioned into bounded-size chunks before hashing, so the next shuffle moves only partial minima.
    """
    minhashes = [
        F.min(F.xxhash64("movie_id", "band", F.lit(seed)))
        for seed in range(band_length)
    ]
    salt = hash_salt(F.ceil(F.col("size") / MOVIES_PER_CHUNK), "movie_id")
    return (
        user_movies.repartition(
            get_task_count(user_movies.sparkSession), "user_id", salt
        )
        .withColumn("band", every_share(F.lit(n_bands)))
        .groupBy("user_id", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _generate_candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pair users that share a bucket. Large buckets are salted into bounded-size tiles to avoid self-join skew."""
    buckets = materialize(buckets)
    shared_buckets = (
        buckets.groupBy("bucket")
        .agg(F.count("*").alias("n_users"))
        .filter(F.col("n_users") > 1)
    )
    bucket_users = lookup_join(buckets, materialize(shared_buckets), "bucket")
    n_salts = F.ceil(F.col("n_users") / USERS_PER_TILE)

    def salt_join_side(salt_col: str, replica_col: str, prefix: str) -> DataFrame:
        return bucket_users.select(
            "bucket",
            hash_salt(n_salts, "user_id").alias(salt_col),
            every_share(n_salts).alias(replica_col),
            *(F.col(name).alias(prefix + name) for name in ("user_id", "size")),
        )

    return (
        salt_join_side("row", "column", "")
        .join(salt_join_side("column", "row", "other_"), ["bucket", "row", "column"])
        .filter(F.col("user_id") < F.col("other_user_id"))
        .select("user_id", "other_user_id", "size", "other_size")
    )
