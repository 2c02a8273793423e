"""Level-wise frequent itemset mining over users' movies, with map-side aggregation before each shuffle.

MLlib's FP-growth builds the tree of all baskets containing a movie in a single task, so that task grows with the
number of users. Here each frequent itemset is stored with its basket suffixes (``tail``): the more popular movies that
could still extend it. Identical suffixes merge into one weighted row, and each level prunes them to frequent extensions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.cooccurrence import PAIR_KEY, count_cooccurrences
from reelmill.operators.joins import lookup_join, union_by_name
from reelmill.sources.workspace import materialize, materialize_with_metrics


def find_frequent_itemsets(user_movies: DataFrame, min_support: int) -> DataFrame:
    """Return (movie_ids, n_users), with ids sorted ascending, for each itemset shared by at least ``min_support`` users.

    ``user_movies`` must hold distinct (user_id, movie_id) rows and is scanned several times. Full baskets are never
    collected: the initial suffixes come from semi-joining each movie's frequent partners with its users' movies.
    """
    is_frequent = F.col("n_users") >= min_support
    frequent_items = materialize(
        user_movies.groupBy("movie_id")
        .agg(F.count("*").alias("n_users"))
        .filter(is_frequent)
    )
    pairs = lookup_join(
        materialize(count_cooccurrences(user_movies, min_support)),
        frequent_items,
        "movie_id",
    )
    pairs = lookup_join(
        pairs, frequent_items.toDF("other_movie_id", "audience"), "other_movie_id"
    )
    partner = F.struct(
        F.col("audience").alias("n_users"), F.col("other_movie_id").alias("movie_id")
    )
    pairs = materialize(pairs.filter(F.struct("n_users", "movie_id") < partner))
    levels = [
        frequent_items.select(F.array("movie_id").alias("movie_ids"), "n_users"),
        pairs.select(
            F.array(*PAIR_KEY).alias("movie_ids"), F.col("n_common").alias("n_users")
        ),
    ]

    candidates = lookup_join(
        user_movies, pairs.select(*PAIR_KEY, "audience"), "movie_id"
    )
    other_movies = user_movies.withColumnRenamed("movie_id", "other_movie_id")
    suffixes = (
        lookup_join(
            candidates, other_movies, ["user_id", "other_movie_id"], "left_semi"
        )
        .groupBy("user_id", "movie_id")
        .agg(F.sort_array(F.collect_list(partner))["movie_id"].alias("tail"))
        .select(
            F.array("movie_id").alias("movie_ids"), "tail", F.lit(1).alias("n_users")
        )
    )
    while True:
        suffixes = materialize(_extend_itemsets(suffixes))
        extensions, metrics = materialize_with_metrics(
            suffixes.withColumn("movie_id", F.explode("tail"))
            .groupBy("movie_ids", "movie_id")
            .agg(F.sum("n_users").alias("n_users"))
            .filter(is_frequent),
            n_sets=F.count("*"),
        )
        levels.append(
            extensions.select(
                F.array_append("movie_ids", F.col("movie_id")).alias("movie_ids"),
                "n_users",
            )
        )

        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["n_sets"] <= len(levels):
            return union_by_name(*levels).withColumn(
                "movie_ids", F.sort_array("movie_ids")
            )
        allowed = extensions.groupBy("movie_ids").agg(
            F.collect_list("movie_id").alias("allowed")
        )
        suffixes = lookup_join(suffixes, allowed, "movie_ids").withColumn(
            "tail", F.array_intersect("tail", "allowed")
        )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each itemset by each movie in its suffix, keeping the movies after it as the new, non-empty suffix."""
    return (
        suffixes.select(
            "movie_ids",
            "tail",
            "n_users",
            F.posexplode("tail").alias("place", "movie_id"),
        )
        .filter(F.col("place") + 1 < F.array_size("tail"))
        .groupBy(
            F.array_append("movie_ids", F.col("movie_id")).alias("movie_ids"),
            F.slice("tail", F.col("place") + 2, F.array_size("tail")).alias("tail"),
        )
        .agg(F.sum("n_users").alias("n_users"))
    )
