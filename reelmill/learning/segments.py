"""User segmentation: cluster users by the genre distribution of their ratings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.functions.text import split_genres
from reelmill.operators.joins import lookup_join, bounded_lookup_join
from reelmill.operators.ranking import with_global_row_number
from reelmill.sources.schemas import RATING_KEY
from reelmill.sources.workspace import materialize, materialize_with_metrics

KMEANS_INIT_STEPS = (2, 8, 32)


def genre_mixes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings per user and genre, in total (``n_in_genre``) and where it is listed first (``n_as_first``)."""
    genres = movies.select("movie_id", split_genres().alias("genres"))
    return (
        bounded_lookup_join(
            ratings.select(*RATING_KEY), genres, "movie_id", spread_by=RATING_KEY
        )
        .select("user_id", F.posexplode("genres").alias("place", "genre"))
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("n_in_genre"),
            F.count_if(F.col("place") == 0).alias("n_as_first"),
        )
    )


def segment_users(
    ratings: DataFrame,
    movies: DataFrame,
    summary_path: str,
    n_segments: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Cluster users with k-means and return (user_id, n_ratings, segment).

    Writes each segment's size and mean genre distribution to ``summary_path``.
    """
    genre_counts = materialize(genre_mixes(ratings, movies))
    users = materialize(_build_genre_vectors(genre_counts))
    segments = materialize(
        _cluster_users(users, n_segments, seed).select(
            "user_id", "n_ratings", "n_in_genres", "segment"
        )
    )

    segment_sizes = segments.groupBy("segment").agg(F.count("*").alias("n_users"))
    summary = (
        lookup_join(genre_counts, segments, "user_id")
        .groupBy("segment", "genre")
        .agg(F.sum(F.col("n_in_genre") / F.col("n_in_genres")).alias("share_sum"))
        .join(F.broadcast(segment_sizes), "segment")
        .select(
            "segment",
            "n_users",
            "genre",
            (F.col("share_sum") / F.col("n_users")).alias("mean_share"),
        )
    )
    summary.write.mode("overwrite").parquet(summary_path)
    return segments.drop("n_in_genres")


def _build_genre_vectors(genre_counts: DataFrame) -> DataFrame:
    """Build each user's genre distribution (``mix``) as an MLlib sparse vector struct with one dimension per genre."""
    dimensions, metrics = materialize_with_metrics(
        with_global_row_number(
            genre_counts.select("genre").distinct(), ["genre"], "dimension"
        ),
        size=F.count("*"),
    )
    user_counts = (
        lookup_join(genre_counts, dimensions, "genre")
        .groupBy("user_id")
        .agg(
            F.sum("n_as_first").alias("n_ratings"),
            F.sum("n_in_genre").alias("n_in_genres"),
            F.sort_array(F.collect_list(F.struct("dimension", "n_in_genre"))).alias(
                "counts"
            ),
        )
    )
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(metrics["size"]).alias("size"),
        F.transform("counts.dimension", lambda dimension: dimension - 1).alias(
            "indices"
        ),
        F.transform(
            "counts.n_in_genre", lambda count: count / F.col("n_in_genres")
        ).alias("values"),
    )
    return user_counts.withColumn("mix", vector_struct).drop("counts")


def _cluster_users(users: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Assign segments with k-means, retrying with more initialisation steps if too few clusters are populated.

    When a few vectors account for nearly all users, a short initialisation can miss the rare ones.
    """
    n_clusters = users.select("mix").distinct().limit(n_segments).count()
    if n_clusters < 2:
        return users.withColumn("segment", F.lit(0))
    # No built-in function creates a sparse vector, so round-trip through JSON, whose reader supports VectorUDT.
    vector = F.from_json(
        F.to_json(F.struct("mix")), StructType().add("mix", VectorUDT())
    )["mix"]
    user_features = materialize(users.withColumn("features", vector).drop("mix"))
    for init_steps in KMEANS_INIT_STEPS:
        model = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=init_steps,
            tol=1e-3,
            predictionCol="segment",
        ).fit(user_features)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            break
    return model.transform(user_features)
