"""Change tracking across deliveries: catalogue history and rating drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions import validity
from reelmill.functions.ratings import WHOLE_STARS, is_positive
from reelmill.operators.ranking import first_per_key


def build_catalogue_history(movie_deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 movie history over [``from_delivery``, ``until_delivery``), with a null end if current.

    Unchanged records do not create a new version. The window processes one row per movie and delivery.
    """
    valid_movies = movie_deliveries.filter(validity.is_valid_movie())
    deduped = first_per_key(
        valid_movies, ["movie_id", "delivery_no"], ["title", "genres"]
    )
    window = Window.partitionBy("movie_id").orderBy("delivery_no")
    content = F.struct("title", "genres")
    versions = deduped.withColumn(
        "is_repeat", content.eqNullSafe(F.lag(content).over(window))
    ).filter("NOT is_repeat")
    return versions.select(
        "movie_id",
        F.row_number().over(window).alias("version_no"),
        "title",
        "genres",
        F.col("delivery_no").alias("from_delivery"),
        F.lead("delivery_no").over(window).alias("until_delivery"),
    )


def compute_rating_drift(baseline: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each delivery's valid row count and rating drift relative to the initial export.

    ``drift`` is the population stability index (PSI) over whole-star bins. Values below 0.1 are usually considered
    stable; values above 0.25 warrant investigating the source. Additive smoothing of 0.5 prevents empty bins.
    """
    is_valid = validity.is_valid_rating()
    n_valid = F.count_if(is_valid)

    def share(star: int) -> Column:
        return (F.count_if(is_valid & (F.ceil("rating") == star)) + 0.5) / (
            n_valid + 0.5 * len(WHOLE_STARS)
        )

    baseline_shares = baseline.agg(*map(share, WHOLE_STARS)).first()
    drift = sum(
        (share(star) - base) * F.log(share(star) / base)
        for star, base in zip(WHOLE_STARS, baseline_shares)
    )
    return updates.groupBy("delivery_no").agg(
        F.count("*").alias("n_rows"),
        n_valid.alias("n_valid"),
        F.avg(F.when(is_valid, F.col("rating"))).alias("mean_rating"),
        F.try_divide(F.count_if(is_valid & is_positive()), n_valid).alias(
            "positive_share"
        ),
        drift.alias("drift"),
    )
