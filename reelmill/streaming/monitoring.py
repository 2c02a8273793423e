"""Streaming jobs that monitor the feed's daily data quality and late-arriving rows."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.calendar import SECONDS_PER_DAY, utc_date
from reelmill.functions.ratings import is_positive
from reelmill.functions.validity import is_valid_rating
from reelmill.operators.joins import union_by_name
from reelmill.session import run_concurrently
from reelmill.sources import files
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.schemas import RATINGS
from reelmill.sources.workspace import create_local_df
from reelmill.streaming.job import StreamJob

MIN_EPOCH_S = -(2**63)


class DailyFeedQuality(StreamJob):
    """Tracks daily volume, invalid rows, unknown movies and positive ratings. ``movies`` is the cleaned catalogue.

    Each batch is pre-aggregated by day and movie before the catalogue join, so popular movies do not cause join skew.
    """

    _COUNTS = ("n_rows", "n_invalid", "n_unknown_movie", "n_positive")

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, movies: DataFrame, **options
    ) -> None:
        super().__init__(spark, inbox, folder, **options)
        self.catalogue = movies.select("movie_id", F.lit(True).alias("is_known"))
        schema = ", ".join(
            [
                "rating_date date",
                *(f"{name} bigint" for name in self._COUNTS),
                "rating_sum double",
            ]
        )
        self.days = KeyedTable(spark, f"{folder}/days", schema, ["rating_date"])

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        is_valid = is_valid_rating()
        per_movie = batch.groupBy(utc_date().alias("rating_date"), "movie_id").agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_valid).alias("n_invalid"),
            F.count_if(is_valid & is_positive()).alias("n_positive"),
            F.sum(F.when(is_valid, F.col("rating"))).alias("rating_sum"),
        )
        n_unknown = F.when(
            F.col("is_known").isNull(), F.col("n_rows") - F.col("n_invalid")
        )
        joined_df = per_movie.join(self.catalogue, "movie_id", "left")
        self.days.add(batch_no, joined_df.withColumn("n_unknown_movie", n_unknown))

    def result(self) -> DataFrame:
        mean = F.try_divide("rating_sum", F.col("n_rows") - F.col("n_invalid"))
        return self.days.read().select(
            "rating_date", *self._COUNTS, mean.alias("mean_rating")
        )


class LateRatingRouting(StreamJob):
    """Appends each delivery's valid rows to the 'on_time' or 'late' table, and counts them.

    A row is late if its event time is more than ``grace_s`` behind the latest valid event time of earlier deliveries.
    Deliveries must arrive in ascending order; a batch may contain several deliveries or part of one.
    """

    grace_s = SECONDS_PER_DAY
    routes = ("on_time", "late")

    @cached_property
    def parts(self) -> KeyedTable:
        """State table with one row per batch and delivery. Cutoffs are derived from it, so they survive restarts."""
        schema = (
            "part_no bigint, delivery_no int, cutoff_s bigint, newest_s bigint, "
            "n_on_time bigint, n_late bigint, n_invalid bigint"
        )
        return KeyedTable(
            self.spark, f"{self.folder}/deliveries", schema, ["part_no", "delivery_no"]
        )

    def arrivals(self) -> DataFrame:
        return self.file_stream(RATINGS.feed, RATINGS.delivery_schema)

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        batch = batch.withColumn(
            "newest_s", F.when(is_valid_rating(), F.col("epoch_s"))
        )
        is_late = F.col("epoch_s") < F.col("cutoff_s")
        route = (
            F.when(~is_valid_rating(), "invalid")
            .when(is_late, "late")
            .otherwise("on_time")
        )
        joined_df = batch.join(
            F.broadcast(self._cutoffs(batch, batch_no)), "delivery_no"
        )

        def write_route(name: str) -> None:
            route_df = joined_df.filter(route == name).select(
                *RATINGS.columns, "delivery_no"
            )
            route_df.write.mode("overwrite").parquet(
                f"{self.folder}/{name}/batch_no={batch_no}"
            )

        run_concurrently(
            self.spark, [partial(write_route, name) for name in self.routes]
        )
        counts = joined_df.groupBy(
            F.lit(batch_no).cast("bigint").alias("part_no"), "delivery_no", "cutoff_s"
        ).agg(
            F.max("newest_s").alias("newest_s"),
            *(
                F.count_if(route == name).alias(f"n_{name}")
                for name in (*self.routes, "invalid")
            ),
        )
        self.parts.upsert(batch_no, counts)

    def result(self) -> DataFrame:
        counts = (
            F.sum(name).alias(name) for name in ("n_on_time", "n_late", "n_invalid")
        )
        return (
            self.parts.read()
            .groupBy("delivery_no")
            .agg(F.max("cutoff_s").alias("cutoff_s"), *counts)
        )

    def routed(self, name: str) -> DataFrame:
        """Read the 'on_time' or 'late' table."""
        if not files.exists(self.spark, f"{self.folder}/{name}"):
            return create_local_df(self.spark, [], RATINGS.delivery_schema)
        return (
            self.spark.read.schema(RATINGS.delivery_schema)
            .parquet(f"{self.folder}/{name}")
            .drop("batch_no")
        )

    def _cutoffs(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Compute each delivery's lateness cutoff (watermark). Collects one row per delivery to the driver."""
        event_times = union_by_name(batch, self.parts.read(before=batch_no))
        cutoffs, running_max_s = [], None
        for delivery_no, delivery_max_s in sorted(
            event_times.groupBy("delivery_no").agg(F.max("newest_s")).collect()
        ):
            cutoff_s = (
                None
                if running_max_s is None
                else max(running_max_s - self.grace_s, MIN_EPOCH_S)
            )
            cutoffs.append((delivery_no, cutoff_s))
            running_max_s = max(
                (ts for ts in (running_max_s, delivery_max_s) if ts is not None),
                default=None,
            )
        return create_local_df(
            batch.sparkSession, cutoffs, "delivery_no int, cutoff_s bigint"
        )
