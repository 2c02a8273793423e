"""Streaming jobs that incrementally update rankings from running totals."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.analytics import rankings
from reelmill.etl.gold import TOP_BY_GENRE
from reelmill.etl.incremental import VoteLedger, movie_totals
from reelmill.etl.lake import Lake
from reelmill.functions.calendar import (
    SECONDS_PER_WEEK,
    date_from_epoch_day,
    period_index,
)
from reelmill.functions.ratings import MIN_VOTES
from reelmill.operators.joins import union_by_name
from reelmill.operators.ranking import first_per_key, top_k
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.workspace import materialize, create_local_df
from reelmill.streaming.job import StreamJob


class TopByGenre(StreamJob):
    """Publishes the top movies per genre after every batch. ``movies`` is the cleaned catalogue."""

    min_votes = MIN_VOTES

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, movies: DataFrame, **options
    ) -> None:
        super().__init__(spark, inbox, folder, **options)
        self.movies = movies
        self.lake = Lake(spark, folder)
        self.totals = movie_totals(spark, f"{folder}/totals")

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        self.totals.add(
            batch_no,
            VoteLedger(self.spark, f"{self.folder}/votes").record(batch_no, batch),
        )
        eligible_df = rankings.filter_by_min_votes(self.totals.read(), self.min_votes)
        TOP_BY_GENRE.publish(
            self.lake,
            rankings.top_by_genre(rankings.with_titles(eligible_df, self.movies)),
        )

    def result(self) -> DataFrame:
        if not self.totals.batches():
            return create_local_df(self.spark, [], TOP_BY_GENRE.schema)
        return TOP_BY_GENRE.read(self.lake)


class TrendingMovies(StreamJob):
    """Tracks the most-rated movies in sliding windows of ``n_weeks`` weeks, with a window starting every Thursday.

    Vote counts never decrease, so a window's top K can only come from its previous top K and the movies updated by
    the batch.
    """

    n_weeks = 4
    n_leaders = 5
    _TOTALS = "week_no bigint, movie_id bigint, n_votes bigint, rating_sum double"

    @cached_property
    def totals(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/totals",
            self._TOTALS,
            ["week_no", "movie_id"],
            F.col("week_no"),
        )

    @cached_property
    def leaders(self) -> KeyedTable:
        schema = f"{self._TOTALS}, rank_no int"
        return KeyedTable(
            self.spark,
            f"{self.folder}/leaders",
            schema,
            ["week_no", "rank_no"],
            F.col("week_no"),
        )

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        ledger = VoteLedger(self.spark, f"{self.folder}/votes")
        changes = ledger.record(batch_no, batch)
        # All three tables are bucketed by week in the same way, so window buckets can be derived from vote buckets.
        vote_buckets = ledger.table.buckets_written_by(batch_no)
        buckets = {
            (bucket - offset) % self.totals.n_buckets
            for bucket in vote_buckets
            for offset in range(self.n_weeks)
        }
        start_weeks = F.sequence(
            period_index(SECONDS_PER_WEEK) - (self.n_weeks - 1),
            period_index(SECONDS_PER_WEEK),
        )
        self.totals.add(
            batch_no,
            changes.withColumn("week_no", F.explode(start_weeks)),
            near=buckets,
        )

        candidates_df = materialize(
            self._leading(self.totals.written_by(batch_no)).withColumn(
                "is_new", F.lit(True)
            )
        )
        previous_top_df = self.leaders.read(
            batch_no, candidates_df.select("week_no").distinct(), near=buckets
        )
        latest_df = first_per_key(
            union_by_name(candidates_df, previous_top_df),
            ["week_no", "movie_id"],
            [F.desc("is_new")],
        )
        self.leaders.upsert(batch_no, self._leading(latest_df.drop("is_new")))

    def result(self) -> DataFrame:
        return self.leaders.read().select(
            date_from_epoch_day(7 * F.col("week_no")).alias("window_start"),
            "rank_no",
            "movie_id",
            "n_votes",
            (F.col("rating_sum") / F.col("n_votes")).alias("mean_rating"),
        )

    def _leading(self, totals: DataFrame) -> DataFrame:
        return top_k(
            totals, ["week_no"], [F.desc("n_votes"), "movie_id"], self.n_leaders
        )
