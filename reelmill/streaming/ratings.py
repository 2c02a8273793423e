"""Streaming jobs that maintain ratings tables: cleaned ratings, latest ratings, sessions and tag-rating matches."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.etl.deliveries import merge_ratings
from reelmill.etl.incremental import VoteLedger
from reelmill.etl.lake import Lake
from reelmill.functions.calendar import SECONDS_PER_WEEK, period_index
from reelmill.functions.ratings import rating_category
from reelmill.functions.text import normalise_tag
from reelmill.functions.validity import is_valid_rating
from reelmill.operators.cleaning import clean_ratings, clean_tags
from reelmill.operators.joins import fits_broadcast, lookup_join, union_by_name
from reelmill.operators.sequences import merge_spans
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.schemas import RATINGS, TAGS, USER_MOVIE_KEY
from reelmill.sources.workspace import materialize
from reelmill.streaming.job import StreamJob


class SilverRatings(StreamJob):
    """Merge each micro-batch into the silver ratings table, giving the same result as a full batch run."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_ratings(
            Lake(self.spark, self.folder), batch_df.withColumn("delivery_no", F.lit(0))
        )

    def result(self) -> DataFrame:
        return Lake(self.spark, self.folder).silver(RATINGS).read_or_empty()


class CurrentRatings(StreamJob):
    """Maintain the latest rating and the first rating timestamp for each user and movie."""

    @cached_property
    def opinions(self) -> KeyedTable:
        schema = f"{RATINGS.schema}, first_epoch_s bigint"
        return KeyedTable(
            self.spark,
            f"{self.folder}/opinions",
            schema,
            USER_MOVIE_KEY,
            F.xxhash64("user_id"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(is_valid_rating()).withColumn(
            "first_epoch_s", F.col("epoch_s")
        )
        updates_df = materialize(self._reduced(valid_df))
        existing_df = self.opinions.read(
            before=batch_id, matching=updates_df.select(*USER_MOVIE_KEY)
        )
        self.opinions.upsert(
            batch_id, self._reduced(updates_df.unionByName(existing_df))
        )

    def result(self) -> DataFrame:
        return self.opinions.read().withColumn("rating_category", rating_category())

    @staticmethod
    def _reduced(ratings_df: DataFrame) -> DataFrame:
        return (
            ratings_df.groupBy(*USER_MOVIE_KEY)
            .agg(
                F.max(F.struct("epoch_s", "rating")).alias("latest"),
                F.min("first_epoch_s").alias("first_epoch_s"),
            )
            .select(*USER_MOVIE_KEY, "latest.rating", "latest.epoch_s", "first_epoch_s")
        )


class RatingSessions(StreamJob):
    """Sessionize ratings by user. A late rating can merge two sessions; the superseded one is tombstoned.

    Stored sessions are split at week boundaries, so a batch merges only the weeks in which a user has new data, and
    a very active user's weeks are spread across tasks. The few partial sessions near a boundary are merged on read.
    """

    max_silence_s = 1_800
    _USER_WEEK = ("user_id", "week_no")
    _SUMS = ("n_votes", "rating_sum")

    @cached_property
    def parts(self) -> KeyedTable:
        schema = "user_id bigint, week_no bigint, start_s bigint, end_s bigint, n_votes bigint, rating_sum double"
        keys = [*self._USER_WEEK, "start_s"]
        return KeyedTable(
            self.spark, f"{self.folder}/sessions", schema, keys, F.col("week_no")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = VoteLedger(self.spark, f"{self.folder}/votes").record(
            batch_id, batch_df
        )
        event_time = F.col("epoch_s")
        events_df = changes_df.withColumns(
            {
                "week_no": period_index(SECONDS_PER_WEEK),
                "start_s": event_time,
                "end_s": event_time,
                "n_new": F.lit(1),
            }
        )
        existing_df = materialize(
            self._live(
                self.parts.read(batch_id, events_df.select(*self._USER_WEEK).distinct())
            )
        )
        merged_df = materialize(
            merge_spans(
                union_by_name(existing_df, events_df),
                self._USER_WEEK,
                self.max_silence_s,
                [*self._SUMS, "n_new"],
            )
        )
        tombstones_df = existing_df.join(
            merged_df, list(self.parts.keys), "left_anti"
        ).select(*self.parts.keys)
        self.parts.upsert(
            batch_id,
            union_by_name(
                merged_df.filter(F.col("n_new") > 0).drop("n_new"), tombstones_df
            ),
        )

    def result(self) -> DataFrame:
        parts_df = self._live(self.parts.read())
        gap_s = self.max_silence_s
        near_boundary = (F.pmod("start_s", SECONDS_PER_WEEK) < gap_s) | (
            F.pmod("end_s", SECONDS_PER_WEEK) >= SECONDS_PER_WEEK - gap_s
        )
        sessions_df = union_by_name(
            parts_df.filter(~near_boundary),
            merge_spans(parts_df.filter(near_boundary), ["user_id"], gap_s, self._SUMS),
        )
        mean_rating = (F.col("rating_sum") / F.col("n_votes")).alias("mean_rating")
        return sessions_df.select(
            "user_id",
            "start_s",
            "end_s",
            F.col("n_votes").alias("n_ratings"),
            mean_rating,
        )

    @staticmethod
    def _live(parts_df: DataFrame) -> DataFrame:
        return parts_df.filter(F.col("n_votes").isNotNull())


class TagRatingMatches(StreamJob):
    """Interval-join tags to ratings with the same user and movie, at most ``max_apart_s`` seconds apart.

    Duplicate ratings and tags are stored again rather than deduplicated against the full history. Only the few
    matched rows are deduplicated, on read, keeping the highest rating.
    """

    max_apart_s = 3_600

    @cached_property
    def votes(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/votes",
            RATINGS.schema,
            list(RATINGS.columns),
            period_index(SECONDS_PER_WEEK),
        )

    @cached_property
    def tags(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/tags",
            TAGS.schema,
            list(TAGS.columns),
            period_index(SECONDS_PER_WEEK),
        )

    @cached_property
    def matches(self) -> KeyedTable:
        schema = "user_id bigint, movie_id bigint, tag string, tag_epoch_s bigint, rating_epoch_s bigint, rating double"
        keys = [*USER_MOVIE_KEY, "tag", "tag_epoch_s", "rating_epoch_s", "rating"]
        return KeyedTable(self.spark, f"{self.folder}/matches", schema, keys)

    def arrivals(self) -> DataFrame:
        """Union both feeds into one stream. Tag rows have no rating and vice versa, so cleaning separates them again."""
        return union_by_name(
            self.file_stream(RATINGS.feed, RATINGS.schema),
            self.file_stream(TAGS.feed, TAGS.schema),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.votes.upsert(batch_id, clean_ratings(batch_df).select(*RATINGS.columns))
        self.tags.upsert(batch_id, clean_tags(batch_df).select(*TAGS.columns))
        new_ratings_df = self.votes.written_by(batch_id)
        new_tags_df = self.tags.written_by(batch_id)

        existing_ratings_df = self._stored_around(
            new_tags_df, self.votes, before=batch_id
        )
        existing_tags_df = self._stored_around(
            new_ratings_df, self.tags, before=batch_id
        )
        matches_df = self._close_pairs(
            union_by_name(
                existing_tags_df, new_tags_df.withColumn("is_new_tag", F.lit(True))
            ),
            union_by_name(
                existing_ratings_df,
                new_ratings_df.withColumn("is_new_vote", F.lit(True)),
            ),
        )
        self.matches.upsert(
            batch_id,
            matches_df.filter("is_new_tag OR is_new_vote")
            .select(*self.matches.keys)
            .distinct(),
        )

    def result(self) -> DataFrame:
        group_keys = [name for name in self.matches.keys if name != "rating"]
        max_rating_df = (
            self.matches.every_version()
            .groupBy(*group_keys)
            .agg(F.max("rating").alias("rating"))
        )
        return max_rating_df.select(
            *group_keys, normalise_tag().alias("tag_clean"), "rating"
        )

    def _stored_around(
        self, new_df: DataFrame, table: KeyedTable, before: int
    ) -> DataFrame:
        """Read the weekly partitions that can match ``new_df``, filtering by its join keys if they fit in a broadcast."""
        shifted_times = (
            F.try_add("epoch_s", F.lit(offset_s))
            for offset_s in (-self.max_apart_s, 0, self.max_apart_s)
        )
        timestamps_df = new_df.select(
            F.explode(F.array_compact(F.array(*shifted_times))).alias("epoch_s")
        )
        existing_df = table.every_version(before, near=timestamps_df)
        keys_df = new_df.select(*USER_MOVIE_KEY)
        return (
            existing_df.join(F.broadcast(keys_df), list(USER_MOVIE_KEY), "left_semi")
            if fits_broadcast(keys_df)
            else existing_df
        )

    def _close_pairs(self, tags_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
        """Range-join each tag to two time bins of ``2 * max_apart_s`` seconds instead of the full user-movie history."""
        period = period_index(self.max_apart_s)
        candidate_bins = F.explode(
            F.array(F.shiftright(period - 1, 1), F.shiftright(period + 1, 1))
        )
        tags_df = tags_df.withColumn("period", candidate_bins).withColumnRenamed(
            "epoch_s", "tag_epoch_s"
        )
        ratings_df = ratings_df.withColumn(
            "period", F.shiftright(period, 1)
        ).withColumnRenamed("epoch_s", "rating_epoch_s")
        within_interval = (
            F.abs(F.col("tag_epoch_s") - F.col("rating_epoch_s")) <= self.max_apart_s
        )
        return (
            lookup_join(tags_df, ratings_df, [*USER_MOVIE_KEY, "period"])
            .filter(within_interval)
            .drop("period")
        )
