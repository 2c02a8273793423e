"""Test that steps holding groups in memory process a bounded number of ratings per task."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.analytics import movies, users
from reelmill.learning import segments
from reelmill.operators import joins
from reelmill.operators.cleaning import with_rating_dates

PORTION = 1_000


def max_group_by_task_rows(spark: SparkSession, monkeypatch, report) -> int:
    """Return the maximum rows per task entering the last ``groupBy`` in ``report``. Each movie has one genre."""
    columns = (
        "id % 997 AS user_id",
        "id % 3000 AS movie_id",
        "id AS epoch_s",
        "4D AS rating",
    )
    ratings = with_rating_dates(spark.range(0, 30 * PORTION, 1, 1).selectExpr(*columns))
    group_by_inputs = []
    original_group_by = type(ratings).groupBy

    def spy_group_by(df: DataFrame, *keys):
        group_by_inputs.append(df)
        return original_group_by(df, *keys)

    with monkeypatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_PORTION", PORTION)
        patch.setattr(type(ratings), "groupBy", spy_group_by)
        report(
            ratings,
            spark.range(3_000).selectExpr("id AS movie_id", "'Drama' AS genres"),
        )
    last_input_df = [df for df in group_by_inputs if df.sparkSession is spark][-1]
    return (
        last_input_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.fixture(params=["10m", "-1"])
def session(request, spark) -> SparkSession:
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return isolated_session


def test_user_profiles_aggregation_has_bounded_partition_size(session, monkeypatch):
    assert (
        max_group_by_task_rows(
            session, monkeypatch, lambda ratings, _: users.build_user_profiles(ratings)
        )
        < 2 * PORTION
    )


def test_genre_trends_aggregation_has_bounded_partition_size(session, monkeypatch):
    assert (
        max_group_by_task_rows(session, monkeypatch, movies.genre_year_trends)
        < 2 * PORTION
    )


def test_genre_mixes_aggregation_has_bounded_partition_size(session, monkeypatch):
    assert (
        max_group_by_task_rows(session, monkeypatch, segments.genre_mixes) < 2 * PORTION
    )


def test_favourite_genres_aggregation_has_bounded_partition_size(session, monkeypatch):
    assert (
        max_group_by_task_rows(session, monkeypatch, users.favourite_genres)
        < 2 * PORTION
    )


def test_favourite_genres_ranking_has_bounded_partition_size(session, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PORTION", PORTION)
    ratings = session.range(30 * PORTION).selectExpr(
        "id user_id", "id % 3000 movie_id", "id epoch_s", "4D rating"
    )
    actual = users.favourite_genres(
        ratings, session.range(3_000).selectExpr("id AS movie_id", "'Drama' AS genres")
    )
    rows_per_task = [
        count for _, count in actual.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 30 * PORTION and max(rows_per_task) < 2 * PORTION
