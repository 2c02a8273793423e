"""Test streaming jobs with mid-batch interruptions and out-of-order data."""

import random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from reelmill.sources.schemas import RATINGS
from reelmill.sources.workspace import materialize, create_local_df
from reelmill.streaming.rankings import TrendingMovies
from tests.comparison import frame, rows
from tests.traffic import measure_input_rows


@pytest.fixture
def places(spark, tmp_path) -> tuple:
    return spark, str(tmp_path / "inbox"), str(tmp_path / "job")


def test_trending_scans_each_table_once_for_large_batch(large_spark, tmp_path):
    """Expect one scan each of the raw, cleaned, previous and changed ratings, which are all the same size here."""
    job = TrendingMovies(large_spark, f"{tmp_path}/inbox", str(tmp_path))
    n_votes = 5_000
    first_batch, second_batch = (
        materialize(
            large_spark.range(n_votes).selectExpr(
                "id user_id", "id % 3 movie_id", "4D rating", epoch_expr
            )
        )
        for epoch_expr in ("1L AS epoch_s", "2L AS epoch_s")
    )
    job.apply(first_batch, 0)
    assert (
        measure_input_rows(large_spark, lambda: job.apply(second_batch, 1)) // n_votes
        == 4
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_trending_counts_each_rating_once_across_updates_duplicates_and_empty_batches(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    job = TrendingMovies(spark, f"{tmp_path}/inbox", str(tmp_path))
    batches = [
        [(1, 1, 1.0, 0), (1, 1, 1.0, 0), (2, 1, 2.0, -1)],
        [(1, 1, 3.0, 0), (2, 1, 3.0, -1)],
        [(None, 1, 5.0, 0), (1, None, 5.0, 0), (1, 1, None, 0), (1, 1, 5.0, None)],
        [(1, 1, 2.0, 0), (2, 1, 4.0, -1)],
    ]
    for batch_id, records in enumerate(batches):
        job.apply(create_local_df(spark, records, RATINGS.schema), batch_id)
    actual = job.result().select(
        F.unix_date("window_start") / 7, "n_votes", "mean_rating"
    )
    assert sorted(rows(actual)) == [
        (-4, 1, 4.0),
        (-3, 2, 3.5),
        (-2, 2, 3.5),
        (-1, 2, 3.5),
        (0, 1, 3.0),
    ]


def votes(
    users: range, epoch_s: int, liked_parity: int, shift: float = 0.0
) -> list[tuple]:
    rng = random.Random(epoch_s)
    return [
        (
            user,
            movie,
            3
            + (1.5 - shift) * (1 if movie % 2 == liked_parity else -1)
            + (index % 2 - 0.5),
            epoch_s,
        )
        for user in users
        for index, movie in enumerate(rng.sample(range(30), 10))
    ]
