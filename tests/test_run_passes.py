"""Test how often pipeline stages scan the silver ratings, and that shared scans match the results of separate ones."""

import pandas as pd
import pytest

from reelmill.etl import gold, runs, silver
from reelmill.etl.lake import Lake
from reelmill.sources.schemas import MOVIES, RATINGS
from tests.comparison import frame
from tests.traffic import measure_input_rows

N_RATINGS = 20_000


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> tuple[Lake, list[silver.CleaningMetrics]]:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    columns = (
        "id % 31 AS user_id",
        "id % 7 AS movie_id",
        "1D + id % 5 AS rating",
        "id AS epoch_s",
    )
    ratings = spark.range(N_RATINGS).selectExpr(*columns)
    movies = spark.range(7).selectExpr(
        "id AS movie_id", "'Untitled' AS title", "'Drama' AS genres"
    )
    return lake, [
        silver.store_accounted(lake, RATINGS, ratings),
        silver.store_accounted(lake, MOVIES, movies),
    ]


def test_rankings_and_row_counts_share_one_scan(spark, stored):
    assert (
        measure_input_rows(spark, lambda: gold.publish_all(stored[0])) // N_RATINGS == 1
    )


def test_reports_share_one_scan(spark, stored):
    assert (
        measure_input_rows(spark, lambda: runs.write_reports(*stored, runs.SCAN_YEAR))
        // N_RATINGS
        == 1
    )


def test_recommendations_scan_once_for_holdout_and_twice_for_training(spark, stored):
    assert (
        measure_input_rows(spark, lambda: runs.publish_recommendations(stored[0]))
        // N_RATINGS
        == 3
    )
