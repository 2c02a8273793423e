"""Tests for the column expressions that implement business rules."""

import math
from datetime import date

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelmill.analytics.quality import count_by_category_rule
from reelmill.functions import calendar, ratings, text
from reelmill.sources.workspace import create_local_df
from tests.comparison import rows
from tests.samples import LARGEST_ID, NEW_YEAR_2018, SMALLEST_ID


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, values: list
) -> list:
    return [
        row[0]
        for row in create_local_df(spark, [(value,) for value in values], schema)
        .select(expression)
        .collect()
    ]


def test_dates_and_years_use_utc(spark):
    timestamps = [NEW_YEAR_2018 - 1, NEW_YEAR_2018, 0, -1]
    dates = [date(2017, 12, 31), date(2018, 1, 1), date(1970, 1, 1), date(1969, 12, 31)]
    assert (
        evaluate_expression(spark, calendar.utc_date(), "epoch_s bigint", timestamps)
        == dates
    )
    assert evaluate_expression(
        spark, calendar.utc_year(), "epoch_s bigint", timestamps
    ) == [2017, 2018, 1970, 1969]
    assert evaluate_expression(
        spark, calendar.is_in_year(2017), "epoch_s bigint", timestamps
    ) == [True, False, False, False]


@pytest.mark.parametrize("derive", [calendar.utc_year, calendar.instant])
def test_out_of_range_timestamps_return_null(spark, derive):
    assert (
        evaluate_expression(
            spark, derive(), "epoch_s bigint", [LARGEST_ID, SMALLEST_ID, None]
        )
        == [None] * 3
    )


def test_means_round_half_up(spark):
    means = [1.005, 2.675, 0.125, 4.265, math.nextafter(4.265, 0), 4.2649]
    rounded = evaluate_expression(
        spark, ratings.round_half_up(F.col("mean"), 2), "mean double", means
    )
    assert rounded == [1.01, 2.68, 0.13, 4.27, 4.27, 4.26]


def test_native_category_expression_matches_python_rule(spark):
    values = [None, 3.75, 4.0, math.nan, math.inf]
    expected = ["unknown", "other", "positive", "other", "positive"]
    assert (
        evaluate_expression(spark, ratings.rating_category(), "rating double", values)
        == expected
    )
    assert (
        evaluate_expression(
            spark, ratings.label_by_rule(ratings.standard_rule), "rating double", values
        )
        == expected
    )


def test_category_rule_can_be_any_callable_and_return_null(spark):
    labels = {5.0: "perfect", None: "blank"}
    ratings_df = create_local_df(
        spark, [(5.0,), (5.0,), (None,), (1.0,), (math.nan,)], "rating double"
    )
    assert rows(count_by_category_rule(ratings_df, labels.get)) == [
        ("blank", 1),
        ("perfect", 2),
        (None, 2),
    ]


def test_split_genres_deduplicates_without_normalizing(spark):
    actual = evaluate_expression(
        spark,
        text.split_genres(),
        "genres string",
        ["Saga|saga|Saga", "|Saga", " Saga"],
    )
    assert actual == [["Saga", "saga"], ["", "Saga"], [" Saga"]]


def test_release_year_is_extracted_only_from_title_suffix(spark):
    titles = [
        "A (1997)",
        "B (1) (2001)  ",
        "C (2001)\t",
        "D (2001) x",
        "E (201)",
        "F (２００１)",
    ]
    assert evaluate_expression(
        spark, text.extract_release_year(), "title string", titles
    ) == [1997, 2001, None, None, None, None]
