"""Tests for the shuffle payload and edge-case handling of co-occurrence counting."""

import random
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from reelmill.operators import cooccurrence
from reelmill.operators.cooccurrence import PAIR_KEY, count_cooccurrences
from reelmill.sources.workspace import materialize, create_local_df
from tests.comparison import frame, rows

CELLS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def test_stripes_use_one_shuffle_and_one_byte_per_rating(spark, monkeypatch):
    ratings = [
        (user, movie, 1 + (user * movie) % 9 / 2)
        for user in range(20)
        for movie in range(6)
    ]
    session = spark.newSession()
    captured_dfs = []
    original_stripes = cooccurrence._stripes

    def capture_stripes(*args) -> DataFrame:
        captured_dfs.append(df := original_stripes(*args))
        return df

    monkeypatch.setattr(cooccurrence, "_stripes", capture_stripes)
    count_cooccurrences(
        materialize(create_local_df(session, ratings, CELLS_SCHEMA)), 3, "rating"
    )
    (stripes_df,) = (df for df in captured_dfs if df.sparkSession is session)
    assert (
        stripes_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert dict(stripes_df.dtypes)["ys"] == "array<tinyint>"
    assert stripes_df.count() == 20 * 5


@pytest.mark.parametrize("n_values", [128, 129])
def test_correlations_are_exact_regardless_of_value_cardinality(large_spark, n_values):
    values = [0.5 + i % n_values / 31 for i in range(40 * 7)]
    random.Random(1).shuffle(values)
    ratings = [(i // 7, i % 7, value) for i, value in enumerate(values)]
    ratings_df = materialize(create_local_df(large_spark, ratings, CELLS_SCHEMA))
    actual = (
        frame(count_cooccurrences(ratings_df, 3, "rating", piece_length=3))
        .set_index(PAIR_KEY)
        .sort_index()
    )
    expected = pd.DataFrame(ratings).pivot(index=0, columns=1, values=2).corr().stack()
    assert actual.index.tolist() == list(permutations(range(7), 2)) and set(
        actual.n_common
    ) == {40}
    np.testing.assert_allclose(actual.correlation, expected[actual.index], atol=1e-12)


def test_null_ids_are_ignored_and_null_values_only_affect_their_own_correlations(spark):
    ratings = [
        (user, movie, float(user or 5))
        for user in (1, 2, 3, None)
        for movie in (1, 2, None)
    ]
    ratings += [(1, 3, 1.0), (2, 3, 2.0), (3, 3, None), (4, 1, 2.0)]
    pairs_df = materialize(
        count_cooccurrences(
            materialize(create_local_df(spark, ratings, CELLS_SCHEMA)), 3, "rating"
        )
    )
    assert rows(pairs_df.select(*PAIR_KEY, "n_common")) == [
        (*pair, 3) for pair in permutations((1, 2, 3), 2)
    ]
    assert rows(pairs_df.dropna()) == [(1, 2, 3, 1.0), (2, 1, 3, 1.0)]
