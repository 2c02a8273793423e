"""Accuracy and label leakage tests for user segmentation, approval prediction and genre suggestions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelmill.learning import approval, genres, segments
from reelmill.operators.cleaning import clean_ratings
from reelmill.sources.raw_tables import RawTables
from reelmill.sources.schemas import MOVIES, RATINGS
from reelmill.sources.workspace import create_local_df
from tests.comparison import assert_same_table, frame
from tests.outcomes import parametrize_outcomes


@parametrize_outcomes("user_taste_segments")
def test_segments_are_compact_and_summary_is_written(outcome, exact):
    actual = outcome.frame.set_index("user_id").sort_index()
    counts = exact(
        """
        SELECT user_id, genre, count(*) AS n FROM clean_ratings JOIN movie_genres USING (movie_id) GROUP BY ALL"""
    )
    genre_shares = counts.pivot(index="user_id", columns="genre", values="n").fillna(0)
    genre_shares = genre_shares.div(genre_shares.sum(axis=1), axis=0)
    rater_ids = exact(
        "SELECT user_id FROM clean_ratings JOIN clean_movies USING (movie_id)"
    ).user_id
    assert actual.n_ratings.to_dict() == rater_ids.value_counts().to_dict() and set(
        actual.segment
    ) == set(range(8))

    centroids = genre_shares.groupby(actual.segment).mean()
    distances = ((genre_shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(actual)), actual.segment]
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.9
    assert (
        assigned_distances.sum()
        <= 0.7 * ((genre_shares - genre_shares.mean()) ** 2).to_numpy().sum()
    )

    summary = pd.read_parquet(outcome.output / "gold" / "taste_segments")
    np.testing.assert_allclose(
        summary.pivot(index="segment", columns="genre", values="mean_share").fillna(0),
        centroids,
    )
    assert (
        summary.groupby("segment").n_users.first().to_dict()
        == actual.segment.value_counts().to_dict()
    )


@pytest.mark.parametrize("n_mixes", [1, 3, 8])
def test_rare_genre_distributions_get_separate_segments(spark, tmp_path, n_mixes):
    movies_df = create_local_df(
        spark,
        [(number, "Title", f"Genre {number}") for number in range(n_mixes)],
        MOVIES.schema,
    )
    rating_rows = [
        (user, user if user < n_mixes else 0, 4.0, 0) for user in range(2_000)
    ]
    ratings_df = create_local_df(spark, rating_rows, RATINGS.schema)
    actual = frame(segments.segment_users(ratings_df, movies_df, str(tmp_path)))
    assert len(actual) == 2_000 and set(actual.segment) == set(range(n_mixes))


@parametrize_outcomes("positive_rating_prediction")
def test_approval_is_predicted_for_every_first_rating(outcome, exact, tables):
    expected = exact(
        """
        SELECT user_id, movie_id, epoch_s, max(rating) >= 4 AS is_positive
        FROM delivered_ratings ANTI JOIN clean_ratings USING (user_id, movie_id) GROUP BY user_id, movie_id, epoch_s"""
    )
    actual = outcome.frame
    assert len(actual.merge(expected, validate="1:1")) == len(actual) == len(expected)
    assert actual.probability.between(0, 1).all()
    if tables == "realistic":
        n_positive = actual.is_positive.sum()
        n_negative = (~actual.is_positive).sum()
        roc_auc = (
            actual.probability.rank()[actual.is_positive].mean() - (n_positive + 1) / 2
        ) / n_negative
        assert roc_auc >= 0.7
        assert actual.probability.mean() == pytest.approx(
            actual.is_positive.mean(), abs=0.1
        )


def test_approval_prediction_has_no_label_leakage(spark, odd_dir):
    tables = RawTables(spark, odd_dir)
    model = approval.fit_approval(tables.latest_ratings(), tables.clean_movies())
    updates_df = clean_ratings(tables.rating_updates())
    original_scores, inverted_rating_scores = (
        approval.score_first_ratings(model, df, tables.clean_ratings())
        .drop("is_positive")
        .toArrow()
        for df in (updates_df, updates_df.withColumn("rating", 5.5 - F.col("rating")))
    )
    assert_same_table(inverted_rating_scores, original_scores)


@parametrize_outcomes("genre_from_tags")
def test_every_tagged_movie_gets_a_genre(outcome, exact, tables):
    movies = exact(
        "SELECT *, movie_id IN (SELECT movie_id FROM clean_tags) AS is_tagged FROM clean_movies"
    )
    movies["labels"] = [
        set(genre_string.split("|")) - {"", "(unsorted)"}
        for genre_string in movies.genres
    ]
    joined = outcome.frame.merge(movies, validate="1:1")
    assert len(joined) == joined.is_tagged.sum() == movies.is_tagged.sum()
    assert (joined.has_label == joined.labels.map(bool)).all()
    assert set(joined.suggested_genre) <= set().union(*movies.labels)
    if tables == "realistic":
        n_correct = sum(
            genre in labels
            for genre, labels in zip(joined.suggested_genre, joined.labels)
        )
        assert n_correct >= 1.25 * joined.labels.explode().value_counts().max()


def test_genre_suggestion_has_no_label_leakage(spark, odd_dir):
    tables = RawTables(spark, odd_dir)
    suggestions = set()
    for labels in ("Saga", "Quest|Unheard-of", "(unsorted)"):
        relabelled = F.when(F.col("movie_id") == 1, labels).otherwise(F.col("genres"))
        result_df = genres.suggest_genres(
            tables.clean_movies().withColumn("genres", relabelled), tables.clean_tags()
        )
        suggestions.add(result_df.where(F.col("movie_id") == 1).first().suggested_genre)
    assert len(suggestions) == 1
