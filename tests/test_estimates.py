"""Tests comparing approximate and iterative queries with brute-force results on realistic and edge-case data."""

import math

import numpy as np
import pandas as pd
import pytest

from reelmill.analytics import similarity
from reelmill.sources.raw_tables import RawTables
from tests.comparison import SqlTables, components, frame
from tests.outcomes import parametrize_outcomes


@parametrize_outcomes("approx_distinct_raters")
def test_distinct_rater_estimates_are_within_five_percent(outcome, exact):
    expected = exact(
        """
        SELECT genre, coalesce(rating_year::VARCHAR, 'all') AS period, count(*) AS n, count(DISTINCT user_id) AS users
        FROM clean_ratings JOIN movie_genres USING (movie_id) GROUP BY GROUPING SETS ((genre, rating_year), (genre))"""
    )
    joined = outcome.frame.merge(expected, how="outer", validate="1:1")
    assert (joined.n_ratings == joined.n).all()
    assert (
        (joined.approx_users - joined.users).abs() <= np.maximum(2, 0.05 * joined.users)
    ).all()


@parametrize_outcomes("approx_activity_quantiles")
def test_activity_quantile_rank_error_is_within_half_a_percent(outcome, exact):
    counts = exact(
        """
        SELECT rating_year, 'user' AS kind, count(*) AS n FROM clean_ratings GROUP BY rating_year, user_id
        UNION ALL SELECT rating_year, 'movie', count(*) FROM clean_ratings GROUP BY rating_year, movie_id"""
    )
    groups = counts.groupby(["rating_year", "kind"]).n
    actual = outcome.frame
    assert len(actual) == 5 * len(groups)
    for row in actual.itertuples():
        values = groups.get_group((row.rating_year, row.kind))
        assert row.n_entities == len(values) and row.approx_count in set(values)
        assert 100 * (values < row.approx_count).mean() <= row.pct + 0.5
        assert 100 * (values <= row.approx_count).mean() >= row.pct - 0.5


@parametrize_outcomes("approx_frequent_tags")
def test_frequent_tags_include_all_heavy_hitters_and_exclude_rare_tags(outcome, exact):
    expected = exact("""
        SELECT tag_year, tag_clean, count(*) AS uses, (sum(count(*)) OVER (PARTITION BY tag_year))::BIGINT AS total
        FROM clean_tags GROUP BY tag_year, tag_clean""")
    joined = expected.merge(outcome.frame, how="outer", validate="1:1")
    reported = joined.dropna(subset="approx_uses")
    assert joined[joined.uses >= 0.01 * joined.total].approx_uses.notna().all()
    assert (reported.uses >= 0.005 * reported.total).all() and (
        reported.n_year_uses == reported.total
    ).all()
    assert (
        (reported.approx_uses - reported.uses).abs() <= 0.005 * reported.total
    ).all()


def _exact_similar_users(exact: SqlTables, min_movies: int) -> pd.DataFrame:
    return exact(f"""
        WITH sets AS (SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS size FROM latest_ratings)
        SELECT a.user_id, b.user_id AS other_user_id, count(*) AS n_common,
               count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM sets a JOIN sets b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
        WHERE a.size >= {min_movies} AND b.size >= {min_movies}
        GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.8""")


@pytest.mark.parametrize(("tables", "min_movies"), [("realistic", 20), ("odd", 10)])
def test_lookalike_pairs_have_no_false_positives_and_high_recall(
    spark, folders, tables, exact, min_movies
):
    expected = _exact_similar_users(exact, min_movies)
    actual = frame(
        similarity.find_lookalike_users(
            RawTables(spark, folders[tables]).clean_ratings(), min_movies
        ).pairs()
    )
    assert (
        len(actual.merge(expected, validate="1:1"))
        == len(actual)
        >= len(expected) - math.ceil(len(expected) / 100)
    )


@parametrize_outcomes("approx_account_rings", tables=["realistic"])
def test_account_rings_are_connected_components_of_lookalike_pairs(outcome, exact):
    pairs = _exact_similar_users(exact, 20)
    actual = outcome.frame
    assert (
        dict(zip(actual.user_id, actual.ring_id))
        == components(zip(pairs.user_id, pairs.other_user_id))
        != {}
    )
    assert (
        actual.user_id.is_unique
        and (
            actual.ring_size == actual.groupby("ring_id").user_id.transform("size")
        ).all()
    )


def _tag_cosines(exact: SqlTables) -> pd.DataFrame:
    weights = exact("""
        SELECT movie_id, tag_clean,
               n_taggers * ln((SELECT count(DISTINCT movie_id) FROM clean_tags) / count(*) OVER same_tag) AS weight
        FROM movie_taggers WINDOW same_tag AS (PARTITION BY tag_clean)
        QUALIFY count(*) OVER (PARTITION BY movie_id) >= 5""")
    vectors = weights.pivot(
        index="movie_id", columns="tag_clean", values="weight"
    ).fillna(0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0).fillna(0)
    return (unit_vectors @ unit_vectors.T) * (1 - np.eye(len(unit_vectors)))


def _actual_and_optimal_cosines(
    pairs: pd.DataFrame, exact: SqlTables
) -> tuple[np.ndarray, np.ndarray]:
    """Assert that the reported cosines are exact, then return the actual and optimal cosines per movie and rank."""
    cosines = _tag_cosines(exact)
    assert (
        not pairs.duplicated(["movie_id", "other_movie_id"]).any()
        and (pairs.cosine > 0).all()
    )
    np.testing.assert_allclose(
        pairs.cosine,
        [cosines.at[a, b] for a, b in zip(pairs.movie_id, pairs.other_movie_id)],
    )
    cosines_by_movie = pairs.groupby("movie_id").cosine.agg(list)
    assert cosines_by_movie.map(len).max() <= 5
    actual = [
        sorted(cosines_by_movie.get(movie_id, []) + [0.0] * 5, reverse=True)[:5]
        for movie_id in cosines.index
    ]
    return np.array(actual), -np.sort(-cosines.to_numpy(), axis=1)[:, :5]


@parametrize_outcomes("approx_tag_similar_movies")
def test_tag_neighbours_meet_quality_threshold(outcome, exact):
    actual, optimal = _actual_and_optimal_cosines(outcome.frame, exact)
    assert actual.sum() >= 0.9 * optimal.sum() and ((actual > 0) == (optimal > 0)).all()


@pytest.mark.parametrize("tables", ["realistic", "odd"])
def test_tag_neighbours_are_exact_at_full_quality(spark, folders, tables, exact):
    pairs = frame(
        similarity.find_similar_movies_by_tags(
            RawTables(spark, folders[tables]).clean_tags(), min_quality=1.0
        )
    )
    np.testing.assert_allclose(*_actual_and_optimal_cosines(pairs, exact), atol=1e-9)


@parametrize_outcomes("movie_pagerank")
def test_pagerank_matches_converged_scores_within_tolerance(outcome, exact):
    edges = exact("""
        SELECT lag(movie_id, 1, movie_id) OVER (PARTITION BY user_id ORDER BY epoch_s, movie_id) AS source, movie_id
        FROM clean_ratings""")
    ids = np.unique(edges.movie_id)
    edges = edges[edges.source != edges.movie_id]
    source = np.searchsorted(ids, edges.source)
    target = np.searchsorted(ids, edges.movie_id)
    out_degree = np.bincount(source, minlength=len(ids))
    expected_scores = np.full(len(ids), 1 / len(ids))
    for _ in range(200):
        expected_scores = 0.85 * np.bincount(
            target, expected_scores[source] / out_degree[source], len(ids)
        )
        expected_scores += (1 - expected_scores.sum()) / len(ids)

    actual = outcome.frame.sort_values("movie_id")
    assert actual.movie_id.tolist() == ids.tolist()
    assert actual.in_weight.tolist() == np.bincount(target, minlength=len(ids)).tolist()
    np.testing.assert_allclose(actual.score, expected_scores, rtol=1e-3)
    assert actual.score.sum() == pytest.approx(1, abs=1e-9)


@parametrize_outcomes("rating_bias_baseline")
def test_adjusted_means_match_optimum_within_tolerance(outcome, exact):
    ratings = exact("SELECT * FROM clean_ratings")
    codes, ids = zip(
        *(
            pd.factorize(ratings[column], sort=True)
            for column in ("movie_id", "user_id")
        )
    )
    deviation = ratings.rating - ratings.rating.mean()
    biases = [np.zeros(len(side_ids)) for side_ids in ids]
    for iteration in range(1_000):
        side, fixed = iteration % 2, 1 - iteration % 2
        biases[side] = np.bincount(
            codes[side], deviation - biases[fixed][codes[fixed]]
        ) / (np.bincount(codes[side]) + 10)

    actual = outcome.frame.sort_values(["kind", "entity_id"])
    assert actual.entity_id.tolist() == np.concatenate(ids).tolist()
    assert (
        actual.n_ratings.tolist()
        == np.concatenate([np.bincount(side_codes) for side_codes in codes]).tolist()
    )
    np.testing.assert_allclose(
        actual.adjusted_mean, ratings.rating.mean() + np.concatenate(biases), rtol=1e-3
    )


@parametrize_outcomes("ratings_random_split")
def test_random_split_ratio_holds_in_every_slice(outcome, exact):
    ratings = exact("SELECT * FROM clean_ratings")
    joined = outcome.frame.merge(ratings, validate="1:1")
    assert len(joined) == len(ratings)
    hot_key_slices = [
        joined[joined[column] == joined[column].mode()[0]]
        for column in ("user_id", "movie_id")
    ]
    slices = [
        subset
        for column in ("rating", "rating_year")
        for _, subset in joined.groupby(column)
    ]
    for subset in [joined, *hot_key_slices, *slices]:
        assert (
            abs((subset.side == "test").sum() - 0.2 * len(subset))
            <= 2 * math.sqrt(len(subset)) + 2
        )
