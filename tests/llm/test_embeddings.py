import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.llm.embedding_duplicates import find_duplicate_embedding_groups
from reelmill.llm.neighbours import CrossPolytopes, find_nearest_neighbours
from reelmill.llm.vectors import apply_random_rotation, normalise_rows
from tests.comparison import components, frame, rows
from tests.llm.corpora import to_float32_lists, make_embeddings_df, make_invalid_vectors


def test_random_rotation_preserves_inner_products_and_mixes_coordinates():
    rotated = apply_random_rotation(np.eye(64), 3)
    np.testing.assert_allclose(rotated @ rotated.T, np.eye(64), atol=1e-12)
    assert np.abs(rotated).max() < 0.6


@pytest.mark.parametrize(
    ("width", "block_width", "rows_per_cell"), [(64, 8, 100), (21, 2, 30)]
)
def test_duplicate_groups_and_edge_counts_match_brute_force(
    large_spark, width, block_width, rows_per_cell
):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(150, width))
    dense_cluster = centres[0] + 0.13 * rng.normal(size=(300, width))
    near_threshold = centres + 0.2 * rng.normal(size=(150, width))
    chain = centres[1] + np.cumsum(0.15 * rng.normal(size=(60, width)), axis=0)
    matrix = np.vstack([centres, dense_cluster, near_threshold, chain]) * rng.uniform(
        0.01, 100, (660, 1)
    )
    matrix = np.array(
        to_float32_lists(np.vstack([matrix, np.tile(matrix[200], (40, 1))]))
    )
    ids = rng.permutation(700) * 3 - 50
    labels = (rng.random(700) < 0.15).astype(int)
    invalid_rows = [
        (5000 + i, vector, 0)
        for i, vector in enumerate(2 * make_invalid_vectors(width))
    ]
    invalid_rows += [
        (6000, matrix[0].tolist(), None),
        (6001, matrix[0].tolist(), None),
        (None, matrix[0].tolist(), 0),
    ]

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    roots = components(ids[np.argwhere(np.triu(adjacency))].tolist())
    expected = sorted(
        (i, n, roots.get(i, i), roots.get(i, i) == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    )

    embeddings_df = make_embeddings_df(
        large_spark,
        [*zip(ids.tolist(), matrix.tolist(), labels.tolist()), *invalid_rows],
    )
    result_df = find_duplicate_embedding_groups(
        embeddings_df, block_width=block_width, rows_per_cell=rows_per_cell
    )
    assert rows(result_df) == expected + [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows
    ]


def test_duplicate_rows_are_grouped_and_short_vectors_are_zero_padded(spark):
    embeddings_df = make_embeddings_df(
        spark,
        [
            (2, [1.0, 2.0], 0),
            (2, [1.0, 2.0], 0),
            (1, [1e30, 2e30, 0.0], 0),
            (3, [1.0], 0),
        ],
    )
    assert rows(find_duplicate_embedding_groups(embeddings_df)) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 0, 3, True),
    ]


@pytest.mark.parametrize(
    ("width", "spread", "rows_per_bucket"), [(64, 0.0, 500), (12, 0.6, 20)]
)
def test_search_reaches_90_percent_recall_with_exact_scores(
    large_spark, width, spread, rows_per_bucket
):
    rng = np.random.default_rng(1)
    matrix = np.array(
        to_float32_lists(
            rng.normal(size=(3000, width)) * rng.lognormal(0, spread, (3000, 1))
        )
    )
    embeddings_df = make_embeddings_df(
        large_spark, [(i, vector, None) for i, vector in enumerate(matrix.tolist())]
    )
    options = {"rows_per_bucket": rows_per_bucket, "sample_queries": 50}
    actual = frame(
        find_nearest_neighbours(embeddings_df, F.col("vec_id") % 20 == 0, **options)
    ).sort_values(["query_id", "rank"])

    scores = matrix @ matrix.T - np.diag(np.full(3000, np.inf))
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    assert actual["rank"].tolist() == 150 * list(range(1, 21))
    np.testing.assert_allclose(
        actual.score, scores[actual.query_id, actual.vec_id], rtol=1e-12
    )
    assert (actual.groupby("query_id").score.diff().dropna() <= 0).all()
    assert len(ground_truth & set(zip(actual.query_id, actual.vec_id))) >= 0.9 * len(
        ground_truth
    )


def test_ties_in_oversized_bucket_are_broken_by_smallest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(i, [0.1, 0.7, -0.3], 0) for i in range(200)]
    )
    result_df = find_nearest_neighbours(
        embeddings_df, F.col("vec_id").isin(1, 150), k=3, rows_per_bucket=10
    ).drop("score")
    assert rows(result_df) == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
        (150, 1, 0),
        (150, 2, 1),
        (150, 3, 2),
    ]


def test_search_returns_all_valid_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0], 0),
        (1, [-2.0, 0.0], 0),
        (1, [-2.0, 0.0], 0),
        (2, [0.0, 1.0], None),
        (3, [3.0], 0),
    ]
    invalid_rows = [
        (20 * i, vector, 0) for i, vector in enumerate(make_invalid_vectors(2), 1)
    ] + [(None, [1.0, 0.0], 0)]
    result_df = find_nearest_neighbours(
        make_embeddings_df(spark, valid_rows + invalid_rows),
        F.col("vec_id") % 20 == 0,
        recall=0.0,
    )
    assert rows(result_df) == [(0, 1, 3, 3.0), (0, 2, 2, 0.0), (0, 3, 1, -2.0)]


def test_multiprobe_starts_at_query_bucket_and_covers_all_buckets():
    index = CrossPolytopes.for_buckets(70, width=8, tables=1, seed=0)
    unit_vectors = normalise_rows(np.random.default_rng(0).normal(size=(50, 8)))
    probes = index.buckets(unit_vectors, 0, 1000)
    assert index.axes == (8, 2)
    assert (probes[:, :5] == index.buckets(unit_vectors, 0, 5)).all() and (
        probes[:, :1] == index.buckets(unit_vectors, 0, 1)
    ).all()
    assert (np.sort(probes) == np.arange(index.n_buckets)).all()


def test_empty_input_or_no_neighbours_returns_no_rows(spark):
    assert rows(find_duplicate_embedding_groups(make_embeddings_df(spark, []))) == []
    assert (
        rows(find_nearest_neighbours(make_embeddings_df(spark, []), F.lit(True))) == []
    )
    assert (
        rows(
            find_nearest_neighbours(
                make_embeddings_df(spark, [(0, [1.0], 0)]), F.lit(True)
            )
        )
        == []
    )
