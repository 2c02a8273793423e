"""Test the tiled sparse nearest-neighbour search against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from reelmill.operators import sparse_cosine
from reelmill.sources.workspace import create_local_df
from tests.comparison import frame


@pytest.fixture(scope="module")
def units() -> np.ndarray:
    """Return unit vectors that all contain the first term, with each later term less frequent."""
    rng = np.random.default_rng(7)
    vectors = (rng.random((600, 300)) < 1 / np.arange(1, 301)) * rng.lognormal(
        0, 0.3, (600, 300)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def top_k_cosines(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    return -np.sort(np.eye(len(unit_vectors)) - unit_vectors @ unit_vectors.T)[
        :, :k
    ].ravel()


@pytest.mark.parametrize("options", [{}, {"cells_per_group": 1_500}])
def test_finds_top_k_without_materializing_all_pairs_for_common_term(
    spark, monkeypatch, units, options
):
    row_counts = []
    original_materialize = sparse_cosine.materialize

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(sparse_cosine, "materialize", spy_materialize)
    entries = [
        (vector_id, str(term), units[vector_id, term])
        for vector_id, term in np.argwhere(units).tolist()
    ]
    entries_df = create_local_df(
        spark, entries, "id bigint, term string, weight double"
    )
    actual = frame(
        sparse_cosine.find_sparse_neighbours(entries_df, 3, **options)
    ).sort_values(["id", "rank_no"])
    assert max(row_counts) <= len(entries)
    np.testing.assert_allclose(actual.cosine, top_k_cosines(units, 3), atol=1e-6)


def test_tile_keeps_top_k_across_all_slices(monkeypatch, units):
    monkeypatch.setattr(sparse_cosine, "OTHERS_AT_ONCE", 299)
    ids, terms = np.nonzero(units)
    entries = pa.table({"id": ids, "term": terms, "weight": units[ids, terms]})
    actual = sparse_cosine._top_k_in_tile(entries, entries, 3, np.float64).to_pandas()
    np.testing.assert_allclose(actual.score, top_k_cosines(units, 3))
    np.testing.assert_allclose(
        actual.score, (units @ units.T)[actual.id, actual.other_id]
    )
