"""Test model training, saving and incremental updates on ratings with known latent factors and full 64-bit IDs."""

import tracemalloc
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from reelmill.recommend.blocks import (
    EXAMPLE_DTYPE,
    BlockLayout,
    SpillableBuffer,
    _serialize_by_block,
    _sort_by_entity,
    compress_array,
    decompress_array,
)
from reelmill.recommend.rating_matrix import RatingMatrix
from reelmill.sources.schemas import RATINGS
from reelmill.sources.workspace import materialize, create_local_df
from tests.comparison import get_data_file_mtimes, frame, rows
from tests.traffic import measure_shuffle_bytes

N_USERS, N_MOVIES = 300, 40


@pytest.fixture(scope="module")
def ratings(spark) -> DataFrame:
    """Return ratings whose IDs all share the same lower 32 bits. User 0 accounts for over a third of the rows."""
    rng = np.random.default_rng(8)
    rating_matrix = 0.5 + 4.5 * rng.dirichlet([0.5] * 3, N_USERS) @ rng.random(
        (3, N_MOVIES)
    )
    users = np.concatenate([rng.integers(N_USERS, size=8_000), np.zeros(4_500, int)])
    pairs = zip(users.tolist(), rng.integers(N_MOVIES, size=len(users)).tolist())
    records = [
        (user << 32, -movie << 40, rating_matrix[user, movie], day * 86_400)
        for day, (user, movie) in enumerate(pairs)
    ]
    return materialize(create_local_df(spark, records, RATINGS.schema))


def reference_solution(
    gram: np.ndarray, target: np.ndarray, nonnegative: bool
) -> np.ndarray:
    """Solve the normal equations. With ``nonnegative``, return the best feasible solution over all active sets."""
    if not nonnegative:
        return np.linalg.solve(gram, target)
    is_free = np.array(list(product([False, True], repeat=len(target))))
    grams = np.where(is_free[:, :, None] & is_free[:, None], gram, np.eye(len(target)))
    solutions = np.linalg.solve(grams, (target * is_free)[:, :, None])[:, :, 0]
    feasible = solutions[(solutions >= 0).all(axis=1)]
    return feasible[(feasible @ target).argmax()]


def test_vector_replication_does_not_grow_with_block_count(spark, ratings):
    n_cores = spark.sparkContext.defaultParallelism
    blocks = (
        BlockLayout(ratings, ratings.count() // (3 * n_cores))
        .shards["user_id"]
        .values()
        .collect()
    )
    n_sent = sum(
        len(decompress_array(route, np.int32))
        for block in blocks
        for route in block.routes
    )
    assert len(blocks) > 2 * n_cores and n_sent <= n_cores * (N_USERS + len(blocks))


def test_vectors_received_by_large_shard_spill_to_disk(monkeypatch):
    monkeypatch.setattr("reelmill.recommend.blocks.RECEIVED_BYTES_IN_MEMORY", 10_000)
    vectors = np.random.default_rng(1).random((20, 1_000), np.float32)
    buffer = SpillableBuffer(np.float32)
    assert [buffer.add(compress_array(vector)) for vector in vectors] == list(
        range(0, 20_000, 1_000)
    )
    actual = buffer.numbers()
    assert isinstance(actual.base, np.memmap) and actual.flags.writeable
    np.testing.assert_array_equal(actual, vectors.ravel())


def test_rating_matrix_products_are_exact_when_user_and_movie_span_multiple_blocks(
    spark,
):
    rng = np.random.default_rng(5)
    users = rng.integers(1, 80, 3_000)
    movies = rng.integers(1, 50, 3_000)
    users[:1_000], movies[1_000:2_000] = 0, 0
    records = [
        (user, movie, 3.0, ts)
        for ts, (user, movie) in enumerate(zip(users.tolist(), movies.tolist()))
    ]
    matrix = RatingMatrix(
        materialize(create_local_df(spark, records, RATINGS.schema)),
        ratings_per_block=300,
    )
    counts = pd.crosstab(users, movies).to_numpy()
    value = F.sin("id")
    user_sums = counts @ np.sin(np.arange(50))
    for actual, expected in (
        (matrix.to_users(spark.range(50), value), user_sums),
        (
            matrix.to_movies(spark.range(80), F.cos("id")),
            np.cos(np.arange(80)) @ counts,
        ),
        (
            matrix.to_users_and_back(spark.range(50), value, 10.0),
            user_sums / (counts.sum(axis=1) + 10) @ counts,
        ),
    ):
        np.testing.assert_allclose(
            frame(actual).sort_values("id").pull, expected, atol=1e-9
        )


def test_large_payloads_are_shuffled_intact_with_bounded_sender_memory(spark, ratings):
    n_payloads = 20
    n_bytes = 4 << 20
    peak_memory = spark.sparkContext.accumulator(0)

    def generate_payloads(_):
        tracemalloc.start()
        yield from ((i % 2, bytes([i]) * n_bytes) for i in range(n_payloads))
        peak_memory.add(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()

    shuffled_rdd = BlockLayout(ratings, 3_000).delivered(
        spark.sparkContext.parallelize([0], 1).mapPartitions(generate_payloads),
        "user_id",
    )
    payloads = shuffled_rdd.values().filter(lambda value: isinstance(value, bytes))
    actual = payloads.map(lambda data: (data[0], data.count(data[0]))).collect()
    assert sorted(actual) == [(i, n_bytes) for i in range(n_payloads)]
    assert 0 < peak_memory.value < n_payloads * n_bytes / 2


def test_hot_movie_keys_are_counted_exactly_without_shuffling_every_id(spark):
    movie_id_expr = "CASE WHEN id <= 50000 THEN -1 WHEN id <= 100000 THEN -2 ELSE id END AS movie_id"
    skewed_df = spark.range(300_000).selectExpr(
        "id AS user_id", movie_id_expr, "4D AS rating", "id AS epoch_s"
    )
    assert BlockLayout(skewed_df, 50_000).split == {
        "user_id": {},
        "movie_id": {-1: 50_001},
    }
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: BlockLayout(skewed_df, 50_000))
        < 300_000
    )


def test_sorted_ids_serialize_to_under_one_byte_each_and_round_trip():
    examples = np.zeros(20_000, EXAMPLE_DTYPE)
    examples["entity"] = (
        np.random.default_rng(4).integers(1, 16, len(examples)).cumsum()
    )
    examples["entity"][[0, -1]] = -(2**63), 2**63 - 1
    payloads = list(
        _serialize_by_block((np.arange(len(examples)) == 5).astype(int), examples)
    )
    np.testing.assert_array_equal(_sort_by_entity(payloads)[0], examples)
    assert sum(len(data) for _, data in payloads) < 0.75 * len(examples)
