"""Test operators against brute-force results on skewed data where one key has at least a third of the rows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.analytics.similarity import find_account_rings
from reelmill.operators import cooccurrence
from reelmill.operators.cooccurrence import count_cooccurrences
from reelmill.operators.graphs import connected_components
from reelmill.operators.itemsets import find_frequent_itemsets
from reelmill.operators.joins import salted_join
from reelmill.operators.measuring import run_with_metrics
from reelmill.operators.ranking import with_global_row_number
from reelmill.operators.sequences import merge_spans, with_history
from reelmill.operators.set_similarity import find_similar_sets
from reelmill.operators.sparse_cosine import find_sparse_neighbours
from reelmill.operators.unseen import top_k_unseen
from reelmill.sources.workspace import materialize, create_local_df
from tests.comparison import assert_same_table, components, frame, rows
from tests.samples import LARGEST_ID, SMALLEST_ID

MEMBERS_SCHEMA = "user_id bigint, movie_id bigint"


def make_skewed_df(spark: SparkSession, n_rows: int) -> DataFrame:
    """Return a DataFrame of (id, key) in which half of the rows have key 0."""
    return spark.range(n_rows).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 101)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_spark, how):
    fact_df = make_skewed_df(large_spark, 6_000).withColumn(
        "key", F.nullif("key", F.lit(7))
    )
    dim_df = create_local_df(
        large_spark,
        [(0, 1), (0, 2), (1, 3), (None, 4), (500, 5)],
        "key bigint, value int",
    )
    salted_df = salted_join(fact_df, dim_df, ["key"], how, ["id"], rows_per_share=150)
    assert_same_table(salted_df.toArrow(), fact_df.join(dim_df, "key", how).toArrow())


def test_salted_join_distributes_hot_key_across_tasks(large_spark):
    dim_df = large_spark.range(101).toDF("key")
    joined_df = salted_join(
        make_skewed_df(large_spark, 60_000),
        dim_df,
        ["key"],
        "inner",
        ["id"],
        rows_per_share=1_000,
    )
    rows_per_task = frame(
        joined_df.select(F.spark_partition_id().alias("task"))
    ).task.value_counts()
    assert rows_per_task.sum() == 60_000 and rows_per_task.max() < 15_000


@pytest.mark.parametrize(("loses_shuffle", "n_passes"), [(False, 1), (True, 3)])
def test_metrics_need_no_extra_scan_unless_tasks_are_retried(
    spark, loses_shuffle, n_passes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def action(df: DataFrame) -> None:
        distinct_df = df.distinct()
        if loses_shuffle:
            # Simulate executor loss by running the map stage and discarding its shuffle output.
            distinct_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
        assert len(distinct_df.collect()) == 100

    input_df = spark.range(100, numPartitions=2).mapInArrow(count_rows, "id bigint")
    assert run_with_metrics(
        action, input_df, {"n": F.count("*"), "total": F.sum("id")}
    ) == {"n": 100, "total": 4_950}
    assert rows_read.value == 100 * n_passes


def test_global_row_number_is_consecutive_across_range_partitions(large_spark):
    actual = frame(
        with_global_row_number(
            make_skewed_df(large_spark, 2_000), [F.desc("key"), "id"]
        )
    )
    assert actual.sort_values(
        ["key", "id"], ascending=[False, True]
    ).rank_no.tolist() == list(range(1, 2_001))


def test_with_history_matches_window_functions_across_range_partitions(large_spark):
    events = make_skewed_df(large_spark, 2_000).withColumn(
        "rare", F.when(F.col("id") % 701 == 6, F.col("id"))
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = events.withColumns(
        {
            "last": F.last("rare", ignorenulls=True).over(window),
            "total": F.zeroifnull(F.sum("id").over(window)),
        }
    )
    actual = with_history(
        events,
        ["key"],
        ["id"],
        latest={"last": F.col("rare")},
        totals={"total": F.col("id")},
    )
    assert_same_table(actual.toArrow(), expected.toArrow())


def test_merges_nested_spans_and_spans_within_max_gap(spark):
    spans = [
        (1, 0, 0),
        (1, 10, 10),
        (1, 21, 90),
        (1, 40, 41),
        (1, 100, 100),
        (1, 111, 111),
        (2, -5, 5),
    ]
    spans_df = create_local_df(
        spark, spans, "key int, start_s bigint, end_s bigint"
    ).withColumn("n", F.lit(1))
    merged_df = merge_spans(spans_df, ["key"], 10, ["n"])
    assert rows(merged_df) == [
        (1, 0, 10, 2),
        (1, 21, 100, 3),
        (1, 111, 111, 1),
        (2, -5, 5, 1),
    ]


def test_top_k_unseen_finds_movies_at_any_rank(spark):
    all_movies = set(range(1, 301))
    seen = [
        {999},
        {1, 3},
        set(range(1, 65)),
        all_movies - {64, 129, 300},
        all_movies - {200},
        all_movies,
        {70},
    ]
    seen_df = create_local_df(
        spark,
        [(user, movie) for user, movies in enumerate(seen) for movie in movies],
        MEMBERS_SCHEMA,
    )
    ranking_df = spark.range(1, 301).selectExpr("id AS movie_id", "id AS position")
    assert rows(
        top_k_unseen(seen_df, ranking_df, 3).select("user_id", "rank_no", "movie_id")
    ) == [
        (user, rank_no, movie)
        for user, movies in enumerate(seen)
        for rank_no, movie in enumerate(sorted(all_movies - movies)[:3], 1)
    ]


@pytest.mark.parametrize(
    ("n_giants", "piece_length", "heavy_from"),
    [(0, 4, 12), (1, 1_000, 12), (3, 16, 50)],
)
def test_cooccurrence_counts_and_correlations_are_exact(
    spark, n_giants, piece_length, heavy_from
):
    rng = random.Random(n_giants)
    movies = [SMALLEST_ID, LARGEST_ID, *range(78)]
    baskets = [movies] * n_giants + [
        {movies[0], *rng.sample(movies, rng.randint(0, 12))} for _ in range(150)
    ]
    records = [
        (user, movie, rng.choice([1.1, 3.0, 4.5]))
        for user, basket in enumerate(baskets)
        for movie in basket
    ]
    rating_matrix = pd.DataFrame(records).pivot(index=0, columns=1, values=2)
    n_common = (
        rating_matrix.notna().astype(int).T @ rating_matrix.notna().astype(int)
    ).stack()
    expected = pd.DataFrame(
        {"n_common": n_common, "correlation": rating_matrix.corr().stack()}
    ).sort_index()
    expected = expected[
        (expected.n_common >= 3)
        & np.array([left != right for left, right in expected.index])
    ]

    ratings = materialize(
        create_local_df(spark, records, f"{MEMBERS_SCHEMA}, rating double")
    )
    actual = (
        frame(count_cooccurrences(ratings, 3, "rating", piece_length, heavy_from))
        .set_index(cooccurrence.PAIR_KEY)
        .sort_index()
    )
    assert actual.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(1)
    baskets = [{1, 2, 3, 4, 5}] * 6 + [
        {0, *rng.sample(range(40), 3)} for _ in range(60)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for n in range(1, 6)
        for subset in combinations(sorted(basket), n)
    )
    members = create_local_df(
        spark,
        [(user, movie) for user, basket in enumerate(baskets) for movie in basket],
        MEMBERS_SCHEMA,
    )
    actual = {
        tuple(movie_ids): n_users
        for movie_ids, n_users in find_frequent_itemsets(members, 6).collect()
    }
    assert (
        actual == {subset: n for subset, n in counts.items() if n >= 6}
        and (1, 2, 3, 4, 5) in actual
    )


def test_frequent_itemsets_avoid_pair_explosion_for_heavy_users_with_disjoint_movies(
    spark, monkeypatch
):
    """Twenty users have 6,000 movies each, and each consecutive pair of movies is shared with one other user."""
    pair_counts = []
    original_stripes = cooccurrence._stripes

    def spy_stripes(*args) -> DataFrame:
        pair_counts.append(
            original_stripes(*args).agg(F.sum(F.size("partners"))).first()[0]
        )
        return original_stripes(*args)

    monkeypatch.setattr(cooccurrence, "_stripes", spy_stripes)
    users = F.explode(F.array(F.expr("id div 6000"), F.expr("100 + id div 2")))
    members = materialize(
        spark.range(120_000).select(
            users.alias("user_id"), F.col("id").alias("movie_id")
        )
    )
    actual = find_frequent_itemsets(members, 2).where(F.size("movie_ids") > 1)
    assert rows(actual) == [([movie, movie + 1], 2) for movie in range(0, 120_000, 2)]
    assert pair_counts == [60_000]


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((LARGEST_ID, leaf) for leaf in range(1_000, 1_200)),
        (-1, SMALLEST_ID),
        (7, 7),
    ]
    expected = sorted(
        (node, root) for node, root in components(edges).items() if node != root
    )
    assert (
        rows(
            connected_components(
                create_local_df(spark, edges, "one bigint, other bigint")
            )
        )
        == expected
    )


def test_identical_sets_are_compared_once_and_expanded_to_all_pairs(spark):
    identical_df = spark.range(300 * 20).selectExpr(
        "id div 20 AS user_id", "id % 20 AS movie_id"
    )
    dissimilar_df = spark.range(50 * 20).selectExpr(
        "1000 + id div 20 AS user_id", "if(id % 20 < 5, id % 20, 100 + id)"
    )
    extra_movie_df = spark.range(0, 300, 3).selectExpr("id", "99")
    similar_sets = find_similar_sets(
        identical_df.union(dissimilar_df).union(extra_movie_df), 20, 0.8
    )
    actual = frame(similar_sets.pairs())
    assert rows(similar_sets.leader_pairs) == [(0, 1, 20, 20 / 21)]
    assert sorted(zip(actual.user_id, actual.other_user_id)) == list(
        combinations(range(300), 2)
    )
    assert (
        (actual.jaccard == 1)
        == ((actual.user_id % 3 == 0) == (actual.other_user_id % 3 == 0))
    ).all()
    assert rows(find_account_rings(similar_sets)) == [
        (user_id, 0, 300) for user_id in range(300)
    ]


def test_large_bucket_of_near_duplicate_sets_yields_all_pairs(spark):
    members = spark.range(400 * 20).selectExpr(
        "id div 20 AS user_id", "if(id % 20 > 0, id % 20, 100 + id) AS movie_id"
    )
    actual = frame(find_similar_sets(members, 20, 0.8).pairs())
    assert (
        len(actual) == len(actual.drop_duplicates()) == 400 * 399 // 2
        and (actual.n_common == 19).all()
    )


@pytest.mark.parametrize(
    ("k", "min_quality", "spread"), [(1, 0.9, 0.01), (5, 0.9, 2.0), (2, 1.0, 0.5)]
)
def test_sparse_neighbour_search_meets_min_quality(spark, k, min_quality, spread):
    """Vectors come in pairs with the same terms, but all terms are common, so short posting lists miss most pairs."""
    rng = np.random.default_rng(3)
    has_term = np.repeat(rng.random((400, 24)).argsort(axis=1) < 6, 2, axis=0)
    vectors = has_term * rng.lognormal(0, spread, has_term.shape)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    entries = [
        (vector_id, term, vectors[vector_id, term])
        for vector_id, term in np.argwhere(has_term).tolist()
    ]
    actual = frame(
        find_sparse_neighbours(
            create_local_df(spark, entries, "id bigint, term int, weight double"),
            k,
            min_quality,
        )
    )
    np.testing.assert_allclose(actual.cosine, cosines[actual.id, actual.other_id])
    assert (
        len(actual) == 800 * k
        and actual.cosine.sum() >= min_quality * np.sort(cosines)[:, -k:].sum() - 1e-6
    )


def make_vector_df(spark: SparkSession, vectors: np.ndarray, id_col: str) -> DataFrame:
    return materialize(
        create_local_df(
            spark,
            list(enumerate(vectors.tolist())),
            f"{id_col} bigint, vector array<float>",
        )
    )


def assert_top_k(actual: DataFrame, scores: np.ndarray, k: int) -> None:
    actual = frame(actual).sort_values(["query_id", "rank_no"])
    top_scores = -np.sort(-scores, axis=1)[:, :k]
    assert actual.query_id.tolist() == np.nonzero(top_scores > -np.inf)[0].tolist()
    assert not actual.duplicated(["query_id", "item_id"]).any()
    np.testing.assert_allclose(
        actual.score, top_scores[top_scores > -np.inf], rtol=1e-5, atol=1e-6
    )
    np.testing.assert_allclose(
        actual.score, scores[actual.query_id, actual.item_id], rtol=1e-5, atol=1e-6
    )
