"""Test what jobs scan, shuffle and broadcast by inspecting their physical plans."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics import quality, rankings
from reelmill.etl import silver
from reelmill.etl.lake import Lake
from reelmill.functions.ratings import standard_rule
from reelmill.operators.cleaning import clean_ratings
from reelmill.operators.joins import SALT_COLUMN, held_by_key, lookup_join
from reelmill.operators.linear import sparse_matrix
from reelmill.plans import reports
from reelmill.sources.parquet_table import ParquetTable
from reelmill.sources.raw_tables import RawTables
from reelmill.sources.schemas import EXPORTS, MOVIES, RATINGS
from reelmill.sources.workspace import materialize
from tests.comparison import assert_same_table


@pytest.fixture
def plan(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture(scope="module")
def lake(spark, odd_dir, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    silver.store_all(
        lake,
        {export.table: RawTables(spark, odd_dir).raw(export) for export in EXPORTS},
    )
    return lake


def test_reading_one_year_prunes_other_partitions(spark, odd_dir, tmp_path, plan):
    lake = Lake(spark, str(tmp_path))
    silver_df = silver.store(lake, RATINGS, RawTables(spark, odd_dir).raw(RATINGS))
    expected = silver_df.filter("year(rating_date) = 2018").count()
    # Add a deliberately corrupt file so that any scan that opens it fails.
    (
        tmp_path / "silver" / "ratings" / "rating_year=2017" / "part-damaged.parquet"
    ).write_text("not Parquet")
    assert silver.read_ratings_for_year(lake, 2018).count() == expected > 0
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2018",
        plan(silver.read_ratings_for_year(lake, 2018)),
    )


def test_small_year_partition_is_written_as_one_file(lake):
    ratings = lake.silver(RATINGS).read()
    assert len(ratings.inputFiles()) == ratings.select("rating_year").distinct().count()


def test_genre_ranking_prunes_columns_and_shuffles_only_aggregates(lake, plan):
    top_movies = rankings.with_titles(
        rankings.top_rated(lake.silver(RATINGS).read()), lake.silver(MOVIES).read()
    )
    physical_plan = plan(rankings.top_by_genre(top_movies))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in physical_plan
    assert re.findall(r"Exchange (\w+partitioning)\((\w+)", physical_plan) == [
        ("hashpartitioning", "genre"),
        ("hashpartitioning", "movie_id"),
    ]
    assert "partial_sum" in physical_plan and re.search(
        r"WindowGroupLimit .* 3, Partial", physical_plan
    )


@pytest.mark.parametrize(
    "report",
    [reports.rating_category_counts, reports.movie_overview, reports.tag_usage],
)
def test_report_from_lake_matches_raw_and_skips_deduplication(
    spark, odd_dir, lake, plan, report
):
    from_lake = report(spark, lake.root)
    from_raw = report(spark, odd_dir)
    dedup_shuffle_regex = r"hashpartitioning\([^)]*epoch_s"
    assert re.search(dedup_shuffle_regex, plan(from_raw)) and not re.search(
        dedup_shuffle_regex, plan(from_lake)
    )
    assert_same_table(from_lake.toArrow(), from_raw.toArrow())


def test_validation_filters_are_pushed_down_to_parquet_scan(spark, odd_dir, capsys):
    RawTables(spark, odd_dir).clean_ratings().explain("formatted")
    assert (
        "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)"
        in capsys.readouterr().out
    )


def test_python_udf_runs_only_after_ratings_are_aggregated(lake, plan):
    ratings = lake.silver(RATINGS).read()
    assert "Python" not in plan(quality.count_by_category(ratings))
    _, plan_below_udf = plan(
        quality.count_by_category_rule(ratings, standard_rule)
    ).split("ArrowEvalPython")
    assert "partial_count" in plan_below_udf


def test_dimension_is_broadcast_only_within_session_threshold(
    spark, large_spark, odd_dir, plan
):
    small_plan, large_plan = (
        plan(
            lookup_join(
                RawTables(session, odd_dir).raw(RATINGS),
                RawTables(session, odd_dir).raw(MOVIES),
                "movie_id",
            )
        )
        for session in (spark, large_spark)
    )
    assert "BroadcastHashJoin" in small_plan and "SortMergeJoin" not in small_plan
    assert re.search(r"SortMergeJoin \[movie_id\S+ _share", large_plan)
    assert large_plan.count("BroadcastExchange") == large_plan.count(
        "TakeOrderedAndProject(limit=10000"
    )


def test_matrix_vector_product_does_not_shuffle_matrix(large_spark, plan):
    nodes = large_spark.range(50).withColumn("n_shares", F.col("id") % 2 + 1)
    entries = large_spark.range(500_000).selectExpr(
        "id % 50 AS source", "id div 50 AS target", "1 AS weight"
    )
    with sparse_matrix(entries, nodes) as matrix:
        plan_above_cache = plan(
            matrix.multiply(nodes, F.lit(1.0), nodes, "total")
        ).partition("InMemoryTableScan")[0]
    assert (
        "Exchange" not in plan_above_cache.partition("SortMergeJoin")[2]
        and "SortMergeJoin" in plan_above_cache
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.movie_overview,
        reports.genre_year_trends,
        reports.movie_rating_over_time,
        reports.rating_bursts,
        reports.top_movies_by_year,
        reports.tag_usage,
        reports.user_favourite_genres,
        reports.user_cohort_retention,
        reports.orphan_reference_audit,
        reports.weighted_movie_ranking,
    ],
)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    large_spark, odd_dir, plan, report
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        plan(report(large_spark, odd_dir)),
    )


@pytest.mark.parametrize(
    ("n_keys", "shuffles"), [(20_000, ["range"]), (2, ["range", "hash"])]
)
def test_ratings_write_shuffles_once_unless_keys_are_skewed(
    spark, tmp_path, monkeypatch, plan, n_keys, shuffles
):
    columns = (
        f"id % {n_keys} AS user_id",
        "7L AS movie_id",
        "double(id % 7) AS rating",
        "id % 2 * 99999999 AS epoch_s",
    )
    raw_df = materialize(spark.range(60_000).selectExpr(*columns))
    lake = Lake(spark, str(tmp_path))
    written_dfs = {}
    original_write = ParquetTable._write_as_dealt

    def spy_write(df: DataFrame, path: str, partition_cols: list[str]) -> None:
        written_dfs[path] = df
        original_write(df, path, partition_cols)

    monkeypatch.setattr(ParquetTable, "_write_as_dealt", staticmethod(spy_write))
    assert_same_table(
        silver.store(lake, RATINGS, raw_df).toArrow(), clean_ratings(raw_df).toArrow()
    )
    assert (
        re.findall(
            r"Exchange (\w+)partitioning", plan(written_dfs[lake.silver(RATINGS).path])
        )
        == shuffles
    )


def test_silver_and_scratch_tables_are_compressed_with_zstd(spark, lake):
    for table in (
        *(lake.silver(export).read() for export in EXPORTS),
        materialize(spark.range(5)),
    ):
        assert {name.split(".")[-2] for name in table.inputFiles()} == {"zstd"}


def test_cached_facts_join_multiple_tables_without_reshuffle_and_salt_hot_key(
    large_spark, plan
):
    fact_df = large_spark.range(80_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 100) AS key"
    )
    doubles, squares = (
        large_spark.range(90).selectExpr("id AS key", expr)
        for expr in ("2 * id a", "id * id b")
    )
    with held_by_key(fact_df, "key", ["id"], ["id"], fact_df) as (
        cached_df,
        left_lookup,
    ):
        actual = left_lookup(left_lookup(cached_df, doubles), squares).drop(SALT_COLUMN)
        assert "Exchange" not in plan(actual).partition("InMemoryTableScan")[0]
        assert cached_df.filter("key = 0").select(SALT_COLUMN).distinct().count() > 2
        assert_same_table(
            actual.toArrow(),
            fact_df.join(doubles, "key", "left").join(squares, "key", "left").toArrow(),
        )
