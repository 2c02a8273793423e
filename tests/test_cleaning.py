"""Tests for cleaning rules and ranking tie-breakers on small hand-written inputs."""

import math

from pyspark.sql import functions as F

from reelmill.analytics import rankings
from reelmill.operators import cleaning
from reelmill.sources.raw_tables import RawTables
from reelmill.sources.schemas import LINKS, MOVIES, RATINGS, TAGS
from reelmill.sources.workspace import create_local_df
from tests.comparison import assert_same_table, rows


def test_valid_rating_range_is_inclusive(spark):
    rating_values = [0.0, 0.5, 3.25, 5.0, 5.5, math.nan, math.inf, None]
    raw_df = create_local_df(
        spark,
        [(1, 1, rating, ts) for ts, rating in enumerate(rating_values)],
        RATINGS.schema,
    )
    assert rows(cleaning.clean_ratings(raw_df).select("rating")) == [
        (0.5,),
        (3.25,),
        (5.0,),
    ]


def test_deduplication_keeps_highest_valid_rating_per_key(spark):
    raw_df = create_local_df(
        spark,
        [(1, 1, rating, 7) for rating in (2.0, 9.0, 3.5, math.nan, None, 3.5)],
        RATINGS.schema,
    )
    assert rows(cleaning.clean_ratings(raw_df).select("rating")) == [(3.5,)]


def test_deduplication_keeps_one_intact_valid_row_per_movie(spark):
    raw_rows = [
        (1, "", "A"),
        (1, "b", "A"),
        (1, "B", "Z"),
        (1, "A", None),
        (None, "A", "A"),
        (2, "A", ""),
    ]
    clean_df = cleaning.clean_movies(create_local_df(spark, raw_rows, MOVIES.schema))
    assert rows(clean_df) == rows(cleaning.clean_movies(clean_df)) == [(1, "B", "Z")]


def test_tags_deduplicate_on_raw_text_and_only_spaces_count_as_blank(spark):
    raw_df = create_local_df(
        spark,
        [(1, 1, tag, 0) for tag in ("", "  ", "\t", " Été ", "été", "été", None)],
        TAGS.schema,
    )
    assert rows(cleaning.clean_tags(raw_df).select("tag", "tag_clean")) == [
        ("\t", "\t"),
        (" Été ", "été"),
        ("été", "été"),
    ]


def test_link_ids_are_not_merged_across_rows(spark):
    raw_rows = [(1, None, 2), (1, 7, None), (1, 8, 1), (2, None, None), (None, 1, 1)]
    assert rows(
        cleaning.clean_links(create_local_df(spark, raw_rows, LINKS.schema))
    ) == [(1, 7, None), (2, None, None)]


def test_union_of_clean_and_rejected_ratings_equals_input(spark, odd_dir):
    raw_df = RawTables(spark, odd_dir).raw(RATINGS)
    clean_df = cleaning.clean_ratings(raw_df).select(raw_df.columns)
    assert_same_table(
        clean_df.union(
            cleaning.find_rejected_ratings(raw_df, clean_df).drop("reason")
        ).toArrow(),
        raw_df.toArrow(),
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts_df = create_local_df(
        spark, [("none", 0), ("one", 1), ("many", 1_001)], "name string, times bigint"
    )
    repeated_df = cleaning.repeat_rows(
        counts_df, "times", copies_per_piece=100
    ).withColumn("task", F.spark_partition_id())
    assert rows(
        repeated_df.groupBy("name").agg(F.count("*"), F.count_distinct("task") > 1)
    ) == [
        ("many", 1_001, True),
        ("one", 1, False),
    ]


def test_ranking_breaks_ties_by_most_votes_then_lowest_id(spark):
    movie_stats = [
        (9, "A", "Saga", 60, 4.0),
        (8, "B", "Saga|Farce", 60, 4.0),
        (7, "C", "Saga", 50, 4.0),
    ]
    movie_stats += [(1, "D", "Saga|Farce|Farce", 99, 3.99)]
    schema = f"{MOVIES.schema}, n_votes bigint, mean_rating double"
    top_df = rankings.top_by_genre(create_local_df(spark, movie_stats, schema)).select(
        "genre", "rank_no", "movie_id"
    )
    assert rows(top_df) == [
        ("Farce", 1, 8),
        ("Farce", 2, 1),
        ("Saga", 1, 8),
        ("Saga", 2, 9),
        ("Saga", 3, 7),
    ]
