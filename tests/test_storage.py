"""Test table storage under retries and interruptions, and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import StorageLevel

from reelmill.etl import silver
from reelmill.etl.lake import Lake
from reelmill.operators.cleaning import clean_ratings
from reelmill.sources.schemas import RATINGS
from reelmill.sources.workspace import (
    cached,
    materialize,
    materialize_partitions,
    scratch_scope,
    get_shared_folder,
    create_local_df,
)
from tests.comparison import get_data_file_mtimes, rows
from tests.samples import NEW_YEAR_2018

IN_2017 = NEW_YEAR_2018 - 1
IN_2018 = NEW_YEAR_2018
FIRST_EXPORT = [(1, 1, 3.0, IN_2017), (2, 1, 5.0, IN_2018), (3, 1, 4.0, IN_2018)]
DELIVERY = [(2, 1, 1.0, IN_2018, 1), (3, 1, 9.0, IN_2018, 1), (4, 1, 2.0, IN_2018, 1)]
MERGED = [(1, 3.0, 0), (2, 1.0, 1), (3, 4.0, 0), (4, 2.0, 1)]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    lake = Lake(spark, str(tmp_path))
    silver.store(lake, RATINGS, create_local_df(spark, FIRST_EXPORT, RATINGS.schema))
    return lake


def get_2017_partition_files(lake: Lake) -> dict[str, int]:
    return get_data_file_mtimes(Path(lake.silver(RATINGS).path) / "rating_year=2017")


def test_ratings_with_skewed_timestamp_are_split_across_files(large_spark, tmp_path):
    skewed_df = create_local_df(
        large_spark,
        [(1, movie, 3.0, IN_2018) for movie in range(4_000)],
        RATINGS.schema,
    )
    silver_df = silver.store(Lake(large_spark, str(tmp_path)), RATINGS, skewed_df)
    assert (
        max(
            count
            for _, count in silver_df.groupBy("_metadata.file_name").count().collect()
        )
        < 1_000
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_materialized_partitions_have_separate_files_and_may_be_empty(spark):
    mixed_df = create_local_df(
        spark,
        [("a", 1, None), ("b", None, "x")],
        "kind string, number int, letter string",
    )
    partitions = materialize_partitions(
        mixed_df, "kind", {"a": ["number"], "b": ["letter"], "c": ["number"]}
    )
    assert [rows(partition) for partition in partitions.values()] == [
        [(1,)],
        [("x",)],
        [],
    ]
    assert not set(partitions["a"].inputFiles()) & set(partitions["b"].inputFiles())


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_cached_unpersists_on_error(spark):
    df = spark.range(12_345)
    with pytest.raises(InterruptedError), cached(df):
        assert df.storageLevel.useDisk
        raise InterruptedError
    assert df.storageLevel == StorageLevel.NONE
