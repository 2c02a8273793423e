import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.comparison import SqlTables
from tests.outcomes import QueryOutcome, completed

MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Session tuned for many short queries. The time zone is deliberately not UTC: results must not depend on it."""
    base_session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    base_session.sparkContext.setLogLevel("OFF")
    yield base_session.newSession()
    base_session.stop()


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Session with auto-broadcast and partition coalescing disabled, so small tables exercise large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Raw table directories by dataset name. The realistic dataset is included only if ``TEST_DATA_DIR`` is set."""
    external_dirs = (
        {"realistic": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )
    return external_dirs | {
        "odd": samples.write_tables(
            tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def odd_dir(folders) -> str:
    return folders["odd"]


@pytest.fixture(scope="session", autouse=True)
def started_queries(
    request, spark, large_spark, folders, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected tests' queries concurrently, since query planning dominates the runtime on small tables."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "outcome" in item.fixturenames
    )
    selected_queries = dict.fromkeys(
        (params["query"], params["tables"]) for params in test_params
    )
    sessions = {"realistic": large_spark, "odd": spark, "empty": spark}
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (name, tables): pool.submit(
            completed,
            sessions[tables],
            name,
            folders[tables],
            tmp_path_factory.mktemp(name),
        )
        for name, tables in selected_queries
        if tables in folders
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started_queries, query, tables) -> QueryOutcome:
    if (query, tables) not in started_queries:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01")
    return started_queries[query, tables].result()


@pytest.fixture
def exact(folders, tables) -> SqlTables:
    return SqlTables(folders[tables])


def pytest_collection_modifyitems(items) -> None:
    """Order tests that block on a background query last, so the other tests run while the queries execute."""
    items.sort(key=lambda item: "outcome" in item.fixturenames)
