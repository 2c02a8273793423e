"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs, and tells the optimizer its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.sources import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
PARQUET_CODEC = "zstd"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which also stores MLlib checkpoints.

    Only a local session may leave it unset, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder for the tables materialized inside the block, and delete it on exit."""
    folder = new_scratch_path(spark, "scratch")
    token = _active_scope.set(folder)
    try:
        yield folder
    finally:
        _active_scope.reset(token)
        file_system, hadoop_path = files.resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table, which lasts until its ``scratch_scope`` or the application ends."""
    return rows.sparkSession.read.schema(rows.schema).parquet(_write_scratch(rows))


def materialize_partitions(
    rows: DataFrame, partition_column: str, columns: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Materialize one scratch table per value of ``partition_column`` in a single pass.

    ``columns`` maps each partition value to the columns to read. Unlike filters on a single table, each result has
    its own size statistics for the optimizer.
    """
    spark = rows.sparkSession
    folder = _write_scratch(rows, partition_column)
    partition_dfs = {}
    for value, names in columns.items():
        path = f"{folder}/{partition_column}={value}"
        schema = StructType([rows.schema[name] for name in names])
        files.make_folder(spark, path)
        partition_dfs[value] = spark.read.schema(schema).parquet(path)
    return partition_dfs


def _write_scratch(rows: DataFrame, partition_column: str | None = None) -> str:
    spark = rows.sparkSession
    scope = _active_scope.get()
    folder = (
        f"{scope}/{uuid.uuid4().hex}" if scope else new_scratch_path(spark, "scratch")
    )
    rows.write.parquet(folder, partitionBy=partition_column, compression=PARQUET_CODEC)
    if not scope:
        file_system, hadoop_path = files.resolve_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    return folder


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute table-level aggregates in the same pass.

    The metrics are observed in the write stage, where Spark counts each partition once regardless of task retries.
    """
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. A leaked cache could serve stale data to later reads of its files.

    The cache is populated eagerly, so that query plans built inside the block know its partitioning.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
