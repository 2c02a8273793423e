"""Predefined queries: each takes a session and the directory of raw Parquet tables, and returns a DataFrame.

Reports that need only cleaned data also accept the output directory of a previous run, and then skip cleaning.
Queries that write data use ``output`` if given, or else a new directory under ``spark.checkpoint.dir``.
Where a query can be expressed in SQL, ``sql/`` holds a DuckDB reference statement, and the tests compare the two.
"""

from pyspark.sql import SparkSession

from reelmill.etl.lake import Lake, SilverTables
from reelmill.sources import files
from reelmill.sources.raw_tables import RawTables
from reelmill.sources.workspace import new_scratch_path


def open_input_tables(spark: SparkSession, path: str) -> RawTables | SilverTables:
    """Return the silver tables if ``path`` is a lake, otherwise its raw tables, which are cleaned on read."""
    return (
        SilverTables(Lake(spark, path))
        if files.exists(spark, f"{path}/silver")
        else RawTables(spark, path)
    )


def open_output_lake(spark: SparkSession, output: str | None) -> Lake:
    return Lake(spark, output or new_scratch_path(spark, "lake"))
