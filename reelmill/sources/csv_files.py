"""CSV I/O: typed reads with header validation, and lossless writes."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from reelmill.sources import files
from reelmill.sources.schemas import CAMEL_CASE_NAMES, ExportSpec
from reelmill.sources.workspace import scratch_scope

BYTE_ORDER_MARK = "\ufeff"

# RFC 4180 quoting. By default Spark would escape with a backslash and trim the values it writes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class HeaderMismatchError(ValueError):
    """Raised when a file's header does not match the declared column names and order."""


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with CSV files written in parallel, each with a header."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_sorted_csv(rows: DataFrame, path: str, order_by: Sequence[Column]) -> None:
    """Overwrite the folder ``path`` with a single CSV file sorted by ``order_by``, regardless of row count.

    Tasks sort and write range partitions, and the part files are then concatenated under one header. Readers see
    the old file until the new one is complete.
    """
    spark = rows.sparkSession
    with scratch_scope(spark) as scratch:
        rows.orderBy(*order_by).write.options(**CSV_OPTIONS | {"header": False}).csv(
            f"{scratch}/ranges"
        )
        part_files = sorted(
            files.list_data_files(spark, f"{scratch}/ranges"),
            key=lambda name: (len(name), name),
        )
        header = io.StringIO()
        csv.writer(header, lineterminator="\n").writerow(rows.columns)
        files.write_text(spark, f"{scratch}/header", header.getvalue())

        if len(files.list_data_files(spark, path)) > 1:
            write_csv(rows.limit(0), path)
        (target_name,) = files.list_data_files(spark, path) or ["part-00000.csv"]
        source_paths = [
            f"{scratch}/header",
            *(f"{scratch}/ranges/{part}" for part in part_files),
        ]
        files.concatenate(spark, source_paths, f"{path}/_incoming")
        files.replace(spark, f"{path}/_incoming", f"{path}/{target_name}")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or folder with ``schema``. Unparseable values become null; a header mismatch fails the read."""
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS, enforceSchema=False).csv(path)
    )


def read_export(spark: SparkSession, path: str, export: ExportSpec) -> DataFrame:
    """Read a raw export with its declared schema, accepting a snake case or camel case header.

    CSV columns bind by position, so reordered columns would load silently. The first file is validated here to
    fail fast, and every other file is validated by the task that opens it.
    """
    header_variants = [
        list(export.columns),
        [CAMEL_CASE_NAMES.get(name, name) for name in export.columns],
    ]
    first_line = spark.read.text(path).first()
    header = (
        first_line.value.removeprefix(BYTE_ORDER_MARK).replace('"', "")
        if first_line
        else export.header
    )
    for names in header_variants:
        if header.lower() == ",".join(names).lower():
            schema = ", ".join(
                f"`{name}` {data_type}"
                for name, data_type in zip(names, export.columns.values())
            )
            return read_csv(spark, path, schema).toDF(*export.columns)
    raise HeaderMismatchError(
        f"{path}: expected the header {export.header!r} but found {header!r}"
    )
