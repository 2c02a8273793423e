"""Bronze layer: raw exports stored as ``movies.csv``, ``ratings.csv``, ``tags.csv`` and ``links.csv``.

Each export may be a single file or a directory of files.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmill.session import run_concurrently
from reelmill.sources import csv_lines
from reelmill.sources.csv_files import read_export, write_csv
from reelmill.sources.raw_tables import RawTables
from reelmill.sources.schemas import EXPORTS, ExportSpec

log = logging.getLogger(__name__)


def export_path(export_dir: str, export: ExportSpec) -> str:
    return f"{export_dir}/{export.feed}.csv"


def write_csv_exports(tables: RawTables, export_dir: str) -> None:
    """Write the four raw tables to ``export_dir`` as CSV, unchanged."""
    run_concurrently(
        tables.spark,
        [
            partial(write_csv, tables.raw(e), export_path(export_dir, e))
            for e in EXPORTS
        ],
    )


def read_exports(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read the four exports as typed DataFrames keyed by table name. All headers are validated before returning."""
    dfs = run_concurrently(
        spark,
        [partial(read_export, spark, export_path(export_dir, e), e) for e in EXPORTS],
    )
    return {export.table: df for export, df in zip(EXPORTS, dfs)}


def load_landing_files(
    lines: DataFrame, export: ExportSpec, rejected_path: str
) -> DataFrame:
    """Parse a feed's landing files into typed rows. Files with invalid headers are listed in ``rejected_path``."""
    write_csv(csv_lines.find_rejected_files(lines, export), rejected_path)
    log.info("refused %s files are listed in %s", export.feed, rejected_path)
    return csv_lines.load_lines(lines, export)
