"""Data lake layout under one output folder. Layers exchange data only through these files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.cleaning import latest_ratings
from reelmill.sources.csv_files import write_csv
from reelmill.sources.parquet_table import ParquetTable
from reelmill.sources.schemas import LINKS, MOVIES, RATINGS, TAGS, ExportSpec

SILVER_LAYOUTS = {
    MOVIES.feed: (MOVIES.schema, None),
    RATINGS.feed: (
        "user_id bigint, movie_id bigint, epoch_s bigint, rating double, rating_date date, rating_year int",
        "rating_year",
        ("epoch_s", "user_id", "movie_id"),
    ),
    TAGS.feed: (
        f"{TAGS.schema}, tag_clean string, tag_time timestamp, tag_year int",
        "tag_year",
    ),
    LINKS.feed: (LINKS.schema, None),
}


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    def bronze_path(self) -> str:
        return f"{self.root}/bronze"

    def silver(self, export: ExportSpec) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.root}/silver/{export.feed}",
            *SILVER_LAYOUTS[export.feed],
        )

    def quarantine(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.root}/quarantine/ratings",
            f"{RATINGS.schema}, reason string",
        )

    def gold_path(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def write_report(self, name: str, summary: DataFrame) -> None:
        """Write a small report as a single CSV file, overwriting any previous version."""
        write_csv(summary.coalesce(1), self.report_path(name))

    def model_path(self) -> str:
        return f"{self.root}/model"

    def journal_path(self) -> str:
        return f"{self.root}/runs"


@dataclass(frozen=True)
class SilverTables:
    """Report data source backed by a lake's cleaned silver tables."""

    lake: Lake

    def raw(self, export: ExportSpec) -> DataFrame:
        raise ValueError(
            f"this report needs the raw table {export.table}, which {self.lake.root} does not keep"
        )

    def clean_movies(self) -> DataFrame:
        return self.lake.silver(MOVIES).read()

    def clean_ratings(self) -> DataFrame:
        return self.lake.silver(RATINGS).read()

    def latest_ratings(self) -> DataFrame:
        return latest_ratings(self.clean_ratings())

    def clean_tags(self) -> DataFrame:
        return self.lake.silver(TAGS).read()

    def clean_links(self) -> DataFrame:
        return self.lake.silver(LINKS).read()
