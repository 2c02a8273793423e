"""Readers for the raw Parquet tables, stored in one folder as one ``NAME.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import cleaning
from reelmill.sources.schemas import (
    CSV_LINES_SCHEMA,
    LINKS,
    MOVIES,
    RATINGS,
    TAGS,
    ExportSpec,
)


@dataclass(frozen=True)
class RawTables:
    spark: SparkSession
    folder: str

    def raw(self, export: ExportSpec) -> DataFrame:
        return self._read(export.table, export.schema)

    def rating_updates(self) -> DataFrame:
        return self._read("rating_updates", RATINGS.delivery_schema)

    def movie_updates(self) -> DataFrame:
        return self._read("movie_updates", MOVIES.delivery_schema)

    def csv_lines(self) -> DataFrame:
        return self._read("csv_lines", CSV_LINES_SCHEMA)

    def clean_movies(self) -> DataFrame:
        return cleaning.clean_movies(self.raw(MOVIES))

    def clean_ratings(self) -> DataFrame:
        return cleaning.clean_ratings(self.raw(RATINGS))

    def latest_ratings(self) -> DataFrame:
        return cleaning.latest_ratings(self.raw(RATINGS))

    def clean_tags(self) -> DataFrame:
        return cleaning.clean_tags(self.raw(TAGS))

    def clean_links(self) -> DataFrame:
        return cleaning.clean_links(self.raw(LINKS))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
