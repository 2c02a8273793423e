"""Silver layer: cleaned Parquet tables, with metrics that reconcile input and output row counts."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.analytics import quality
from reelmill.etl.lake import Lake
from reelmill.functions import validity
from reelmill.operators import cleaning
from reelmill.operators.joins import SKEW_SAMPLE_INTERVAL, ROWS_PER_SALT
from reelmill.operators.measuring import run_with_metrics
from reelmill.session import run_concurrently
from reelmill.sources.schemas import (
    EXPORTS,
    LINKS,
    MOVIES,
    RATING_KEY,
    RATINGS,
    TAGS,
    ExportSpec,
)
from reelmill.sources.workspace import create_local_df

# One table's cleaning metrics by name. Values must be JSON-serialisable to be stored in the run journal.
CleaningMetrics = dict[str, Any]

CLEANERS = {
    MOVIES.table: cleaning.clean_movies,
    RATINGS.table: cleaning.clean_ratings,
    TAGS.table: cleaning.clean_tags,
    LINKS.table: cleaning.clean_links,
}
VALIDITY_RULES = {
    MOVIES.table: validity.is_valid_movie,
    RATINGS.table: validity.is_valid_rating,
    TAGS.table: validity.is_valid_tag,
    LINKS.table: validity.is_valid_link,
}


def store(lake: Lake, export: ExportSpec, raw: DataFrame) -> DataFrame:
    """Clean a raw table, overwrite its silver table, and return the stored rows.

    Ratings are scanned several times so that cleaning and partitioning by time can share one shuffle. If sampling
    finds a heavily duplicated key, they are first deduplicated in a separate shuffle to avoid a skewed task.
    """
    if export is RATINGS:
        valid_ratings = raw.filter(validity.is_valid_rating()).select(*RATINGS.columns)
        sample_counts = (
            valid_ratings.sample(1 / SKEW_SAMPLE_INTERVAL, seed=0)
            .groupBy(*RATING_KEY)
            .count()
        )
        n_sampled, max_key_count = sample_counts.agg(
            F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        ).first()
        if max_key_count * SKEW_SAMPLE_INTERVAL <= ROWS_PER_SALT:
            table = lake.silver(export)
            table.overwrite_reduced(
                valid_ratings, n_sampled * SKEW_SAMPLE_INTERVAL, cleaning.clean_ratings
            )
            return table.read()
    return _store_in_one_pass(lake, export, raw)


def _store_in_one_pass(lake: Lake, export: ExportSpec, raw: DataFrame) -> DataFrame:
    table = lake.silver(export)
    table.overwrite(CLEANERS[export.table](raw))
    return table.read()


def store_all(lake: Lake, raw: Mapping[str, DataFrame]) -> None:
    """Run ``store`` concurrently for each table in ``raw``, which is keyed by table name."""
    run_concurrently(
        lake.spark,
        [partial(store, lake, e, raw[e.table]) for e in EXPORTS if e.table in raw],
    )


def store_with_quarantine(lake: Lake, raw_ratings: DataFrame) -> DataFrame:
    """Store the clean ratings, quarantine rejected rows with a reason, and return the quarantine table."""
    quarantine = lake.quarantine()
    quarantine.overwrite(
        cleaning.find_rejected_ratings(raw_ratings, store(lake, RATINGS, raw_ratings))
    )
    return quarantine.read()


def store_accounted(lake: Lake, export: ExportSpec, raw: DataFrame) -> CleaningMetrics:
    """Clean and store a raw table, returning its cleaning metrics. The input is scanned once because CSV is slow."""
    aggregates = {
        "rows_before": F.count("*"),
        "rows_invalid": F.count_if(~VALIDITY_RULES[export.table]()),
    }
    if export is RATINGS:
        aggregates |= quality.rating_profile_aggregates()
    metrics = run_with_metrics(
        partial(_store_in_one_pass, lake, export), raw, aggregates
    )
    rows_after = lake.silver(export).read().count()
    rows_duplicate = metrics["rows_before"] - metrics["rows_invalid"] - rows_after
    return metrics | {
        "table_name": export.table,
        "rows_duplicate": rows_duplicate,
        "rows_after": rows_after,
    }


def build_cleaning_report(
    spark: SparkSession, table_metrics: Iterable[CleaningMetrics]
) -> DataFrame:
    """Return the input, invalid, duplicate and output row counts for each table."""
    count_columns = dict.fromkeys(
        ("rows_before", "rows_invalid", "rows_duplicate", "rows_after"), "bigint"
    )
    return _build_report(spark, table_metrics, {"table_name": "string"} | count_columns)


def build_profile_report(
    spark: SparkSession, ratings_metrics: CleaningMetrics
) -> DataFrame:
    """Build the ``quality.rating_profile`` report for the raw ratings from metrics collected during the write."""
    dtypes = quality.rating_profile(create_local_df(spark, [], RATINGS.schema)).dtypes
    return _build_report(spark, [ratings_metrics], dict(dtypes))


def _build_report(
    spark: SparkSession,
    table_metrics: Iterable[CleaningMetrics],
    columns: Mapping[str, str],
) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return create_local_df(
        spark,
        [tuple(metrics[name] for name in columns) for metrics in table_metrics],
        schema,
    )


def read_ratings_for_year(lake: Lake, year: int) -> DataFrame:
    """Read one year of silver ratings. Partition pruning skips the files of all other years."""
    return lake.silver(RATINGS).read().filter(F.col("rating_year") == year)


def build_year_scan_report(
    lake: Lake, year: int, n_total: int | None = None
) -> DataFrame:
    """Count the silver ratings overall and for one year. Pass ``n_total`` to reuse a known overall count."""

    def count_rows(scope: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(scope).alias("scope"), F.count("*").alias("n_rows"))

    year_count = count_rows(str(year), read_ratings_for_year(lake, year))
    if n_total is None:
        return count_rows("all", lake.silver(RATINGS).read()).union(year_count)
    total_row = F.lit("all"), F.lit(n_total).cast("bigint")
    return year_count.select(
        F.stack(F.lit(2), *total_row, *year_count.columns).alias(*year_count.columns)
    )
