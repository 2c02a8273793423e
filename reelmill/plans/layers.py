"""Queries that build and validate the bronze, silver and gold layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.analytics import quality, rankings
from reelmill.etl import bronze, gold, runs, silver
from reelmill.etl.lake import Lake
from reelmill.operators.joins import union_by_name
from reelmill.plans import open_output_lake
from reelmill.session import run_concurrently
from reelmill.sources import csv_lines
from reelmill.sources.raw_tables import RawTables
from reelmill.sources.schemas import EXPORTS, LINKS, MOVIES, RATINGS, TAGS, ExportSpec


def _ingest_to_bronze(lake: Lake, data_dir: str) -> str:
    bronze.write_csv_exports(RawTables(lake.spark, data_dir), lake.bronze_path())
    return lake.bronze_path()


def etl_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from CSV exports to rankings and recommendations, and return each output's row count.

    This is the scheduled job. It lands the tables as CSV, cleans them into silver, and builds the rankings, reports
    and recommender from the stored silver tables alone. Each output is read back to count its rows and, if it is
    partitioned by year, its partitions.
    """
    lake = open_output_lake(spark, output)
    return runs.run_full_pipeline(spark, _ingest_to_bronze(lake, data_dir), lake.root)


def bronze_ingest_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the columns of the four CSV exports, read with their declared schemas.

    Runs before cleaning and reports each column's type, row count, null or empty count and, for strings, character
    count. A drop in any of these counts indicates a corrupt export.
    """
    return quality.profile_columns(
        bronze.read_exports(
            spark, _ingest_to_bronze(open_output_lake(spark, output), data_dir)
        )
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the four CSV exports into silver tables and return input, removed and output row counts per table.

    Every raw row is counted as invalid, duplicate or written, so the row counts can be reconciled.
    """
    lake = open_output_lake(spark, output)
    raw = bronze.read_exports(spark, _ingest_to_bronze(lake, data_dir))
    row_counts = run_concurrently(
        spark, [partial(silver.store_accounted, lake, e, raw[e.table]) for e in EXPORTS]
    )
    return silver.build_cleaning_report(spark, row_counts)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing file's header as valid, reordered or unknown.

    CSV columns bind by position, so a file with swapped columns would load without an error. Returns one row per file,
    with its counts of data lines and empty lines. Case and a byte order mark are ignored.
    """
    return csv_lines.check_headers(RawTables(spark, data_dir).csv_lines())


def _load_landing_files(
    spark: SparkSession, data_dir: str, output: str | None, export: ExportSpec
) -> DataFrame:
    rejected_report_path = open_output_lake(spark, output).report_path(
        f"refused_{export.feed}_files"
    )
    return bronze.load_landing_files(
        RawTables(spark, data_dir).csv_lines(), export, rejected_report_path
    )


def csv_load_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the ratings landing files into typed rows, each with a parse status.

    Malformed lines do not fail the load: unparseable values become null, and ``status`` records the error. Files with
    an invalid header are skipped and listed in a report. Range validation is deferred to cleaning.
    """
    return _load_landing_files(spark, data_dir, output, RATINGS)


def csv_load_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the movie catalogue landing files into typed rows, each with a parse status.

    Quoted titles keep their commas, quotes, backslashes and spaces. Otherwise behaves like ``csv_load_ratings``.
    """
    return _load_landing_files(spark, data_dir, output, MOVIES)


def csv_load_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the tag landing files into typed rows, each with a parse status.

    Tag text is preserved verbatim. Otherwise behaves like ``csv_load_ratings``.
    """
    return _load_landing_files(spark, data_dir, output, TAGS)


def csv_load_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the landing files of external catalogue ids into typed rows, each with a parse status.

    An empty id becomes null and is not an error. Otherwise behaves like ``csv_load_ratings``.
    """
    return _load_landing_files(spark, data_dir, output, LINKS)


def silver_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned catalogue to silver, with one complete row per movie.

    Downstream joins require unique ids. On conflict, the row whose title and genres sort first is kept.
    """
    return silver.store(
        open_output_lake(spark, output), MOVIES, RawTables(spark, data_dir).raw(MOVIES)
    )


def silver_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned ratings to silver, partitioned by UTC year to allow partition pruning.

    Drops incomplete rows and ratings outside 0.5 to 5, then deduplicates by user, movie and second, keeping the
    highest rating. A rating of the same movie at another time counts as a separate vote.
    """
    return silver.store(
        open_output_lake(spark, output),
        RATINGS,
        RawTables(spark, data_dir).raw(RATINGS),
    )


def silver_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned tags to silver, partitioned by year.

    Drops incomplete, blank and duplicate rows. The original tag is kept for display alongside ``tag_clean``, the
    trimmed lower-case form that all reports group by.
    """
    return silver.store(
        open_output_lake(spark, output), TAGS, RawTables(spark, data_dir).raw(TAGS)
    )


def silver_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one pair of external catalogue ids per movie to silver.

    On conflict, the entire row with the smallest ids is kept, with nulls sorted last.
    """
    return silver.store(
        open_output_lake(spark, output), LINKS, RawTables(spark, data_dir).raw(LINKS)
    )


def ratings_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned ratings to silver and quarantine every rejected row with its reason.

    No rows are silently dropped: the quarantine and silver tables together equal the input. The reasons are
    'missing_value', 'out_of_range', 'conflict' and 'duplicate'.
    """
    return silver.store_with_quarantine(
        open_output_lake(spark, output), RawTables(spark, data_dir).raw(RATINGS)
    )


def silver_year_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = runs.SCAN_YEAR,
) -> DataFrame:
    """Count the silver ratings with a full scan and with a scan of a single year partition.

    Demonstrates partition pruning. Returns two rows, with the scopes 'all' and the year.
    """
    lake = open_output_lake(spark, output)
    silver.store(lake, RATINGS, RawTables(spark, data_dir).raw(RATINGS))
    return silver.build_year_scan_report(lake, year)


def silver_year_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise the silver ratings by year: row, user and movie counts, and the date range.

    Helps detect missing, truncated or abnormally large years before they distort a trend.
    """
    return quality.summarise_by_year(silver_ratings(spark, data_dir, output))


def gold_top_rated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the movies with at least 50 votes, ranked by mean rating.

    The vote threshold prevents movies with a few high ratings from topping the list. Movies need not be in the
    catalogue. Returns the rows read back from the sorted CSV file.
    """
    ranked = rankings.top_rated(RawTables(spark, data_dir).clean_ratings())
    return gold.TOP_RATED.publish(open_output_lake(spark, output), ranked)


def gold_top_rated_titled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top-rated movies that are in the catalogue, enriched with title and genres.

    This is the human-readable version of ``gold_top_rated``. ``orphan_reference_audit`` lists the unmatched movies.
    """
    tables = RawTables(spark, data_dir)
    enriched = rankings.with_titles(
        rankings.top_rated(tables.clean_ratings()), tables.clean_movies()
    )
    return gold.TOP_RATED_TITLED.publish(open_output_lake(spark, output), enriched)


def gold_top_by_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top three movies per genre among those that meet the vote threshold.

    A movie is ranked in each of its genres by rounded mean rating, then vote count, then id, so there are no ties.
    """
    tables = RawTables(spark, data_dir)
    enriched = rankings.with_titles(
        rankings.top_rated(tables.clean_ratings()), tables.clean_movies()
    )
    return gold.TOP_BY_GENRE.publish(
        open_output_lake(spark, output), rankings.top_by_genre(enriched)
    )


def silver_to_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all three rankings from the stored silver tables and return every row of the three files.

    This lets rankings be rebuilt without the raw exports. ``line_no`` is a row's physical position in its file, which
    shows that the file is sorted by rank.
    """
    lake = open_output_lake(spark, output)
    tables = RawTables(spark, data_dir)
    silver.store_all(
        lake, {export.table: tables.raw(export) for export in (MOVIES, RATINGS)}
    )
    gold.publish_all(lake)

    def read_ranking(ranking: gold.RankingSpec) -> DataFrame:
        output_name = F.lit(ranking.name).alias("output_name")
        return ranking.read_lines(lake).select(
            output_name, "line_no", "movie_id", "n_votes", "mean_rating"
        )

    return union_by_name(
        *run_concurrently(
            spark, [partial(read_ranking, ranking) for ranking in gold.RANKINGS]
        )
    )
