"""Queries that apply incremental deliveries on top of the initial export."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import changes, rankings
from reelmill.etl import deliveries, silver
from reelmill.etl.incremental import IncrementalRanking
from reelmill.plans import open_output_lake
from reelmill.sources.raw_tables import RawTables
from reelmill.sources.schemas import MOVIES, RATING_KEY, RATINGS
from reelmill.sources.workspace import materialize


def silver_ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the silver ratings table in order, and return the final table.

    Later deliveries take precedence, so a correction may lower a rating; ``delivery_no`` records each row's source.
    Unaffected year partitions are not rewritten, and the merge is idempotent and safe to interrupt.
    """
    lake = open_output_lake(spark, output)
    tables = RawTables(spark, data_dir)
    silver.store(lake, RATINGS, tables.raw(RATINGS))
    for _, delivery in deliveries.each_delivery(tables.rating_updates()):
        deliveries.merge_ratings(lake, delivery)
    return deliveries.read_merged(lake, RATINGS).select(
        *RATING_KEY, "rating", "rating_year", "delivery_no"
    )


def silver_movies_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the silver movies table, and return each movie with its net change.

    ``outcome`` compares the final row with the initial export, so that search indexes and caches know what to
    refresh. An invalid row never overwrites a stored one.
    """
    lake = open_output_lake(spark, output)
    tables = RawTables(spark, data_dir)
    silver.store(lake, MOVIES, tables.raw(MOVIES))
    for _, delivery in deliveries.each_delivery(tables.movie_updates()):
        deliveries.merge_movies(lake, delivery)
    return deliveries.net_changes(
        tables.clean_movies(), deliveries.read_merged(lake, MOVIES)
    )


def silver_year_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = 2018
) -> DataFrame:
    """Backfill one year of the silver ratings from all deliveries, and return yearly totals before and after.

    Repairs one partition without reprocessing the others, whose files and totals are unchanged.
    """
    lake = open_output_lake(spark, output)
    tables = RawTables(spark, data_dir)
    totals_before = materialize(
        deliveries.year_totals(silver.store(lake, RATINGS, tables.raw(RATINGS)))
    )
    deliveries.rebuild_year(
        lake,
        deliveries.with_updates(tables.raw(RATINGS), tables.rating_updates()),
        year,
    )
    return deliveries.compare_year_totals(
        totals_before, deliveries.year_totals(lake.silver(RATINGS).read())
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the top-rated ranking from running totals after the initial export and after each delivery.

    Each delivery is applied as a delta: a new vote counts once, and a correction replaces the previous rating.
    Totals are also kept for movies below the minimum vote count, so a movie is ranked as soon as it qualifies.
    """
    tables = RawTables(spark, data_dir)
    ranking = IncrementalRanking(
        spark, open_output_lake(spark, output).gold_path("incremental")
    )
    ranking.apply(0, tables.raw(RATINGS))
    for delivery_no, delivery in deliveries.each_delivery(tables.rating_updates()):
        ranking.apply(delivery_no, delivery)
    return ranking.published()


def gold_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's top three movies before and after applying all deliveries.

    Shows editors what will change on the genre pages. Returns one row per genre and movie in either top three,
    labelled 'entered', 'left', 'up', 'down' or 'same'.
    """

    def rank_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
        return rankings.top_by_genre(
            rankings.with_titles(rankings.top_rated(ratings), movies)
        )

    tables = RawTables(spark, data_dir)
    ratings = deliveries.winning_ratings(
        deliveries.with_updates(tables.raw(RATINGS), tables.rating_updates())
    )
    movies = deliveries.winning_movies(
        deliveries.with_updates(tables.raw(MOVIES), tables.movie_updates())
    )
    return rankings.compute_rank_changes(
        rank_by_genre(tables.clean_ratings(), tables.clean_movies()),
        rank_by_genre(ratings, movies),
    )


def movie_catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of movie titles and genres, with validity ranges given as delivery numbers.

    The silver table holds only the current row; this shows what an older report would have seen.
    """
    tables = RawTables(spark, data_dir)
    return changes.build_catalogue_history(
        deliveries.with_updates(tables.raw(MOVIES), tables.movie_updates())
    )


def delivery_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each delivery's rating distribution drifts from the initial export, as a pre-merge check.

    Returns one row per delivery, with its valid row count, mean rating, positive share and stability index.
    """
    tables = RawTables(spark, data_dir)
    return changes.compute_rating_drift(tables.raw(RATINGS), tables.rating_updates())
