"""Run the full ETL pipeline, a delivery merge, a query or a streaming job, or recommend movies from the saved model."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.etl import deliveries, gold, runs
from reelmill.etl.lake import Lake
from reelmill.functions.ratings import MIN_VOTES
from reelmill.plans.catalog import QUERIES, run_query, stores_tables
from reelmill.recommend import serving
from reelmill.recommend.model import FactorModel
from reelmill.session import build_session
from reelmill.sources.csv_files import read_export
from reelmill.sources.schemas import MOVIES, RATINGS, ExportSpec
from reelmill.sources.workspace import create_local_df
from reelmill.streaming.monitoring import DailyFeedQuality, LateRatingRouting
from reelmill.streaming.rankings import TopByGenre, TrendingMovies
from reelmill.streaming.ratings import (
    CurrentRatings,
    RatingSessions,
    SilverRatings,
    TagRatingMatches,
)
from reelmill.streaming.recommender import RecommenderRefresh

STREAM_JOBS = {
    "silver-ratings": SilverRatings,
    "current-ratings": CurrentRatings,
    "rating-sessions": RatingSessions,
    "tag-rating-matches": TagRatingMatches,
    "trending-movies": TrendingMovies,
    "late-rating-routing": LateRatingRouting,
    "recommender-refresh": RecommenderRefresh,
}
STREAM_JOBS_WITH_CATALOGUE = {
    "top-by-genre": TopByGenre,
    "daily-feed-quality": DailyFeedQuality,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return
    if (
        options.command == "stream"
        and options.job in STREAM_JOBS_WITH_CATALOGUE
        and not options.lake
    ):
        parser.error(f"{options.job} needs --lake")
    if (
        options.command == "query"
        and options.output
        and not stores_tables(options.name)
    ):
        parser.error(f"{options.name} stores no tables; use --save for its result")

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    result = options.action(build_session(), options)
    if options.explain:
        result.explain("formatted")
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return runs.run_full_pipeline(
        spark,
        options.exports,
        options.lake,
        options.resume,
        options.min_votes,
        options.scan_year,
    )


def _handle_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, options.lake)
    if options.ratings:
        deliveries.merge_ratings(
            lake, _read_delivery(spark, options.ratings, RATINGS, options.delivery_no)
        )
    if options.movies:
        deliveries.merge_movies(
            lake, _read_delivery(spark, options.movies, MOVIES, options.delivery_no)
        )
    gold.publish_all(lake, options.min_votes)
    return runs.count_output_rows(lake, (MOVIES, RATINGS), gold.RANKINGS)


def _read_delivery(
    spark: SparkSession, path: str, export: ExportSpec, delivery_no: int
) -> DataFrame:
    return read_export(spark, path, export).withColumn(
        "delivery_no", F.lit(delivery_no)
    )


def _handle_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_query(spark, options.name, options.tables, options.output)


def _handle_recommend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, options.lake)
    users = create_local_df(
        spark, [(user_id,) for user_id in options.users], "user_id bigint"
    )
    recommendations = serving.recommend(
        FactorModel.load(spark, lake.model_path()), options.count, for_users=users
    )
    return serving.with_titles(recommendations, lake.silver(MOVIES).read()).orderBy(
        "user_id", "rank_no"
    )


def _handle_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_args = [spark, options.inbox, options.folder]
    if options.job in STREAM_JOBS_WITH_CATALOGUE:
        job_args.append(Lake(spark, options.lake).silver(MOVIES).read())
    job = (STREAM_JOBS | STREAM_JOBS_WITH_CATALOGUE)[options.job](
        *job_args, files_per_batch=options.files_per_batch
    )
    job.start(options.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    common.add_argument(
        "--explain",
        action="store_true",
        help="also print the physical plan of the result",
    )

    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    run = commands.add_parser(
        "run", parents=[common], help="from CSV exports to rankings and recommendations"
    )
    run.add_argument(
        "exports", help="folder with movies.csv, ratings.csv, tags.csv and links.csv"
    )
    run.add_argument("lake", help="output folder")
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that the last run finished",
    )
    run.add_argument(
        "--min-votes",
        type=int,
        default=MIN_VOTES,
        help="votes that a movie needs to be ranked",
    )
    run.add_argument(
        "--scan-year",
        type=int,
        default=runs.SCAN_YEAR,
        help="the year that the year report counts",
    )
    run.set_defaults(action=_handle_run)

    merge = commands.add_parser(
        "merge", parents=[common], help="apply a delivery and publish the rankings anew"
    )
    merge.add_argument("lake", help="output folder of 'run'")
    merge.add_argument(
        "delivery_no", type=int, help="from 1; a higher number overrides a lower one"
    )
    merge.add_argument(
        "--ratings", metavar="CSV", help="new, late and corrected ratings"
    )
    merge.add_argument("--movies", metavar="CSV", help="new and changed movies")
    merge.add_argument(
        "--min-votes",
        type=int,
        default=MIN_VOTES,
        help="votes that a movie needs to be ranked",
    )
    merge.set_defaults(action=_handle_merge)

    query = commands.add_parser(
        "query", parents=[common], help="run one ready-made query"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="as printed by 'list'"
    )
    query.add_argument(
        "tables",
        help="folder with the raw tables as NAME.parquet, or for reports a lake",
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="where a query that stores tables puts them"
    )
    query.set_defaults(action=_handle_query)

    recommend = commands.add_parser(
        "recommend", parents=[common], help="movies for some users from the saved model"
    )
    recommend.add_argument("lake", help="output folder of 'run'")
    recommend.add_argument("users", type=int, nargs="+", help="user ids")
    recommend.add_argument("--count", type=int, default=3, help="movies per user")
    recommend.set_defaults(action=_handle_recommend)

    stream = commands.add_parser(
        "stream", parents=[common], help="bring a streaming job up to date"
    )
    stream.add_argument("job", choices=[*STREAM_JOBS, *STREAM_JOBS_WITH_CATALOGUE])
    stream.add_argument(
        "inbox",
        help="folder whose subfolders 'ratings' and 'tags' receive Parquet files",
    )
    stream.add_argument(
        "folder", help="the job's own folder for its tables and checkpoint"
    )
    stream.add_argument(
        "--lake", help="output folder of 'run', for the jobs that read the catalogue"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files every, say, '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        default=1_000,
        help="how much of a backlog one batch takes on",
    )
    stream.set_defaults(action=_handle_stream)
    return parser
