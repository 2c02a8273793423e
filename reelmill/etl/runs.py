"""Resumable batch pipelines from raw exports to published results."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.analytics import quality, rankings
from reelmill.etl import bronze, gold, silver
from reelmill.etl.journal import RunJournal
from reelmill.etl.lake import Lake
from reelmill.functions.ratings import MIN_VOTES, standard_rule
from reelmill.operators.joins import union_by_name
from reelmill.recommend import evaluation, serving
from reelmill.recommend.splits import stored_holdout_split
from reelmill.recommend.training import train
from reelmill.session import run_concurrently
from reelmill.sources.schemas import EXPORTS, MOVIES, RATINGS, TAGS, ExportSpec
from reelmill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

SCAN_YEAR = 2018
SHORT_RUN_EXPORTS = (RATINGS, TAGS, MOVIES)


def silver_stage(export: ExportSpec) -> str:
    return f"silver_{export.feed}"


def gold_stage(ranking: gold.RankingSpec) -> str:
    return f"gold_{ranking.name}"


RANKING_INPUTS = (silver_stage(MOVIES), silver_stage(RATINGS))


def run_full_pipeline(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    resume: bool = False,
    min_votes: int = MIN_VOTES,
    scan_year: int = SCAN_YEAR,
) -> DataFrame:
    """Build silver tables, gold rankings, reports and recommendations from the four CSV exports.

    Returns the row count of each silver and gold output, read back from storage. A rerun overwrites everything,
    unless ``resume`` is set to skip the stages that have already completed.
    """
    raw = bronze.read_exports(spark, input_folder)
    lake = Lake(spark, output_folder)
    journal = RunJournal(spark, lake.journal_path(), resume)
    cleaning_metrics = run_concurrently(
        spark,
        [partial(_run_silver_stage, journal, lake, export, raw) for export in EXPORTS],
    )
    run_concurrently(
        spark,
        [
            partial(
                journal.run,
                "gold",
                partial(gold.publish_all, lake, min_votes),
                RANKING_INPUTS,
            ),
            partial(
                journal.run,
                "reports",
                partial(write_reports, lake, cleaning_metrics, scan_year),
                RANKING_INPUTS,
            ),
            partial(
                journal.run,
                "recommender",
                partial(publish_recommendations, lake),
                RANKING_INPUTS,
            ),
        ],
    )
    return count_output_rows(lake, EXPORTS, gold.RANKINGS)


def run_short_pipeline(
    lake: Lake, raw: Mapping[str, DataFrame], journal: RunJournal
) -> DataFrame:
    """Build silver ratings, tags and movies, then the titled ranking, in sequence. Return which run completed each."""
    for export in SHORT_RUN_EXPORTS:
        _run_silver_stage(journal, lake, export, raw)

    def publish_titled_ranking() -> None:
        ranked = rankings.top_rated(lake.silver(RATINGS).read())
        gold.TOP_RATED_TITLED.publish(
            lake, rankings.with_titles(ranked, lake.silver(MOVIES).read())
        )

    journal.run(
        gold_stage(gold.TOP_RATED_TITLED), publish_titled_ranking, RANKING_INPUTS
    )
    stages = [*map(silver_stage, SHORT_RUN_EXPORTS), gold_stage(gold.TOP_RATED_TITLED)]
    run_no = F.coalesce(
        *(
            F.when(F.col("output_name") == stage, journal.finished_in(stage))
            for stage in stages
        )
    )
    return count_output_rows(lake, SHORT_RUN_EXPORTS, (gold.TOP_RATED_TITLED,)).select(
        F.col("output_name").alias("stage"), "n_rows", run_no.alias("finished_in_run")
    )


def _run_silver_stage(
    journal: RunJournal, lake: Lake, export: ExportSpec, raw: Mapping[str, DataFrame]
) -> silver.CleaningMetrics:
    return journal.run(
        silver_stage(export),
        partial(silver.store_accounted, lake, export, raw[export.table]),
    )


def write_reports(
    lake: Lake, accounts: list[silver.CleaningMetrics], scan_year: int
) -> None:
    """Write the input profile, cleaning metrics and summary counts of the silver ratings as small CSV reports.

    All full-table counts are computed in a single pass.
    """
    ratings = lake.silver(RATINGS).read()
    (ratings_metrics,) = (
        metrics for metrics in accounts if metrics["table_name"] == RATINGS.table
    )
    with scratch_scope(lake.spark):
        value_counts, totals = materialize_with_metrics(
            quality.value_counts(ratings), n_rows=F.zeroifnull(F.sum("n_ratings"))
        )
        reports = {
            "rating_profile": silver.build_profile_report(lake.spark, ratings_metrics),
            "cleaning": silver.build_cleaning_report(lake.spark, accounts),
            "year_scan": silver.build_year_scan_report(
                lake, scan_year, totals["n_rows"]
            ),
            "rating_categories": quality.count_by_category(
                value_counts, are_counted=True
            ),
            "rating_categories_by_rule": quality.count_by_category_rule(
                value_counts, standard_rule, are_counted=True
            ),
        }
        run_concurrently(
            lake.spark,
            [partial(lake.write_report, name, df) for name, df in reports.items()],
        )


def publish_recommendations(lake: Lake) -> None:
    """Train on the training split of the silver ratings, report the holdout error, and write each user's top movies."""
    with scratch_scope(lake.spark):
        training, test, totals = stored_holdout_split(lake.silver(RATINGS).read())
        model = train(training, folder=lake.model_path())
        lake.write_report(
            "recommender", evaluation.holdout_report(model, training, test, totals)
        )
        recommendations = serving.with_titles(
            materialize(serving.recommend(model)), lake.silver(MOVIES).read()
        )
        recommendations.orderBy("user_id", "rank_no").write.mode("overwrite").parquet(
            lake.gold_path("recommendations")
        )


def count_output_rows(
    lake: Lake,
    exports: tuple[ExportSpec, ...],
    ranking_specs: tuple[gold.RankingSpec, ...],
) -> DataFrame:
    """Return (output_name, n_rows, n_years) from the output files. ``n_years`` is null unless partitioned by year."""

    def count_rows(
        name: str, df: DataFrame, year_column: str | None = None
    ) -> DataFrame:
        n_years = F.count_distinct(year_column) if year_column else F.lit(None)
        return df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("n_rows"),
            n_years.cast("int").alias("n_years"),
        )

    tables = {silver_stage(export): lake.silver(export) for export in exports}
    return union_by_name(
        *(
            count_rows(name, table.read(), table.partition_column)
            for name, table in tables.items()
        ),
        *(
            count_rows(gold_stage(ranking), ranking.read(lake))
            for ranking in ranking_specs
        ),
    )
