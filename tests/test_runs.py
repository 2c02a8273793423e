"""End-to-end tests of CLI pipeline runs: outputs, reruns and resuming."""

import pandas as pd
import pytest

from reelmill import cli
from reelmill.etl import bronze, gold, runs
from reelmill.etl.journal import RunJournal, UnfinishedStageError
from reelmill.etl.lake import Lake
from reelmill.plans.catalog import QUERIES
from reelmill.plans.definitions import load_sql_definitions
from reelmill.sources.raw_tables import RawTables
from reelmill.sources.schemas import RATINGS
from tests.comparison import SqlTables, assert_same_table, get_data_file_mtimes, rows
from tests.outcomes import parametrize_outcomes


def test_failed_run_resumes_then_serves_recommendations_and_merges_updates(
    spark, odd_dir, tmp_path, monkeypatch
):
    exports_dir, lake_dir, output_dir = (
        str(tmp_path / name) for name in ("exports", "lake", "saved")
    )
    bronze.write_csv_exports(RawTables(spark, odd_dir), exports_dir)
    original_record = RunJournal.record

    def fail_before_recording_gold(journal, stage, metrics):
        if stage == "gold" and journal.folder.startswith(lake_dir):
            raise InterruptedError
        original_record(journal, stage, metrics)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunJournal, "record", fail_before_recording_gold)
        cli.main(["run", exports_dir, lake_dir])
    silver_mtimes, gold_mtimes = (
        get_data_file_mtimes(tmp_path / "lake" / name)
        for name in ("silver", "gold/top_rated")
    )

    cli.main(
        ["run", exports_dir, lake_dir, "--resume", "--save", f"{output_dir}/sizes"]
    )
    assert (
        get_data_file_mtimes(tmp_path / "lake/silver") == silver_mtimes
        and get_data_file_mtimes(tmp_path / "lake/gold/top_rated") != gold_mtimes
    )
    expected = SqlTables(odd_dir).table(load_sql_definitions()["etl_full_run"])
    assert_same_table(spark.read.parquet(f"{output_dir}/sizes").toArrow(), expected)

    cli.main(
        [
            "recommend",
            lake_dir,
            "1",
            "2",
            "987654",
            "--count",
            "2",
            "--save",
            f"{output_dir}/picks",
        ]
    )
    assert rows(
        spark.read.parquet(f"{output_dir}/picks").select("user_id", "rank_no")
    ) == [(1, 1), (1, 2), (2, 1), (2, 2)]

    # Movie 202 needs one more rating to qualify for the ranking.
    (tmp_path / "votes.csv").write_text(
        "userId,movieId,rating,timestamp\n987654,202,5.0,5\n"
    )
    (tmp_path / "titles.csv").write_text(
        'movieId,title,genres\n202,"Renamed, The",Saga\n'
    )
    cli.main(
        [
            "merge",
            lake_dir,
            "1",
            "--ratings",
            str(tmp_path / "votes.csv"),
            "--movies",
            str(tmp_path / "titles.csv"),
        ]
    )
    assert tuple(gold.TOP_RATED_TITLED.read(Lake(spark, lake_dir)).first()) == (
        202,
        "Renamed, The",
        "Saga",
        50,
        5.0,
    )


def test_rerun_overwrites_output_and_removes_stale_year_partitions(
    spark, odd_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    raw_dfs = {
        export.table: RawTables(spark, odd_dir).raw(export)
        for export in runs.SHORT_RUN_EXPORTS
    }
    runs.run_short_pipeline(lake, raw_dfs, RunJournal(spark, lake.journal_path()))
    raw_dfs[RATINGS.table] = raw_dfs[RATINGS.table].where(
        "movie_id = 200 AND epoch_s = 5"
    )
    stages = runs.run_short_pipeline(
        lake, raw_dfs, RunJournal(spark, lake.journal_path())
    )
    assert rows(stages.where("stage LIKE '%_rat%'")) == [
        ("gold_top_rated_titled", 1, 2),
        ("silver_ratings", 100, 2),
    ]


def test_resume_skips_only_stages_completed_since_last_fresh_start(spark, tmp_path):
    RunJournal(spark, str(tmp_path)).record("old")
    RunJournal(spark, str(tmp_path)).record("first", {"n_rows": 7})
    RunJournal(spark, str(tmp_path), resume=True).record("second")
    journal = RunJournal(spark, str(tmp_path), resume=True)
    assert [journal.finished_in(stage) for stage in ("old", "first", "second")] == [
        None,
        2,
        3,
    ]
    assert journal.run("first", pytest.fail) == {"n_rows": 7}
    with pytest.raises(UnfinishedStageError):
        journal.run("third", pytest.fail, after=("old",))


@parametrize_outcomes("etl_full_run")
def test_full_run_writes_reports(outcome, exact):
    def read_report(name: str) -> pd.DataFrame:
        table = pd.concat(
            map(pd.read_csv, (outcome.output / "reports" / name).glob("*.csv"))
        )
        return table.sort_values(table.columns[0], ignore_index=True)

    query_by_report = {
        "cleaning": "bronze_to_silver",
        "rating_profile": "rating_profile",
        "rating_categories": "rating_category_counts",
        "rating_categories_by_rule": "rating_category_counts",
    }
    for name, query in query_by_report.items():
        expected = exact.table(
            f"FROM ({load_sql_definitions()[query]}) ORDER BY 1"
        ).to_pandas()
        pd.testing.assert_frame_equal(read_report(name), expected, check_dtype=False)
    assert read_report("recommender").rmse.item() > 0
    assert len(pd.read_parquet(outcome.output / "gold" / "recommendations")) > 0


def test_queries_are_listed_and_run_by_name(odd_dir, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(["query", "rating_category_counts", odd_dir, "--explain"])
    stdout = capsys.readouterr().out
    assert "Physical Plan" in stdout and "|positive" in stdout


def test_stream_command_processes_available_data(spark, odd_dir, tmp_path, capsys):
    RawTables(spark, odd_dir).raw(RATINGS).where("movie_id = 202").write.parquet(
        str(tmp_path / "inbox" / "ratings")
    )
    cli.main(
        ["stream", "trending-movies", str(tmp_path / "inbox"), str(tmp_path / "job")]
    )
    assert "|1970-01-01  |1      |202     |49" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(
            ["stream", "top-by-genre", str(tmp_path / "inbox"), str(tmp_path / "other")]
        )
