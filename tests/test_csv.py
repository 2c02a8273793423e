"""Tests for reading and writing CSV. The malformed lines and headers are synthetic test data."""

import csv
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelmill.sources import files
from reelmill.sources.csv_files import (
    HeaderMismatchError,
    read_export,
    write_csv,
    write_sorted_csv,
)
from reelmill.sources.csv_lines import load_lines
from reelmill.sources.schemas import CSV_LINES_SCHEMA, MOVIES, RATINGS
from reelmill.sources.workspace import create_local_df
from tests.comparison import rows
from tests.outcomes import parametrize_outcomes
from tests.samples import EDGE_CASE_TEXTS


def read_records_by_file(folder: Path) -> list[list[list[str]]]:
    """Parse each CSV file independently of Spark, in file name order."""
    texts = (path.read_text(encoding="utf-8") for path in sorted(folder.glob("*.csv")))
    return [list(csv.reader(text.split("\n")[:-1])) for text in texts]


def proper_spellings(field: str) -> list[str]:
    quoted = '"' + field.replace('"', '""') + '"'
    return [quoted] if '"' in field or "," in field else [quoted, field]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    movies = [
        *((movie_id, text, text) for movie_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, None, None),
    ]
    write_csv(create_local_df(spark, movies, MOVIES.schema), str(tmp_path))
    assert rows(read_export(spark, str(tmp_path), MOVIES)) == movies
    assert [
        record[1] for file in read_records_by_file(tmp_path) for record in file[1:]
    ] == [*EDGE_CASE_TEXTS, ""]


@pytest.mark.parametrize(
    "header",
    [
        "user_id,movie_id,rating,epoch_s",
        "userId,movieId,rating,timestamp",
        "\ufeff" + RATINGS.header.upper(),
    ],
)
def test_known_headers_load_and_unparseable_values_are_null(spark, tmp_path, header):
    (tmp_path / "ratings.csv").write_bytes(
        f"{header}\r\n1,5000000000,3.5,7\r\nx,2,bad,8\r\n".encode()
    )
    loaded_df = read_export(spark, str(tmp_path / "ratings.csv"), RATINGS)
    assert loaded_df.columns == list(RATINGS.columns)
    assert rows(loaded_df) == [(1, 5_000_000_000, 3.5, 7), (None, 2, None, 8)]


def test_reordered_header_fails_fast(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movie_id,genres,title\n1,Saga,Title\n")
    with pytest.raises(HeaderMismatchError, match="movie_id,genres,title"):
        read_export(spark, str(tmp_path), MOVIES)


def test_reordered_header_in_later_file_fails(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "movie_id,title,genres\n" + "1,Title,Saga\n" * 100
    )
    (tmp_path / "small.csv").write_text("movie_id,genres,title\n2,Saga,Title\n")
    with pytest.raises(Exception, match=r"small\.csv"):
        read_export(spark, str(tmp_path), MOVIES).collect()


@pytest.mark.parametrize("n_rows", [0, 5_000])
def test_sorted_write_is_distributed_and_overwrites_with_single_file(
    large_spark, tmp_path, monkeypatch, n_rows
):
    part_sizes = []
    original_concatenate = files.concatenate

    def record_sizes_and_concatenate(spark, sources, target):
        part_sizes[:] = [Path(source).stat().st_size for source in sources]
        original_concatenate(spark, sources, target)

    monkeypatch.setattr(files, "concatenate", record_sizes_and_concatenate)
    write_csv(large_spark.range(9, numPartitions=3), str(tmp_path))
    for order in (F.asc("id"), F.desc("id")):
        write_sorted_csv(
            large_spark.range(n_rows, numPartitions=13), str(tmp_path), [order]
        )
    assert read_records_by_file(tmp_path) == [
        [["id"], *([str(i)] for i in reversed(range(n_rows)))]
    ]
    assert not n_rows or max(part_sizes) < sum(part_sizes) / 4


def test_parsing_matches_stdlib_csv_on_random_lines(spark):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices('7",,a \\é', k=rng.randint(1, 9))) for _ in range(5_000)
    ]
    lines = [
        ("movies", "random.csv", line_no, text)
        for line_no, text in enumerate([MOVIES.header, *texts], 1)
    ]
    parsed_rows = rows(
        load_lines(create_local_df(spark, lines, CSV_LINES_SCHEMA), MOVIES)
    )
    assert len(parsed_rows) == len(texts)
    for text, (*_, title, genres, status) in zip(texts, parsed_rows):
        (fields,) = csv.reader([text])
        if text in map(",".join, product(*map(proper_spellings, fields))):
            assert [title, genres] == [
                field or None for field in [*fields, "", ""][1:3]
            ]
            assert (status == "field_count") == (
                len(fields) != 3
            ) and status != "bad_quotes"
        else:
            assert (title, genres, status) == (None, None, "bad_quotes")


@parametrize_outcomes("csv_load_ratings", tables=["odd"])
def test_rejected_files_are_reported(outcome):
    report_files = read_records_by_file(
        outcome.output / "reports" / "refused_ratings_files"
    )
    assert {
        name: status for file in report_files for _, name, status, *_ in file[1:]
    } == {
        "swapped.csv": "reordered",
        "headless.csv": "unknown",
        "twice_marked.csv": "unknown",
        "no_first_line.csv": "unknown",
    }


@parametrize_outcomes("gold_top_rated_titled")
def test_ranking_is_written_as_single_sorted_file(outcome, exact):
    ((header, *records),) = read_records_by_file(
        outcome.output / "gold" / "top_rated_titled"
    )
    expected = exact("FROM titled_movies").sort_values(
        ["mean_rating", "n_votes", "movie_id"], ascending=[0, 0, 1]
    )
    assert header == expected.columns.tolist()
    assert [(int(movie_id), title) for movie_id, title, *_ in records] == list(
        zip(expected.movie_id, expected.title)
    )
