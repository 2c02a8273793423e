"""Gold layer: three rankings, each published as a single sorted CSV file."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.analytics import rankings
from reelmill.etl.lake import Lake
from reelmill.functions.ratings import MIN_VOTES, best_rated_first
from reelmill.operators.measuring import materialize_filtered
from reelmill.operators.ranking import with_global_row_number
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import read_csv, write_sorted_csv
from reelmill.sources.schemas import MOVIES, RATINGS
from reelmill.sources.workspace import scratch_scope, create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankingSpec:
    """The name, schema and sort order of a published ranking."""

    name: str
    schema: str
    order: Callable[[], list[Column]]

    def publish(self, lake: Lake, df: DataFrame) -> DataFrame:
        """Overwrite the ranking file with ``df`` and return the data read back from it."""
        write_sorted_csv(df, lake.gold_path(self.name), self.order())
        return self.read(lake)

    def read(self, lake: Lake) -> DataFrame:
        """Read the ranking, restoring empty strings that CSV reads as null. Only the empty genre is affected."""
        return read_csv(lake.spark, lake.gold_path(self.name), self.schema).fillna("")

    def read_lines(self, lake: Lake) -> DataFrame:
        """Read the ranking with ``line_no``, each row's 1-based position in the file, excluding the header."""
        position = F.struct(
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        lines = read_csv(lake.spark, lake.gold_path(self.name), self.schema).withColumn(
            "place", position
        )
        return (
            with_global_row_number(lines, ["place"], "line_no").drop("place").fillna("")
        )


TOP_RATED = RankingSpec(
    "top_rated", "movie_id bigint, n_votes bigint, mean_rating double", best_rated_first
)
TOP_RATED_TITLED = RankingSpec(
    "top_rated_titled",
    "movie_id bigint, title string, genres string, n_votes bigint, mean_rating double",
    best_rated_first,
)
TOP_BY_GENRE = RankingSpec(
    "top_by_genre",
    "genre string, rank_no int, movie_id bigint, title string, n_votes bigint, mean_rating double",
    lambda: [F.asc("genre"), F.asc("rank_no")],
)
RANKINGS = (TOP_RATED, TOP_RATED_TITLED, TOP_BY_GENRE)


def publish_all(lake: Lake, min_votes: int = MIN_VOTES) -> None:
    """Publish the three rankings using only the silver tables, and report the input row counts.

    Ratings are scanned once. Their row count and all three rankings come from the much smaller per-movie aggregates.
    """
    movies = lake.silver(MOVIES).read()
    ratings = lake.silver(RATINGS).read()
    with scratch_scope(lake.spark):
        ranked, metrics = materialize_filtered(
            rankings.top_rated(ratings, min_votes=0),
            lambda movie_stats: movie_stats.filter(F.col("n_votes") >= min_votes),
            n_ratings=F.zeroifnull(F.sum("n_votes")),
        )
        n_movies = movies.count()
        n_ratings = metrics["n_ratings"]
        log.info("silver holds %d movies and %d ratings", n_movies, n_ratings)
        input_counts = create_local_df(
            lake.spark,
            [(MOVIES.table, n_movies), (RATINGS.table, n_ratings)],
            "table_name string, n_rows bigint",
        )
        titled = rankings.with_titles(ranked, movies)
        run_concurrently(
            lake.spark,
            [
                partial(TOP_RATED.publish, lake, ranked),
                partial(TOP_RATED_TITLED.publish, lake, titled),
                partial(TOP_BY_GENRE.publish, lake, rankings.top_by_genre(titled)),
                partial(lake.write_report, "gold_inputs", input_counts),
            ],
        )
