"""Explicit schemas for all inputs. No job uses schema inference."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ExportSpec:
    """Table name, feed name and column types for one of the four raw exports."""

    table: str
    feed: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def delivery_schema(self) -> str:
        """The schema of the numbered incremental deliveries that follow the initial export."""
        return f"{self.schema}, delivery_no int"

    @property
    def header(self) -> str:
        return ",".join(self.columns)


MOVIES = ExportSpec(
    "movies", "movies", {"movie_id": "bigint", "title": "string", "genres": "string"}
)
RATINGS = ExportSpec(
    "ratings",
    "ratings",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "epoch_s": "bigint",
    },
)
TAGS = ExportSpec(
    "movie_tags",
    "tags",
    {"user_id": "bigint", "movie_id": "bigint", "tag": "string", "epoch_s": "bigint"},
)
LINKS = ExportSpec(
    "movie_links",
    "links",
    {"movie_id": "bigint", "imdb_id": "bigint", "tmdb_id": "bigint"},
)
EXPORTS = (MOVIES, RATINGS, TAGS, LINKS)

# Column name mapping for exports with camel case headers.
CAMEL_CASE_NAMES = {
    "user_id": "userId",
    "movie_id": "movieId",
    "epoch_s": "timestamp",
    "imdb_id": "imdbId",
    "tmdb_id": "tmdbId",
}

CSV_LINES_SCHEMA = "feed string, file_name string, line_no bigint, line_text string"

RATING_KEY = ["user_id", "movie_id", "epoch_s"]
USER_MOVIE_KEY = ["user_id", "movie_id"]
