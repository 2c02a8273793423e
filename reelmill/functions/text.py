"""Column expressions for parsing and normalising genres, tags and titles."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRE = "(unsorted)"


def split_genres(genres: str = "genres") -> Column:
    """Split pipe-delimited genres into distinct values, without normalising them or dropping empty strings."""
    return F.array_distinct(F.split(genres, r"\|"))


def normalise_tag(tag: str = "tag") -> Column:
    """Lowercase a tag and trim surrounding spaces. Tabs, non-breaking spaces and accents are preserved."""
    return F.lower(F.trim(tag))


def extract_release_year(title: str = "title") -> Column:
    """Extract the trailing year from a title such as ``Name (1997)``, or return null if there is none."""
    return F.regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
