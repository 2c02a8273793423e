"""Validation rules for raw rows entering the silver layer. Every predicate returns true or false, never null."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.ratings import MAX_RATING, MIN_RATING


def all_not_null(*columns: str) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_complete_rating() -> Column:
    return all_not_null("user_id", "movie_id", "rating", "epoch_s")


def is_valid_rating() -> Column:
    """Check that no field is null and the rating is in range. NaN fails the range check."""
    return is_complete_rating() & F.col("rating").between(MIN_RATING, MAX_RATING)


def is_valid_movie() -> Column:
    """Check that no field is null or empty, since CSV cannot distinguish the two."""
    return (
        all_not_null("movie_id", "title", "genres")
        & (F.col("title") != "")
        & (F.col("genres") != "")
    )


def is_valid_tag() -> Column:
    """Check that no field is null and the tag is non-empty after trimming spaces."""
    return all_not_null("user_id", "movie_id", "tag", "epoch_s") & (F.trim("tag") != "")


def is_valid_link() -> Column:
    """Check that movie_id is not null. Both external ids are optional."""
    return all_not_null("movie_id")
