"""Column expressions for categorising ratings, rounding means and ordering movie rankings."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid rating range, the threshold for a positive rating, and the minimum votes for a movie to be ranked.
MIN_RATING = 0.5
MAX_RATING = 5.0
MIN_POSITIVE_RATING = 4.0
MIN_VOTES = 50
WHOLE_STARS = range(1, 6)

RatingRule = Callable[[float | None], str | None]


def is_positive(rating: str = "rating") -> Column:
    """Check whether a rating is positive. NaN is excluded explicitly because Spark orders it above every number."""
    return (F.col(rating) >= MIN_POSITIVE_RATING) & ~F.isnan(rating)


def rating_category(rating: str = "rating") -> Column:
    """Categorise a rating as 'positive' or 'other', or as 'unknown' if it is null."""
    return (
        F.when(F.col(rating).isNull(), "unknown")
        .when(is_positive(rating), "positive")
        .otherwise("other")
    )


def standard_rule(rating: float | None) -> str:
    """Apply the ``rating_category`` logic in plain Python. Use this as a template for custom rules."""
    return (
        "unknown"
        if rating is None
        else "positive" if rating >= MIN_POSITIVE_RATING else "other"
    )


def label_by_rule(rule: RatingRule, rating: str = "rating") -> Column:
    """Label ratings with a Python function, using an Arrow UDF to keep null and NaN distinct."""

    @F.arrow_udf("string")
    def apply_rule(ratings: pa.Array) -> pa.Array:
        return pa.array([rule(value) for value in ratings.to_pylist()], pa.string())

    return apply_rule(rating)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up. Rounding to 12 decimals first stops summation order from affecting ties such as 4.265."""
    return F.round(F.round(value, 12), decimals)


def best_rated_first() -> list[Column]:
    """Return the deterministic sort order for all rankings: highest mean, then most votes, then lowest movie id."""
    return [F.desc("mean_rating"), F.desc("n_votes"), F.asc("movie_id")]
