"""Predict the probability that a user rates a movie positively, including for cold-start users and movies.

A logistic regression combines three effects: movie bias (appeal), user bias (generosity) and the user's affinity
for the movie's genres (taste). Each is the mean residual after the preceding effects, shrunk towards zero. Unseen
users and movies have zero effect. Training examples use leave-one-out effects to avoid target leakage.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.ratings import is_positive
from reelmill.functions.text import split_genres
from reelmill.operators.joins import SALT_COLUMN, held_by_key, lookup_join
from reelmill.sources.schemas import RATING_KEY, USER_MOVIE_KEY
from reelmill.sources.workspace import cached, materialize, materialize_with_metrics

# Smoothing pseudo-counts: each effect is averaged as if it had this many extra residuals of zero.
PRIOR_COUNTS = {"appeal": 4.0, "generosity": 3.0, "taste": 4.0}
FEATURES = list(PRIOR_COUNTS)


@dataclass(frozen=True)
class ApprovalModel:
    """A fitted model: the genre lookup, residual totals for the three effects, and regression coefficients."""

    genres: DataFrame
    per_movie: DataFrame
    per_user: DataFrame
    per_user_and_genre: DataFrame
    intercept: float
    weights: list[float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` to ``df``, which must contain user_id and movie_id."""
        scored = df.withColumn("residual", F.lit(None).cast("double"))
        scored = _with_effect(
            _left_lookup_join(
                _with_genres(scored, self.genres), self.per_movie, "movie_id"
            ),
            "appeal",
        )
        scored = _with_effect(
            _left_lookup_join(materialize(scored), self.per_user, "user_id"),
            "generosity",
        )
        scored = _with_taste_effect(
            _left_lookup_join(scored, self.per_user_and_genre, "user_id")
        )
        log_odds = sum(
            (weight * F.col(name) for weight, name in zip(self.weights, FEATURES)),
            F.lit(self.intercept),
        )
        return scored.select(
            *df.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
        )


def fit_approval(latest_ratings: DataFrame, movies: DataFrame) -> ApprovalModel:
    """Fit the approval model on each user's latest rating of each movie."""
    latest_ratings, metrics = materialize_with_metrics(
        latest_ratings,
        mean=F.avg("rating"),
        n=F.count("*"),
        n_positive=F.count_if(is_positive()),
    )
    n_positive = metrics["n_positive"]
    n_negative = metrics["n"] - metrics["n_positive"]
    centered_rating = F.col("rating") - F.lit(metrics["mean"])
    genres = materialize(movies.select("movie_id", split_genres().alias("genres")))

    per_movie = materialize(
        _aggregate_residuals(
            latest_ratings.withColumn("residual", centered_rating), "movie_id"
        )
    )
    examples = _left_lookup_join(
        latest_ratings, materialize(_with_genres(per_movie, genres)), "movie_id"
    )
    examples = _with_effect(examples.withColumn("residual", centered_rating), "appeal")
    with held_by_key(
        examples,
        "user_id",
        USER_MOVIE_KEY,
        ["rating", "genres", "appeal"],
        latest_ratings,
    ) as (examples, join_by_user):
        examples = examples.withColumn("residual", centered_rating - F.col("appeal"))
        per_user = materialize(_aggregate_residuals(examples, "user_id"))
        examples = _with_effect(join_by_user(examples, per_user), "generosity")
        per_user_and_genre = materialize(_aggregate_residuals_by_genre(examples))

        tables = genres, per_movie, per_user, per_user_and_genre
        if not (n_positive and n_negative):
            return ApprovalModel(
                *tables,
                math.log((n_positive + 1) / (n_negative + 1)),
                [0.0] * len(FEATURES)
            )
        label = is_positive().cast("double").alias("label")
        features = array_to_vector(F.array(*FEATURES))
        with cached(
            _with_taste_effect(join_by_user(examples, per_user_and_genre)).select(
                *FEATURES, label
            )
        ) as training:
            model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
                training.withColumn("features", features)
            )
    return ApprovalModel(
        *tables, model.intercept, model.coefficients.toArray().tolist()
    )


def score_first_ratings(
    model: ApprovalModel, updates: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the true label and predicted probability for ``updates`` of movies the user has not rated before."""
    first_ratings = lookup_join(
        updates,
        ratings.select(*USER_MOVIE_KEY).distinct(),
        USER_MOVIE_KEY,
        "left_anti",
        RATING_KEY,
    )
    return model.score(
        materialize(
            first_ratings.select(*RATING_KEY, is_positive().alias("is_positive"))
        )
    )


def _aggregate_residuals(examples: DataFrame, *keys: str) -> DataFrame:
    totals = F.struct(F.count("*").alias("n"), F.sum("residual").alias("total"))
    return examples.groupBy(*keys).agg(totals.alias("totals"))


def _aggregate_residuals_by_genre(examples: DataFrame) -> DataFrame:
    """Build a map from genre to residual totals per user, pre-aggregating each salt bucket before the shuffle."""
    totals = F.struct(
        F.sum("totals.n").alias("n"), F.sum("totals.total").alias("total")
    )
    return (
        _aggregate_residuals(
            examples.withColumn("genre", F.explode("genres")),
            "user_id",
            SALT_COLUMN,
            "genre",
        )
        .repartition("user_id")
        .groupBy("user_id", "genre")
        .agg(totals.alias("totals"))
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("genre", "totals"))).alias(
                "totals"
            )
        )
    )


def _smoothed_effect(name: str, totals: Column) -> Column:
    """Return the smoothed mean residual. Training rows (non-null ``residual``) are excluded from their own totals."""
    n_others = F.zeroifnull(totals["n"]) - F.col("residual").isNotNull().cast("int")
    return (F.zeroifnull(totals["total"]) - F.zeroifnull("residual")) / (
        n_others + PRIOR_COUNTS[name]
    )


def _with_effect(df: DataFrame, name: str) -> DataFrame:
    with_effect = df.withColumn(name, _smoothed_effect(name, F.col("totals"))).drop(
        "totals"
    )
    return with_effect.withColumn("residual", F.col("residual") - F.col(name))


def _with_genres(df: DataFrame, genres: DataFrame) -> DataFrame:
    """Add each movie's genres, defaulting to the empty genre for movies missing from the catalogue."""
    return _left_lookup_join(df, genres, "movie_id").withColumn(
        "genres", F.coalesce("genres", F.array(F.lit("")))
    )


def _with_taste_effect(df: DataFrame) -> DataFrame:
    effect_sum = F.aggregate(
        "genres",
        F.lit(0.0),
        lambda acc, genre: acc + _smoothed_effect("taste", F.col("totals")[genre]),
    )
    return df.withColumn("taste", effect_sum / F.array_size("genres")).drop("totals")


def _left_lookup_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    return lookup_join(
        df, lookup, key, "left", [name for name in RATING_KEY if name in df.columns]
    )
