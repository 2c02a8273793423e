"""Estimate user and movie rating biases with regularised least squares."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.linear import solve
from reelmill.recommend.rating_matrix import RatingMatrix
from reelmill.session import run_concurrently
from reelmill.sources.schemas import RATING_KEY, USER_MOVIE_KEY
from reelmill.sources.workspace import materialize, materialize_with_metrics


def compute_bias_adjusted_means(
    ratings: DataFrame, reg_param: float = 10.0, tolerance: float = 4e-4
) -> DataFrame:
    """Return the global mean plus the bias of each user and movie, accurate to within ``tolerance`` stars.

    The biases minimise the squared error of mean + user bias + movie bias, with an L2 penalty weighted by
    ``reg_param``. User biases have a closed form given the movie biases, so only the latter need a solver.
    The normal equations are diagonally dominant by a margin of ``reg_param``, so the error in each bias is
    bounded by the largest residual divided by ``reg_param``.
    """
    ratings, metrics = materialize_with_metrics(
        ratings.select(*RATING_KEY, "rating"), mean=F.avg("rating")
    )
    mean = F.lit(metrics["mean"])
    constant = F.col("constant")
    diagonal = F.col("diagonal")
    cross_term = F.col("pull")

    def build_normal_equations(key: str) -> DataFrame:
        return materialize(
            ratings.groupBy(F.col(key).alias("id")).agg(
                F.count("*").alias("n_ratings"),
                (F.count("*") + reg_param).alias("diagonal"),
                (F.sum("rating") - F.count("*") * mean).alias("constant"),
            )
        )

    users, movies = run_concurrently(
        ratings.sparkSession,
        [partial(build_normal_equations, key) for key in USER_MOVIE_KEY],
    )
    matrix = RatingMatrix(ratings)

    def apply_linear_operator(state: DataFrame) -> DataFrame:
        joined_state = state.join(
            matrix.to_users_and_back(state, F.col("direction"), reg_param), "id", "left"
        )
        return joined_state.withColumn(
            "image", diagonal * F.col("direction") - cross_term
        ).drop("pull")

    joined_movies = movies.join(
        matrix.to_movies(users, constant / diagonal), "id", "left"
    )
    reduced_system = materialize(
        joined_movies.withColumn("constant", constant - cross_term).drop("pull")
    )
    solved_movies = solve(
        reduced_system, apply_linear_operator, max_residual=tolerance * reg_param
    )
    solved_users = materialize(
        users.join(matrix.to_users(solved_movies, F.col("solution")), "id", "left")
    )

    def build_report(kind: str, df: DataFrame, bias: Column) -> DataFrame:
        entity_columns = F.lit(kind).alias("kind"), F.col("id").alias("entity_id")
        return df.select(
            *entity_columns, "n_ratings", (mean + bias).alias("adjusted_mean")
        )

    user_bias = (constant - cross_term) / diagonal
    return build_report("user", solved_users, user_bias).union(
        build_report("movie", solved_movies, F.col("solution"))
    )
