"""Queries that train, evaluate and serve models. Recommenders are trained on the stored silver ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.etl import silver
from reelmill.etl.lake import Lake
from reelmill.learning import approval, biases, genres, segments
from reelmill.operators.cleaning import clean_ratings
from reelmill.plans import open_output_lake
from reelmill.recommend import evaluation, fold_in, hybrid, serving, splits
from reelmill.recommend.model import FactorModel
from reelmill.recommend.training import train
from reelmill.sources.raw_tables import RawTables
from reelmill.sources.schemas import MOVIES, RATING_KEY, RATINGS
from reelmill.sources.workspace import materialize


def _with_silver_ratings(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Lake, RawTables, DataFrame]:
    lake = open_output_lake(spark, output)
    tables = RawTables(spark, data_dir)
    return lake, tables, silver.store(lake, RATINGS, tables.raw(RATINGS))


def ratings_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned rating to the training or test set in a reproducible 80/20 split.

    Intended for custom experiments. The assignment uses a seeded hash of the row key, so it is stable across reruns
    and repartitioning.
    """
    return splits.random_split(RawTables(spark, data_dir).clean_ratings())


def als_train_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the ALS model and compare its holdout error with a mean-rating baseline.

    Returns one row, used to decide whether to serve the model. Test ratings for cold-start users or movies cannot be
    scored and are excluded from both error metrics.
    """
    lake, _, ratings = _with_silver_ratings(spark, data_dir, output)
    training, test = splits.holdout_split(ratings)
    return evaluation.holdout_report(
        train(training, folder=lake.model_path()), training, test
    )


def als_holdout_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the prediction for each holdout rating.

    These are the rows aggregated by ``als_train_evaluate``, for per-user error analysis. Predictions are not clipped
    to five stars.
    """
    lake, _, ratings = _with_silver_ratings(spark, data_dir, output)
    training, test = splits.holdout_split(ratings)
    return train(training, folder=lake.model_path()).predict(
        test.select(*RATING_KEY, "rating")
    )


def als_error_by_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Break down holdout error by the number of training ratings per user and per movie.

    Shows how many ratings a reliable prediction needs, which helps set the minimum vote count for recommendations.
    """
    lake, _, ratings = _with_silver_ratings(spark, data_dir, output)
    training, test = splits.holdout_split(ratings)
    return evaluation.errors_by_activity(
        train(training, folder=lake.model_path()), test
    )


def als_parameter_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune model rank and regularisation strength on the holdout set, and save the best model.

    Returns one row per hyperparameter combination; ``is_best`` flags the one with the lowest error.
    """
    lake, _, ratings = _with_silver_ratings(spark, data_dir, output)
    return evaluation.search_settings(*splits.holdout_split(ratings), lake.model_path())


def als_next_movie_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each user's next movie by popularity and by an implicit-feedback model, and write a hit rate report.

    Evaluates ranking quality, which a low rating error does not guarantee. The last movie is held out for each user
    with five or more movies. Its rank is null if it falls outside the top ten.
    """
    ranks = materialize(
        evaluation.next_movie_ranks(RawTables(spark, data_dir).clean_ratings())
    )
    open_output_lake(spark, output).write_report(
        "next_movie_hit_rates", evaluation.hit_rates(ranks)
    )
    return ranks


def als_factor_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on all ratings and return the user and movie factor vectors.

    Downstream systems can then predict without Spark by taking the dot product of a user's and a movie's
    ``factors``.
    """
    lake, _, ratings = _with_silver_ratings(spark, data_dir, output)
    return train(ratings, folder=lake.model_path()).vectors()


def als_top_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top three recommendations, with titles, for every user in the model.

    Uses the same model as ``als_train_evaluate``. Already rated movies are not excluded, and scores may exceed 5.
    """
    lake, tables, ratings = _with_silver_ratings(spark, data_dir, output)
    training, _ = splits.holdout_split(ratings)
    recs = serving.recommend(train(training, folder=lake.model_path()))
    return serving.with_titles(recs, silver.store(lake, MOVIES, tables.raw(MOVIES)))


def als_movie_exposure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the users who have each movie in their top three recommendations, to measure catalogue coverage.

    Returns one row per rated movie, including movies that are never recommended.
    """
    lake, _, ratings = _with_silver_ratings(spark, data_dir, output)
    model = train(ratings, folder=lake.model_path())
    return evaluation.exposure(model, serving.recommend(model))


def als_recommend_on_request(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve three recommendations from the saved model for each user in the deliveries.

    Serving needs only the model directory, not the ratings. Users unknown to the model are omitted.
    """
    lake, tables, ratings = _with_silver_ratings(spark, data_dir, output)
    train(ratings, folder=lake.model_path())
    return serving.recommend(
        FactorModel.load(spark, lake.model_path()), for_users=tables.rating_updates()
    )


def als_unseen_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten unseen movies per user, subject to a minimum vote count.

    This is the user-facing list: it excludes movies the user has already rated and movies whose factors were fitted
    on fewer than 50 votes.
    """
    lake, _, ratings = _with_silver_ratings(spark, data_dir, output)
    return serving.recommend(
        train(ratings, folder=lake.model_path()),
        10,
        seen=ratings,
        min_votes=serving.MIN_VOTES,
    )


def als_similar_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the five nearest neighbours in latent factor space for each movie with enough votes.

    Intended for 'more like this' recommendations. Uses cosine similarity of the factor vectors and ignores genres.
    """
    lake, tables, ratings = _with_silver_ratings(spark, data_dir, output)
    return serving.similar_movies(
        train(ratings, folder=lake.model_path()), tables.clean_movies()
    )


def als_fold_in_new_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fold new users into the saved model and recommend three unseen movies to each.

    Serves users who joined after training without retraining. ``n_known`` is the number of movies used to fit the
    user's vector. Existing vectors are unchanged.
    """
    lake, tables, ratings = _with_silver_ratings(spark, data_dir, output)
    train(ratings, folder=lake.model_path())
    updates = clean_ratings(tables.rating_updates())
    new_users = fold_in.add_new_users(spark, lake.model_path(), updates)
    recs = serving.recommend(
        FactorModel.load(spark, lake.model_path()), for_users=new_users, seen=updates
    )
    return recs.join(new_users, "user_id").select(
        "user_id", "rank_no", "n_known", "movie_id", "score"
    )


def hybrid_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten diverse movies per user by blending predicted rating, content and popularity.

    Two of the ten are cold-start movies, which ALS alone never recommends and so would never collect ratings. Each
    row includes the three signals behind its score; ``predicted`` is null for cold-start movies.
    """
    lake, tables, ratings = _with_silver_ratings(spark, data_dir, output)
    model = train(ratings, folder=lake.model_path())
    return hybrid.hybrid_lists(
        model, ratings, tables.clean_movies(), tables.clean_tags()
    )


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and movie mean ratings, each adjusted for the other side's bias.

    The raw mean underestimates a movie rated mostly by harsh users. The sum of a user's and a movie's adjusted
    means, minus the global mean, also gives a baseline prediction.
    """
    return biases.compute_bias_adjusted_means(
        RawTables(spark, data_dir).clean_ratings()
    )


def user_taste_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each user to one of eight segments by genre mix, and write each segment's size and mix.

    Intended for planning campaigns by segment rather than by user. Segments depend only on genre shares, not on a
    user's rating count.
    """
    tables = RawTables(spark, data_dir)
    summary_path = open_output_lake(spark, output).gold_path("taste_segments")
    return segments.segment_users(
        tables.clean_ratings(), tables.clean_movies(), summary_path
    )


def positive_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each first-time rating in the deliveries is positive.

    The model is trained on historical ratings and, unlike the recommender, also scores cold-start users and movies.
    ``is_positive`` is the true label, so the result can also be used for evaluation.
    """
    tables = RawTables(spark, data_dir)
    model = approval.fit_approval(tables.latest_ratings(), tables.clean_movies())
    return approval.score_first_ratings(
        model, clean_ratings(tables.rating_updates()), tables.clean_ratings()
    )


def genre_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each tagged movie from its tags.

    A movie's own genres never influence its prediction, so the result can both fill in missing genres and flag
    suspect catalogue entries.
    """
    tables = RawTables(spark, data_dir)
    return genres.suggest_genres(tables.clean_movies(), tables.clean_tags())
