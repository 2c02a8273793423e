"""Predict a movie's genre from its tags, to fill in missing catalogue labels and validate existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.tags import taggers_per_movie
from reelmill.functions.text import NO_GENRE, split_genres
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import first_per_key
from reelmill.sources.workspace import materialize

PRIOR_MOVIES = 2
# Every movie gets an empty tag with this small weight, so movies with no shared tags fall back to the most common genre.
FALLBACK_WEIGHT = 0.001


def suggest_genres(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return (movie_id, has_label, suggested_genre) for every tagged movie in the catalogue.

    Each tag scores a genre by the share of *other* labelled movies with that tag that have the genre.
    Shares are squared, so one genre-specific tag outweighs several generic ones. A movie's own labels are
    subtracted from the counts used to score it, which is equivalent to leave-one-out training.
    """
    labels = F.array_except(split_genres(), F.array(F.lit(NO_GENRE), F.lit("")))
    catalogue = materialize(movies.select("movie_id", labels.alias("labels")))
    movie_tags = lookup_join(taggers_per_movie(tags), catalogue, "movie_id")
    weighted_tags = materialize(
        movie_tags.select(
            "movie_id", "labels", "tag_clean", F.sqrt("n_taggers").alias("weight")
        ).union(
            catalogue.select("movie_id", "labels", F.lit(""), F.lit(FALLBACK_WEIGHT))
        )
    )

    has_label = F.array_size("labels") > 0
    tag_counts = (
        weighted_tags.filter(has_label)
        .groupBy("tag_clean")
        .agg(F.count("*").alias("n_movies"))
    )
    tag_genre_counts = (
        weighted_tags.withColumn("genre", F.explode("labels"))
        .groupBy("tag_clean", "genre")
        .count()
    )
    tag_genre_stats = materialize(tag_genre_counts.join(tag_counts, "tag_clean"))

    n_with_genre = F.col("count") - F.array_contains("labels", F.col("genre")).cast(
        "int"
    )
    share = n_with_genre / (F.col("n_movies") - has_label.cast("int") + PRIOR_MOVIES)
    genre_scores = (
        lookup_join(weighted_tags, tag_genre_stats, "tag_clean")
        .filter(n_with_genre > 0)
        .groupBy("movie_id", "genre")
        .agg(F.round(F.sum(F.col("weight") * share * share), 10).alias("votes"))
    )
    top_genres = first_per_key(genre_scores, ["movie_id"], [F.desc("votes"), "genre"])
    tagged_movies = (
        weighted_tags.filter(F.col("tag_clean") != "")
        .select("movie_id", has_label.alias("has_label"))
        .distinct()
    )
    return tagged_movies.join(
        top_genres.select("movie_id", F.col("genre").alias("suggested_genre")),
        "movie_id",
        "left",
    )
