"""Graph analytics on movies connected by shared external IDs or consecutive user ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.validity import is_valid_link
from reelmill.operators.graphs import connected_components, pagerank
from reelmill.operators.joins import lookup_join
from reelmill.operators.sequences import with_history
from reelmill.sources.schemas import RATING_KEY


def find_duplicate_movie_groups(raw_links: DataFrame) -> DataFrame:
    """Assign each linked movie to a connected component based on shared external IDs.

    Movies sharing an external ID connect to the lowest movie ID instead of pairwise, keeping the edge count linear.
    """
    links = raw_links.filter(is_valid_link())
    ext_ids = links.unpivot(
        "movie_id", ["imdb_id", "tmdb_id"], "catalogue", "number"
    ).dropna()
    anchors = (
        ext_ids.groupBy("catalogue", "number")
        .agg(F.min("movie_id").alias("anchor"), F.max("movie_id").alias("largest"))
        .filter(F.col("anchor") < F.col("largest"))
    )
    roots = connected_components(
        lookup_join(ext_ids, anchors, ["catalogue", "number"]).select(
            "movie_id", "anchor"
        )
    )
    sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("n_others")
    )
    members = (
        links.select("movie_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "movie_id"), "movie_id", "left")
        .select("movie_id", F.coalesce("root", "movie_id").alias("group_id"))
    )
    group_size = (F.zeroifnull("n_others") + 1).alias("group_size")
    return lookup_join(members, sizes, "group_id", "left").select(
        "movie_id", "group_id", group_size
    )


def compute_movie_pagerank(ratings: DataFrame) -> DataFrame:
    """Compute PageRank for each rated movie, using transitions between a user's consecutive ratings as edges."""
    transitions = with_history(
        ratings.select(*RATING_KEY),
        ["user_id"],
        ["epoch_s", "movie_id"],
        latest={"source": F.col("movie_id")},
    )
    edges = (
        transitions.filter(F.col("source") != F.col("movie_id"))
        .groupBy("source", F.col("movie_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(
        transitions.select(F.col("movie_id").alias("id")), edges
    ).withColumnRenamed("id", "movie_id")
