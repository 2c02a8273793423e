"""Exact co-occurrence counts and correlations for movie pairs, computed as a tiled sparse matrix product.

A self-join on the user would produce a row for every pair of a user's movies. This module avoids that row explosion:

* Movies with too few users to reach the minimum support are filtered out first.
* Each pair is counted under its less popular movie, so very popular movies generate almost no work.
* Each movie gets one *stripe* per user: an array of that user's more popular movies. A very active user's movies
  are split into chunks of bounded length.
* Stripes repeat each value many times, so low-cardinality values such as star ratings are dictionary-encoded.
* Stripes are hash-partitioned into tiles by movie, with popular movies salted across several. Each tile is
  aggregated in NumPy and emits only the partial aggregates that can still reach the minimum support.
* *Heavy* users have a cost quadratic in their many movies. If a movie has too few heavy users to reach the minimum
  support on their own, those rows are deferred: they generate no candidate pairs and are joined to the candidates later.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import every_share, lookup_join, hash_salt, union_by_name
from reelmill.session import get_task_count
from reelmill.sources.schemas import USER_MOVIE_KEY
from reelmill.sources.workspace import materialize, materialize_with_metrics

PRODUCTS_PER_TILE = 250_000
MAX_TILES = 2**31 - 1
CHUNK_LENGTH = 4_096
HEAVY_USER_THRESHOLD = 1_000
# Zero-based dictionary indices must fit in a tinyint.
MAX_DICTIONARY_SIZE = 128
PAIR_KEY = ["movie_id", "other_movie_id"]

# The sums needed for Pearson correlation, where x and y are one user's values for the two movies.
MOMENTS: dict[str, Callable] = {
    "sum_x": lambda x, y: x,
    "sum_y": lambda x, y: y,
    "sum_xx": lambda x, y: x * x,
    "sum_yy": lambda x, y: y * y,
    "sum_xy": lambda x, y: x * y,
}


def count_cooccurrences(
    cells: DataFrame,
    min_support: int,
    value_column: str | None = None,
    piece_length: int = CHUNK_LENGTH,
    heavy_threshold: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Return (movie_id, other_movie_id, n_common), in both directions, for pairs with ``min_support`` or more shared users.

    ``cells`` must have one row per (user_id, movie_id) and is scanned several times. If ``value_column`` is given, the
    result also includes its ``correlation`` over the shared users, which is null if either side is constant.
    """
    moments = MOMENTS if value_column else {}
    frequent_movies = (
        cells.groupBy("movie_id")
        .agg(F.count("*").alias("audience"))
        .filter(F.col("audience") >= min_support)
    )
    cells = cells.select(
        *USER_MOVIE_KEY,
        (F.col(value_column) if value_column else F.lit(1.0)).alias("x"),
    )
    cells = materialize(
        lookup_join(
            cells.filter(F.col("user_id").isNotNull()),
            materialize(frequent_movies),
            "movie_id",
        )
    )
    dictionary = _build_value_dictionary(cells) if moments else []
    n_movies = F.col("n_movies")
    n_heavy = F.zeroifnull("n_heavy")
    users, user_metrics = materialize_with_metrics(
        cells.groupBy("user_id")
        .agg(F.count("*").alias("n_movies"))
        .filter(n_movies > 1),
        products=F.zeroifnull(F.sum(n_movies * (n_movies / 2))),
    )

    # Only heavy users and users with several chunks need ``n_movies`` on their rows. It is null for all others.
    is_heavy = n_movies.isNotNull() & (n_movies >= heavy_threshold)
    active_users = materialize(users.filter(is_heavy | (n_movies > piece_length)))
    cells = lookup_join(
        cells, active_users, "user_id", "left", spread_by=USER_MOVIE_KEY
    )
    heavy_cells = materialize(cells.filter(is_heavy))
    heavy_user_counts = materialize(
        heavy_cells.groupBy("movie_id").agg(F.count("*").alias("n_heavy"))
    )

    def flag_deferred(df: DataFrame) -> DataFrame:
        df = lookup_join(
            df, heavy_user_counts, "movie_id", "left", spread_by=USER_MOVIE_KEY
        )
        return df.withColumns(
            {"n_heavy": n_heavy, "is_set_aside": is_heavy & (n_heavy < min_support)}
        )

    heavy_cells, deferred_metrics = materialize_with_metrics(
        flag_deferred(heavy_cells),
        products=F.zeroifnull(F.sum(F.when(F.col("is_set_aside"), n_movies / 2))),
    )

    n_tasks = get_task_count(cells.sparkSession)
    n_tiles = max(
        n_tasks,
        math.ceil(
            (user_metrics["products"] - deferred_metrics["products"])
            / PRODUCTS_PER_TILE
        ),
    )
    cells = flag_deferred(cells).filter(~F.col("is_set_aside"))
    if dictionary:
        cells = cells.withColumn(
            "x", (F.array_position(F.lit(dictionary), F.col("x")) - 1).cast("tinyint")
        )
    stripes = _stripes(cells, min(n_tiles, MAX_TILES), piece_length)
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in (*PAIR_KEY, "n_common")),
            *(f"{name} double" for name in moments),
        ]
    )
    pairs = (
        (stripes if moments else stripes.drop("x", "ys"))
        .repartitionById(n_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _aggregate_tile(tile, min_support, moments, dictionary), schema
        )
        .groupBy(*PAIR_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("n_common", *moments)))
    )
    if deferred_metrics["products"]:
        pairs = _add_deferred_heavy_users(materialize(pairs), heavy_cells, moments)

    measures = (
        ["n_common", _pearson_correlation().alias("correlation")]
        if moments
        else ["n_common"]
    )
    swapped = F.struct(
        F.col("other_movie_id").alias("movie_id"),
        F.col("movie_id").alias("other_movie_id"),
    )
    return pairs.filter(F.col("n_common") >= min_support).select(
        F.inline(F.array(F.struct(*PAIR_KEY), swapped)), *measures
    )


def _build_value_dictionary(cells: DataFrame) -> list[float]:
    """Return the distinct ``x`` values, or ``[]`` (no encoding) if they include null or exceed ``MAX_DICTIONARY_SIZE``."""
    values = [x for (x,) in cells.select("x").distinct().take(MAX_DICTIONARY_SIZE + 1)]
    return [] if None in values or len(values) > MAX_DICTIONARY_SIZE else values


def _stripes(cells: DataFrame, n_tiles: int, piece_length: int) -> DataFrame:
    """Pair each cell with the ids and values (``partners``, ``ys``) of the more popular movies in each of its user's chunks.

    Chunks with no such movies produce no row.
    """
    entry = F.col("entry")
    n_others = F.array_size("partners")
    n_salts = F.ceil(entry["audience"] / piece_length)
    # Within its own sorted chunk, a movie's partners are the entries after it; across chunks, popularity must be compared.
    length = F.when(F.col("others").isNull(), n_others - F.col("place") - 1).otherwise(
        F.array_size(F.filter("others", lambda other: other > entry))
    )
    return (
        _build_chunk_pairs(cells, piece_length)
        .withColumns({"partners": F.col("others.movie_id"), "ys": F.col("others.x")})
        .withColumn("others", F.when(~F.col("is_same_piece"), F.col("others")))
        .select("*", F.posexplode("entries").alias("place", "entry"))
        .withColumn("length", length)
        .filter(F.col("length") > 0)
        .select(
            hash_salt(n_tiles, "entry.movie_id", hash_salt(n_salts, "user_id")).alias(
                "tile"
            ),
            "entry.movie_id",
            "entry.x",
            F.when(n_salts > 1, entry["audience"])
            .otherwise(entry["n_heavy"])
            .alias("elsewhere"),
            *(
                F.slice(name, -F.col("length"), F.col("length")).alias(name)
                for name in ("partners", "ys")
            ),
        )
    )


def _build_chunk_pairs(cells: DataFrame, piece_length: int) -> DataFrame:
    """Return every pair (``entries``, ``others``) of a user's movie chunks, each sorted by ascending popularity.

    Each chunk pair is collected in its own group, which avoids a join and limits groups to two chunks.
    """
    n_chunks = F.coalesce(F.ceil(F.col("n_movies") / piece_length), F.lit(1))
    low = F.least("piece", "other_piece").alias("low")
    high = F.greatest("piece", "other_piece").alias("high")

    def get_chunk_entries(chunk_id: Column) -> Column:
        return F.filter("gathered", lambda entry: entry["piece"] == chunk_id)

    return (
        cells.withColumn("piece", hash_salt(n_chunks, "movie_id"))
        .withColumn("other_piece", every_share(n_chunks))
        .groupBy("user_id", low, high)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("audience", "movie_id", "x", "n_heavy", "piece")
                )
            ).alias("gathered")
        )
        .withColumn("piece", F.explode(F.array_distinct(F.array("low", "high"))))
        .select(
            "user_id",
            get_chunk_entries(F.col("piece")).alias("entries"),
            get_chunk_entries(F.col("low") + F.col("high") - F.col("piece")).alias(
                "others"
            ),
            (F.col("low") == F.col("high")).alias("is_same_piece"),
        )
    )


def _aggregate_tile(
    tile: pa.Table,
    min_support: int,
    moments: Mapping[str, Callable],
    dictionary: Sequence[float],
) -> pa.Table:
    """Aggregate by movie pair, pruning pairs that cannot reach ``min_support`` even with the users counted ``elsewhere``."""
    stripes = tile["partners"].combine_chunks()
    stripe_idx = pc.list_parent_indices(stripes).to_numpy()
    partners = stripes.flatten().dictionary_encode()
    movie_ids, first_stripe, movie_codes = np.unique(
        tile["movie_id"].to_numpy(), return_index=True, return_inverse=True
    )
    pair_codes, pair_idx, counts = np.unique(
        movie_codes[stripe_idx] << 32 | partners.indices.to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    mask = (
        counts + tile["elsewhere"].to_numpy()[first_stripe][pair_codes >> 32]
        >= min_support
    )
    movie_idx, partner_idx = np.divmod(pair_codes[mask], 2**32)
    totals = dict(
        zip(PAIR_KEY, (movie_ids[movie_idx], partners.dictionary.take(partner_idx))),
        n_common=counts[mask],
    )
    if moments:
        x, y = tile["x"].to_numpy()[stripe_idx], pc.list_flatten(tile["ys"]).to_numpy()
        if dictionary:
            x, y = np.take(dictionary, x), np.take(dictionary, y)
        totals |= {
            name: np.bincount(pair_idx, term(x, y))[mask].astype(float)
            for name, term in moments.items()
        }
    return pa.table(totals)


def _add_deferred_heavy_users(
    pairs: DataFrame, heavy_cells: DataFrame, moments: Mapping[str, Callable]
) -> DataFrame:
    """Update the totals in ``pairs`` with heavy users who have both movies, at least one of which was deferred.

    Each movie has few deferred users, so pairs are joined to those first, followed by a lookup of the other movie.
    """
    left = heavy_cells.select(*USER_MOVIE_KEY, "x", "is_set_aside")
    right = left.toDF("user_id", "other_movie_id", "y", "is_other_set_aside")
    left_deferred = lookup_join(
        pairs.select(PAIR_KEY), left.filter("is_set_aside"), "movie_id"
    )
    right_deferred = lookup_join(
        pairs.select(PAIR_KEY), right.filter("is_other_set_aside"), "other_movie_id"
    )
    users = union_by_name(
        lookup_join(
            left_deferred, right, ["user_id", "other_movie_id"], spread_by=PAIR_KEY
        ),
        lookup_join(
            right_deferred,
            left.filter(~F.col("is_set_aside")),
            USER_MOVIE_KEY,
            spread_by=PAIR_KEY,
        ),
    )
    terms = {"n_common": F.lit(1)} | {
        name: term(F.col("x"), F.col("y")) for name, term in moments.items()
    }
    return (
        union_by_name(pairs, users.withColumns(terms))
        .groupBy(*PAIR_KEY)
        .agg(*(F.sum(name).alias(name) for name in terms))
    )


def _pearson_correlation() -> Column:
    """Compute Pearson's r, or null if either side's variance is zero within floating-point rounding error."""
    n = F.col("n_common")

    def scaled_variance(side: str) -> Column:
        squares = n * F.col(f"sum_{side}{side}")
        difference = squares - F.col(f"sum_{side}") * F.col(f"sum_{side}")
        return F.when(difference > 1e-13 * squares, difference)

    return (n * F.col("sum_xy") - F.col("sum_x") * F.col("sum_y")) / F.sqrt(
        scaled_variance("x") * scaled_variance("y")
    )
