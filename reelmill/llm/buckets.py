"""Helpers for pairwise comparisons within buckets whose sizes may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import every_share, lookup_join, hash_salt
from reelmill.sources.workspace import materialize, materialize_with_metrics

BROADCAST_IDS = 1_000_000


def assign_tiles(
    df: DataFrame, bucket: Sequence[str], id_column: str, rows_per_side: int
) -> DataFrame:
    """Add a ``tile`` column so that each left/right pair of rows in a bucket shares exactly one tile.

    ``is_left`` identifies the side. Both sides are salted by ``id_column`` into groups of about ``rows_per_side``,
    and each row is replicated once per salt of the other side. Buckets with only one side are dropped.
    """
    is_left = F.col("is_left")
    n_left_salts = F.col("_left_shares")
    n_right_salts = F.col("_right_shares")
    salt_counts = df.groupBy(*bucket).agg(
        F.ceil(F.count_if(is_left) / rows_per_side).alias("_left_shares"),
        F.ceil(F.count_if(~is_left) / rows_per_side).alias("_right_shares"),
    )
    replicated = lookup_join(
        df,
        materialize(salt_counts.filter(n_left_salts * n_right_salts > 0)),
        bucket,
        spread_by=[id_column],
    )
    replicated = replicated.withColumn(
        "_other", every_share(F.when(is_left, n_right_salts).otherwise(n_left_salts))
    )
    left_salt = F.when(is_left, hash_salt(n_left_salts, id_column)).otherwise(
        F.col("_other")
    )
    right_salt = F.when(is_left, F.col("_other")).otherwise(
        hash_salt(n_right_salts, id_column)
    )
    return replicated.select(
        *df.columns, (left_salt * n_right_salts + right_salt).alias("tile")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the ``docs`` whose doc_id is in ``ids``, or exclude them when ``how`` is "left_anti".

    Up to ``BROADCAST_IDS`` ids are broadcast to avoid shuffling the document text; larger sets use a regular join.
    """
    ids, metrics = materialize_with_metrics(ids.distinct(), rows=F.count("*"))
    if metrics["rows"] <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.alias("docs").join(
        ids.alias("ids"), F.col("docs.doc_id") == F.col("ids.doc_id"), how
    )
