"""Top-k per group, deterministic deduplication and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.sources.workspace import materialize, create_local_df


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark plans the filter as a group limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in sort order. Deterministic, unlike ``dropDuplicates``."""
    return top_k(df, keys, order_by, 1, "_position").drop("_position")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank_no"
) -> DataFrame:
    """Number all rows from 1 in sort order, avoiding the single-task bottleneck of an unpartitioned window.

    Rows are range-partitioned, then sorted and numbered within each partition. Per-partition row counts are
    collected to compute each partition's offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    start_ranks = accumulate((n_rows for _, n_rows, _ in stats), initial=1)
    offset_rows = [
        (partition_id, start - min_id)
        for (partition_id, _, min_id), start in zip(stats, start_ranks)
    ]
    offsets = F.broadcast(
        create_local_df(df.sparkSession, offset_rows, "_range int, _offset bigint")
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(rank_col)
    )
