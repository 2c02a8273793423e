"""A plain Parquet table with crash-safe upserts, optionally partitioned by one column."""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmill.sources import files
from reelmill.sources.workspace import (
    PARQUET_CODEC,
    materialize_with_metrics,
    scratch_scope,
    create_local_df,
)

FILE = "replaces"
NO_FILE = "none"
ROWS_PER_RANGE = 2_000_000


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as a folder that any Parquet reader can open. Concurrent writers are not supported.

    A change is staged next to the table, committed with a marker file, and then moved into place. After a crash,
    ``read`` returns either the previous state or the complete change, and the next write first publishes any
    pending commit.

    With ``clustered_by``, writes are range-partitioned on those columns, so updates to nearby keys touch few files.
    Columns after the first split up heavily skewed values.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str | None = None
    clustered_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table, including staged files that an interrupted commit has not yet published."""
        if not (pending := self._pending()):
            return self._scan(self.path)
        staged_path, replaced_partition = pending
        replaced_files = set(files.list_data_files(self.spark, staged_path))
        unchanged_files = [
            f"{self.path}/{name}"
            for name in files.list_data_files(self.spark, self.path)
            if name not in replaced_files
            and name.partition("/")[0] != replaced_partition
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return (
            self._scan(staged_path).unionByName(reader.parquet(*unchanged_files))
            if unchanged_files
            else self._scan(staged_path)
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        table_exists = self._pending() or files.exists(self.spark, self.path)
        return (
            self.read()
            if table_exists
            else create_local_df(self.spark, [], self.schema)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._publish()
        self._write(df, self.path, self._folders)

    def overwrite_reduced(
        self, df: DataFrame, n_rows: int, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the table with ``reduce_fn(df)`` using a single shuffle.

        ``reduce_fn`` must group by ``clustered_by``, and ``n_rows`` is the approximate input row count. The input is
        range-partitioned first, so each task aggregates the partition it writes.
        """
        self._publish()
        n_partitions = math.ceil(n_rows / ROWS_PER_RANGE)
        partition_args = (
            [n_partitions]
            if n_partitions > self.spark.sparkContext.defaultParallelism
            else []
        )
        self._write_as_dealt(
            reduce_fn(df.repartitionByRange(*partition_args, *self.clustered_by)),
            self.path,
            self._folders,
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` via staging. Spark's append mode would also commit files left behind by a killed append."""
        self._publish()
        self._change(df.withColumn(FILE, F.lit(NO_FILE)))

    def replace_partition(self, value: int, df: DataFrame) -> None:
        """Overwrite one partition with its rows from ``df``, even if there are none. Other partitions are untouched."""
        self._publish()
        partition_df = df.filter(F.col(self.partition_column) == value)
        self._change(
            partition_df.withColumn(FILE, F.lit(NO_FILE)),
            f"{self.partition_column}={value}",
        )

    def merge(
        self, changes: DataFrame, keys: Sequence[str], precedence: Column
    ) -> None:
        """Upsert ``changes``, one row per key. An existing row is replaced only by one whose ``precedence`` sorts first.

        Only affected partitions are read, and only files containing updated rows are rewritten, once each. New keys
        are inserted into new files. The merge is idempotent: repeating it writes nothing.
        """
        self._publish()
        files.make_folder(self.spark, self.path)
        keys, existing_precedence = list(keys), F.col("_stored")
        cluster_key = next(
            (F.col(name) for name in self.clustered_by if name in keys), F.lit(0)
        )
        with scratch_scope(self.spark):
            changes, change_metrics = materialize_with_metrics(
                changes,
                partitions=F.collect_set(self._partition),
                lowest=F.min(cluster_key),
                highest=F.max(cluster_key),
            )
            existing_df = self._scan(self.path).filter(
                self._is_in(change_metrics["partitions"])
            )
            existing_df = existing_df.withColumns(
                {
                    FILE: F.col("_metadata.file_name"),
                    "_path": F.col("_metadata.file_path"),
                }
            )
            pruned_df = existing_df.filter(
                cluster_key.between(change_metrics["lowest"], change_metrics["highest"])
            )
            matched_df = pruned_df.join(changes, keys, "left_semi").select(
                *keys, FILE, "_path", precedence.alias("_stored")
            )
            upserts_df, upsert_metrics = materialize_with_metrics(
                changes.join(matched_df, keys, "left").filter(
                    existing_precedence.isNull() | (precedence < existing_precedence)
                ),
                n_rows=F.count("*"),
                corrected_files=F.collect_set("_path"),
            )
            if upsert_metrics["n_rows"]:
                unchanged_df = existing_df.filter(
                    F.col("_path").isin(upsert_metrics["corrected_files"])
                ).join(upserts_df, keys, "left_anti")
                self._change(
                    unchanged_df.unionByName(upserts_df.drop("_stored"))
                    .drop("_path")
                    .fillna(NO_FILE, [FILE])
                )

    @property
    def _folders(self) -> list[str]:
        return [self.partition_column] if self.partition_column else []

    @property
    def _partition(self) -> Column:
        """The partition value, wrapped in a struct so ``collect_set`` keeps nulls. Constant for unpartitioned tables."""
        return F.struct(
            (F.col(self.partition_column) if self.partition_column else F.lit(0)).alias(
                "value"
            )
        )

    def _is_in(self, partitions: Sequence[Row]) -> Column:
        value = self._partition["value"]
        non_null_values = [row.value for row in partitions if row.value is not None]
        return F.when(value.isNull(), len(non_null_values) < len(partitions)).otherwise(
            value.isin(non_null_values)
        )

    @property
    def _staging(self) -> str:
        return f"{self.path.rstrip('/')}.staging"

    def _change(self, df: DataFrame, replaced_partition: str | None = None) -> None:
        """Stage and publish ``df``. Rows whose ``FILE`` column names an existing file replace that file."""
        commit_id = uuid.uuid4().hex
        write_path = f"{self._staging}/{commit_id}/written"
        staged_path = f"{self._staging}/{commit_id}/named"
        self._write(df, write_path, [*self._folders, FILE])
        files.make_folder(self.spark, staged_path)
        replaced_files = set()
        for source in files.list_data_files(self.spark, write_path):
            *partition_dirs, replaces_dir, _ = source.split("/")
            old_name = replaces_dir.partition("=")[2]
            is_replacement = (
                old_name != NO_FILE
                and (*partition_dirs, old_name) not in replaced_files
            )
            replaced_files.add((*partition_dirs, old_name))
            target = "/".join(
                [
                    staged_path,
                    *partition_dirs,
                    old_name if is_replacement else f"part-{uuid.uuid4().hex}.parquet",
                ]
            )
            files.replace(self.spark, f"{write_path}/{source}", target)
        files.write_text(
            self.spark,
            f"{self._staging}/unpublished",
            json.dumps([f"{commit_id}/named", replaced_partition]),
        )
        self._publish()
        file_system, commit_path = files.resolve_path(
            self.spark, f"{self._staging}/{commit_id}"
        )
        file_system.delete(commit_path, True)

    def _pending(self) -> tuple[str, str | None] | None:
        """Return the pending commit's staged path and the partition it overwrites (if any), or None if none is pending."""
        if not (marker := files.read_text(self.spark, f"{self._staging}/unpublished")):
            return None
        relative_path, replaced_partition = json.loads(marker)
        return f"{self._staging}/{relative_path}", replaced_partition

    def _publish(self) -> None:
        if not (pending := self._pending()):
            return
        staged_path, replaced_partition = pending
        if replaced_partition:
            self._write(
                self._scan(staged_path).drop(self.partition_column),
                f"{self.path}/{replaced_partition}",
                [],
            )
        else:
            for name in files.list_data_files(self.spark, staged_path):
                files.replace(
                    self.spark, f"{staged_path}/{name}", f"{self.path}/{name}"
                )
        files.write_text(self.spark, f"{self._staging}/unpublished", "")

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _write(self, df: DataFrame, path: str, partition_cols: list[str]) -> None:
        """Write ``df``. Either shuffle coalesces small partitions into few files and splits large ones across tasks."""
        if self.clustered_by:
            df = df.repartitionByRange(*partition_cols, *self.clustered_by)
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        self._write_as_dealt(df, path, partition_cols)

    @staticmethod
    def _write_as_dealt(df: DataFrame, path: str, partition_cols: list[str]) -> None:
        writer = df.write.options(
            partitionOverwriteMode="static", compression=PARQUET_CODEC
        )
        writer.parquet(path, "overwrite", partition_cols or None)
