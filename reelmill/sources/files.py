"""Hadoop FileSystem helpers for marker files and listings on HDFS, object stores or local disk."""

from collections.abc import Iterable
from contextlib import closing
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession


@lru_cache(maxsize=8)
def _get_hadoop_classes(spark: SparkSession) -> dict[str, Any]:
    """Return Hadoop classes by name. Cached because each lookup is a round trip to the JVM."""
    names = "Path", "FileContext", "Options$Rename"
    return {name: getattr(spark._jvm, f"org.apache.hadoop.fs.{name}") for name in names}


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_classes(spark)["Path"](path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List the data files in ``folder`` and its partition folders, as paths relative to ``folder``."""
    data_files = []
    for name in list_names(spark, folder):
        if "=" in name:
            data_files += [
                f"{name}/{child}"
                for child in list_data_files(spark, f"{folder}/{name}")
            ]
        elif not name.startswith(("_", ".")):
            data_files.append(name)
    return data_files


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = resolve_path(spark, source)
    if not file_system.rename(source_path, resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename the file ``source`` to ``target`` in a single operation, overwriting ``target`` if it exists."""
    hadoop, (file_system, target_path) = _get_hadoop_classes(spark), resolve_path(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop["Options$Rename"], 1)
    options[0] = hadoop["Options$Rename"].OVERWRITE
    context = hadoop["FileContext"].getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(hadoop["Path"](source), target_path, options)


def concatenate(spark: SparkSession, sources: Iterable[str], target: str) -> None:
    """Concatenate the files in ``sources`` into ``target``, streaming through a fixed-size buffer."""
    target_fs, target_path = resolve_path(spark, target)
    with closing(target_fs.create(target_path, True)) as output:
        for source in sources:
            source_fs, source_path = resolve_path(spark, source)
            with closing(source_fs.open(source_path)) as stream:
                stream.transferTo(output)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
