"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import layers, models, reports, streams, updates

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (layers, updates, reports, models, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def stores_tables(name: str) -> bool:
    return "output" in inspect.signature(QUERIES[name]).parameters


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the named query and return its result. ``output`` is passed only to queries that write tables."""
    return QUERIES[name](
        spark, data_dir, **({"output": output} if stores_tables(name) else {})
    )
