"""Helpers for running a catalog query once and sharing its result across tests."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from reelmill.plans.catalog import run_query


@dataclass(frozen=True)
class QueryOutcome:
    """A query's result table and output directory."""

    table: pa.Table
    output: Path

    @property
    def frame(self) -> pd.DataFrame:
        return self.table.to_pandas()


def parametrize_outcomes(
    *queries: str, tables: Sequence[str] = ("realistic", "odd")
) -> Callable:
    """Parametrize a test's ``outcome`` fixture over each of ``queries`` and each dataset in ``tables``."""
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, name) for query in queries for name in tables]
    )


def completed(
    spark: SparkSession, name: str, folder: str, output: Path
) -> QueryOutcome:
    return QueryOutcome(run_query(spark, name, folder, str(output)).toArrow(), output)
