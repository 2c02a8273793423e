"""Helpers for computing expected results in DuckDB and comparing results regardless of row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmill.plans.definitions import with_shared_ctes
from tests.samples import TABLE_SCHEMAS


class SqlTables:
    """Expose the raw tables in a folder as DuckDB views."""

    def __init__(self, folder: str) -> None:
        self._connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )

    def table(self, statement: str) -> pa.Table:
        return pa.table(self._connection.sql(statement))

    def __call__(self, statement: str) -> pd.DataFrame:
        """Run a SQL statement that may also reference the shared CTEs, such as ``clean_ratings``."""
        return self.table(with_shared_ctes(statement)).to_pandas()


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def get_data_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each data file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("part-*")
    }


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_list(column.type):
        return pc.binary_join(column.cast(pa.list_(pa.string())), ",")
    if pa.types.is_large_string(column.type) or pa.types.is_string_view(column.type):
        return column.cast(pa.string())
    return column


def _sort_table(table: pa.Table) -> pa.Table:
    table = pa.table(
        {name: _normalize_column(table[name]) for name in table.column_names}
    )
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, comparing floating-point values within a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} instead of {expected.slice(mismatch_index, 1).to_pylist()}"
            )
