"""Helpers for comparing query results and running the queries' DuckDB SQL equivalents."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row

TABLES = ("payments", "payments_raw", "uploads", "data_dictionary", "saved_models")


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def runs(query: Callable, *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test so it receives the query's ``result`` and input ``folder`` for each dataset."""
    return pytest.mark.parametrize(
        "query, tables", [(query, name) for name in datasets], ids=datasets
    )


def run_sql(statement: str, input_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with the tables in ``input_dir`` registered as views."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for table in TABLES:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a Spark or DuckDB result to Arrow with nullable columns and timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def as_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a query result to a pandas DataFrame."""
    return as_arrow(result).to_pandas()


def as_rows(result: pa.Table) -> list[Row]:
    """Convert an Arrow table to a list of Spark rows."""
    return [Row(**record) for record in result.to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas, null counts and rows match, ignoring row order and comparing doubles to nine digits."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert actual.schema == expected.schema, (
        set(actual.schema) ^ set(expected.schema) or "column order"
    )
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    pd.testing.assert_frame_equal(
        actual.to_pandas(), expected.to_pandas(), rtol=1e-9, atol=1e-12
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]


def read_report_table(report_dir: Path, sep: str = ",") -> pd.DataFrame:
    """Read a delimited report. The directory must contain exactly one part file."""
    (part_file,) = report_dir.glob("part-*")
    return pd.read_csv(part_file, sep=sep, keep_default_na=False, na_values=[""])
