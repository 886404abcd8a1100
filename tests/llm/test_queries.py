"""Tests comparing the built-in corpus queries with their DuckDB reference SQL."""

import duckdb
import pyarrow as pa
import pytest

from riskloom.llm import queries, queries_sql
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize(
    "name", ["exact_duplicate_groups", "near_duplicate_groups", "benchmark_leaks"]
)
def test_query_matches_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_rows(getattr(queries, name)(spark, input_dir), expected)
