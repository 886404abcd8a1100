"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.numbers import is_finite
from riskloom.functions.sql import (
    alias_expressions,
    literal,
    quote_identifier,
    rows,
    string_array_literal,
)

# Limit task size: chained window functions buffer a sorted copy of the partition for each sort order.
SORTED_ROWS_PER_TASK = 125_000
SORTED_BYTES_PER_TASK = 32 << 20
# Fixed bytes per field in a buffered row, and estimated extra bytes per string field.
_VALUE_BYTES, _TEXT_BYTES = 8, 24


def select(df: DataFrame, columns: Iterable[str], /, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by the aliased SQL ``expressions``."""
    return df.selectExpr(
        *map(quote_identifier, columns), *alias_expressions(expressions)
    )


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """``withColumns`` for SQL expression strings: replace existing columns in place and append new ones."""
    if not expressions:
        return df
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *alias_expressions(expressions))
    return df.selectExpr(
        *alias_expressions(
            {**{name: quote_identifier(name) for name in df.columns}, **expressions}
        )
    )


def with_columns_no_pushdown(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Like ``with_columns``, but block predicate pushdown. Use for expensive expressions that are then filtered on.

    Pushdown inlines the projected expressions into the filter, so a parser would run once per
    reference. A single-row generator prevents this. The computed columns come last in the output.
    """
    passthrough_columns = [
        quote_identifier(name) for name in df.columns if name not in expressions
    ]
    return df.selectExpr(*passthrough_columns, f"inline({rows([expressions])})")


def aggregate(
    df: DataFrame, by: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """``groupBy(by).agg(...)`` for SQL expression strings."""
    return df.groupBy(*map(quote_identifier, by)).agg(
        *map(F.expr, alias_expressions(expressions))
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **statistics: Callable[[str], str]
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass, even if ``df`` is empty."""
    profile_expr = rows(
        {"column_name": literal(column)}
        | {
            name: statistic(quote_identifier(column))
            for name, statistic in statistics.items()
        }
        for column in columns
    )
    return df.selectExpr(f"{profile_expr} AS profile").selectExpr("inline(profile)")


def unpivot(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` to long format, so that a single aggregation can cover all of them."""
    return select(df, [*id_columns, *columns]).unpivot(
        [*map(quote_identifier, id_columns)], None, name, value
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``(*id_columns, column_name, value)``, keeping only finite values.

    Exploding an array compiles to one short loop, whereas ``unpivot`` generates code per column.
    """
    cast_exprs = ", ".join(f"double({quote_identifier(column)})" for column in columns)
    exploded_df = df.selectExpr(
        *map(quote_identifier, id_columns),
        f"posexplode(CAST(array({cast_exprs}) AS ARRAY<DOUBLE>)) AS (_at, value)",
    )
    return select(
        exploded_df.filter(is_finite("value")),
        id_columns,
        column_name=f"{string_array_literal(columns)}[_at]",
        value="value",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, records: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs neither a Spark job nor a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [record[i] for record in records]
        for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has too few partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], n_rows: int, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows`` and row size.

    If the data fits in a single task, the session's shuffle settings determine the partition count.
    """
    repartition = df.repartitionByRange if in_ranges else df.repartition
    row_bytes = sum(
        _VALUE_BYTES + _TEXT_BYTES * (dtype == "string") for _, dtype in df.dtypes
    )
    rows_per_task = min(SORTED_ROWS_PER_TASK, SORTED_BYTES_PER_TASK / row_bytes)
    if n_rows <= rows_per_task:
        return repartition(*map(quote_identifier, keys))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return repartition(
        parallelism * math.ceil(n_rows / (parallelism * rows_per_task)),
        *map(quote_identifier, keys),
    )
