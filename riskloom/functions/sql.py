"""Helpers for safely embedding identifiers and literals in Spark SQL strings.

This library builds expressions as SQL strings because jobs apply them to dozens of columns at once:
a string reaches the JVM in one call, whereas ``Column`` objects need several calls per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

SqlValue = str | int | float | bool | None


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Format column names as comma-separated quoted identifiers."""
    return ", ".join(map(quote_identifier, columns))


def literal(value: SqlValue) -> str:
    """Format a Python value as a SQL literal. Floats keep full precision and strings are escaped."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    # Spark expands ${...} before parsing, so the dollar sign is escaped too.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def format_literals(values: Iterable[SqlValue]) -> str:
    """Format values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def string_array_literal(values: Iterable[str]) -> str:
    """Build an array literal that has type ``ARRAY<STRING>`` even when empty."""
    return f"CAST(array({format_literals(values)}) AS ARRAY<STRING>)"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build select-list items from a mapping of output names to expressions."""
    return [
        sql if sql == quote_identifier(name) else f"{sql} AS {quote_identifier(name)}"
        for name, sql in expressions.items()
    ]


def rows(records: Iterable[Mapping[str, str]]) -> str:
    """Build an array with one struct per record, for use with ``inline``."""
    return f"array({', '.join(named_struct(record) for record in records)})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"struct({', '.join(alias_expressions(fields))})"


def over_clause(partition_cols: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_by = f"PARTITION BY {names(partition_cols)} " if partition_cols else ""
    return f"OVER ({partition_by}ORDER BY {order_by} {frame})"
