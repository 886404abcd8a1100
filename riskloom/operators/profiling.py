"""Data quality metrics. The number of passes over the data is independent of the column count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import (
    CATEGORICAL_COLUMNS,
    KEY_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    PAYMENT_COLUMNS,
    ROW_ID,
    TIMESTAMP,
)
from riskloom.functions import cells
from riskloom.functions.sql import literal, quote_identifier, string_array_literal
from riskloom.operators import cleaning
from riskloom.operators.features import SKETCH_LG_K
from riskloom.operators.frames import (
    aggregate,
    create_local_df,
    aggregate_per_column,
    select,
    unpivot,
    with_columns,
)

# Aggregates over cleaned text in column ``value``, and the column type inferred from them.
TEXT_KIND_COUNTS = {
    "n_values": "count(value)",
    "n_not_numeric": f"count(value) - count({cells.parse_number('value')})",
    "n_boolean": "count_if(value IN ('true', 'false'))",
}
TEXT_KIND = """
    CASE WHEN n_values = 0 THEN 'empty' WHEN n_not_numeric = 0 THEN 'numeric'
         WHEN n_boolean = n_values THEN 'boolean' ELSE 'text' END"""

INVALID_KEY_COUNTS = {
    "rows_in": "count(*)",
    "invalid_timestamps": f"count_if({TIMESTAMP} IS NULL)",
    "missing_keys": f"count_if({TIMESTAMP} IS NOT NULL AND transaction_id IS NULL)",
}


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the row id."""
    return [name for name in df.columns if name != ROW_ID]


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns`` and the total null count ``n_missing``."""
    null_count_exprs = ", ".join(
        f"count_if({quote_identifier(name)} IS NULL)" for name in df.columns
    )
    counts_df = df.selectExpr(
        "count(*) AS n_rows", f"array({null_count_exprs}) AS nulls"
    )
    n_missing = "aggregate(nulls, 0L, (total, n) -> total + n)"
    return select(
        counts_df, ["n_rows"], n_columns=str(len(df.columns)), n_missing=n_missing
    )


def count_invalid_timestamps(df: DataFrame, column: str = TIMESTAMP) -> int:
    """Count the values in a column that are missing or cannot be parsed as timestamps."""
    parsed_df = cleaning.parse_timestamps(select(df, [column]), column)
    return parsed_df.filter(f"{quote_identifier(column)} IS NULL").count()


def count_invalid_keys(raw_df: DataFrame) -> DataFrame:
    """Return one row counting input rows, invalid timestamps, and missing ids among the remaining rows."""
    return aggregate(
        cleaning.cast_key_columns(select(raw_df, KEY_COLUMNS)), [], INVALID_KEY_COUNTS
    )


def cleaning_audit(raw_df: DataFrame) -> DataFrame:
    """Reconcile an export's row counts in one row, attributing each dropped row to the first rule it fails."""
    output_count_agg = {
        "rows_out": f"count(DISTINCT IF({TIMESTAMP} IS NULL, NULL, transaction_id))"
    }
    counts_df = aggregate(
        cleaning.cast_key_columns(select(raw_df, KEY_COLUMNS)),
        [],
        INVALID_KEY_COUNTS | output_count_agg,
    )
    duplicates = "rows_in - invalid_timestamps - missing_keys - rows_out"
    return select(
        counts_df, INVALID_KEY_COUNTS, duplicates=duplicates, rows_out="rows_out"
    )


def duplicate_transactions(raw_df: DataFrame) -> DataFrame:
    """Report an export's duplicated transactions and their number of distinct versions after casting."""
    valid_df = cleaning.get_valid_payments(select(raw_df, [ROW_ID, *PAYMENT_COLUMNS]))
    versions_df = aggregate(
        valid_df,
        PAYMENT_COLUMNS,
        {"low": "min(row_id)", "high": "max(row_id)", "copies": "count(*)"},
    )
    agg_exprs = {
        "first_row_id": "min(low)",
        "last_row_id": "max(high)",
        "n_duplicates": "sum(copies) - 1",
        "n_versions": "count(*)",
    }
    return aggregate(versions_df, ["transaction_id"], agg_exprs).filter(
        "n_duplicates > 0"
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Report nulls per column, ranked by descending count, and whether the table is free of nulls."""
    null_counts_df = aggregate_per_column(
        df,
        data_columns(df),
        missing_count=lambda column: f"count_if({column} IS NULL)",
        missing_percent=lambda column: f"try_divide(100D * count_if({column} IS NULL), count(*))",
    )
    window_exprs = {
        "worst_rank": "row_number() OVER (ORDER BY missing_count DESC, column_name)",
        "total_missing": "sum(missing_count) OVER ()",
        "ready": "sum(missing_count) OVER () = 0",
    }
    return with_columns(null_counts_df, window_exprs)


def type_anomalies(
    raw_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Report missing, valid and invalid counts and the most frequent invalid value per expected numeric column."""
    text_df = select(
        raw_df, [], **{name: f"string({quote_identifier(name)})" for name in columns}
    )
    cleaned_df = cleaning.clean_text(unpivot(text_df, columns), ["value"])
    validated_df = with_columns(
        cleaned_df, {"valid": f"{cells.parse_number('value')} IS NOT NULL"}
    )
    results_df = select(
        validated_df, ["column_name", "valid"], offence="IF(valid, NULL, value)"
    )
    counts_df = aggregate(results_df, results_df.columns, {"n": "count(*)"})
    placeholder_df = create_local_df(
        raw_df.sparkSession,
        [(name, True, None, 0) for name in columns],
        counts_df.schema,
    )
    agg_exprs = {
        "n_missing": "sum(IF(NOT valid AND offence IS NULL, n, 0))",
        "n_valid": "sum(IF(valid, n, 0))",
        "n_invalid": "sum(IF(offence IS NULL, 0, n))",
        "commonest_invalid": "min_by(offence, struct(-n, offence)) FILTER (WHERE offence IS NOT NULL)",
    }
    return aggregate(counts_df.union(placeholder_df), ["column_name"], agg_exprs)


def constant_columns(
    df: DataFrame, protected_cols: Sequence[str] = (TIMESTAMP, LABEL)
) -> DataFrame:
    """Flag columns with at most one distinct non-null value, and which of those can be dropped."""
    profile_df = aggregate_per_column(
        df,
        data_columns(df),
        n_known=lambda column: f"count({column})",
        is_constant=lambda column: f"min({column}) <=> max({column})",
    )
    is_protected = (
        f"array_contains({string_array_literal(protected_cols)}, column_name)"
    )
    return with_columns(profile_df, {"dropped": f"is_constant AND NOT {is_protected}"})


def category_spellings(
    raw_df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """List each distinct raw category value with its value after cleaning and typo correction."""
    raw_values_df = unpivot(raw_df, columns, value="raw_value").filter(
        "raw_value IS NOT NULL"
    )
    counts_df = aggregate(raw_values_df, raw_values_df.columns, {"n_rows": "count(*)"})
    cleaned_df = cleaning.clean_text(
        with_columns(counts_df, {"cleaned": "raw_value"}), ["cleaned"]
    )
    when_clauses = " ".join(
        f"WHEN {literal(column)} THEN {cells.replace_values('cleaned', typos)}"
        for column, typos in cells.TYPO_CORRECTIONS.items()
    )
    corrected_expr = f"CASE column_name {when_clauses} ELSE cleaned END"
    return select(
        cleaned_df,
        raw_values_df.columns,
        corrected_value=corrected_expr,
        typo_fixed=f"NOT ({corrected_expr} <=> cleaned)",
        n_rows="n_rows",
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each text column."""
    return aggregate_per_column(
        df,
        cleaning.text_columns(df),
        n_values=lambda column: f"count({column})",
        approx_distinct=lambda column: f"hll_sketch_estimate(hll_sketch_agg({column}, {SKETCH_LG_K}))",
    )


def text_kinds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer each text column's type: empty, numeric or boolean if all non-null values are, else text."""
    cleaned_df = cleaning.clean_text(unpivot(df, columns), ["value"])
    placeholder_df = create_local_df(
        df.sparkSession, [(name, None) for name in columns], cleaned_df.schema
    )
    counts_df = aggregate(
        cleaned_df.union(placeholder_df), ["column_name"], TEXT_KIND_COUNTS
    )
    return select(
        counts_df,
        ["column_name"],
        kind=TEXT_KIND,
        n_values="n_values",
        n_not_numeric="n_not_numeric",
    )
