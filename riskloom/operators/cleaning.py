"""Cast raw payment strings to typed values and drop invalid rows.

Operators with a default column list skip missing columns and pass all other columns through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from riskloom.columns import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    KEY_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    ROW_ID,
    TIMESTAMP,
)
from riskloom.functions import cells
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.sql import literal, names, quote_identifier
from riskloom.operators.frames import (
    aggregate,
    with_columns_no_pushdown,
    select,
    with_columns,
)


def text_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the names of the string columns in ``df``, optionally restricted to ``subset``."""
    candidates = set(df.columns if subset is None else subset)
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name in candidates
    ]


def _map_text(
    df: DataFrame, subset: Iterable[str] | None, transform: Callable[[str], str]
) -> DataFrame:
    return with_columns(
        df,
        {name: transform(quote_identifier(name)) for name in text_columns(df, subset)},
    )


def normalize_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim and lowercase string columns."""
    return _map_text(df, columns, cells.normalize_text)


def nullify_sentinels(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    markers: Sequence[str] = cells.MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers in string columns with null."""
    return _map_text(df, columns, lambda expr: cells.nullify_markers(expr, markers))


def clean_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Normalize string columns and replace missing-value markers with null."""
    return nullify_sentinels(normalize_strings(df, columns), columns)


def normalize_case(
    df: DataFrame, lower: Sequence[str] = (), upper: Sequence[str] = ()
) -> DataFrame:
    """Trim the given columns and convert them to lowercase or uppercase for reporting."""
    lowercased_df = normalize_strings(df, lower)
    return _map_text(
        lowercased_df, upper, lambda expr: f"upper({cells.trim_whitespace(expr)})"
    )


def apply_value_corrections(
    df: DataFrame, corrections: Mapping[str, Mapping[str, str]] = cells.TYPO_CORRECTIONS
) -> DataFrame:
    """Replace exact-match values using a per-column mapping of corrections."""
    target_columns = text_columns(df, corrections)
    return with_columns(
        df,
        {
            c: cells.replace_values(quote_identifier(c), corrections[c])
            for c in target_columns
        },
    )


def correct_categories(df: DataFrame) -> DataFrame:
    """Clean the categorical columns and correct known typos."""
    return apply_value_corrections(clean_text(df, CATEGORICAL_COLUMNS))


def _cast_number(column: str, is_text: bool) -> str:
    return cells.parse_number(column) if is_text else finite_or_null(column)


def _cast_flag(column: str, is_text: bool) -> str:
    return (
        cells.parse_flag(column)
        if is_text
        else f"IF(double({column}) IN (0, 1), int({column}), NULL)"
    )


def _cast_timestamp(column: str, is_text: bool, formats: Sequence[str] = ()) -> str:
    if is_text:
        return cells.parse_timestamp(column, formats)
    # Dates and timezone-naive timestamps are interpreted as UTC.
    utc_expr = f"timestamp(string(CAST({column} AS TIMESTAMP_NTZ)) || 'Z')"
    return f"IF(typeof({column}) = 'timestamp', timestamp({column}), {utc_expr})"


def _clean_text(column: str, is_text: bool) -> str:
    return cells.nullify_markers(column) if is_text else column


_PAYMENT_CAST_RULES = {
    **dict.fromkeys(NUMERIC_COLUMNS, _cast_number),
    **dict.fromkeys((*FLAG_COLUMNS, LABEL), _cast_flag),
}


def _apply_cast_rules(
    df: DataFrame, rules: Mapping[str, Callable[[str, bool], str]]
) -> DataFrame:
    cast_exprs = {
        name: rules[name](quote_identifier(name), dtype == "string")
        for name, dtype in df.dtypes
        if name in rules
    }
    return with_columns(normalize_strings(df, cast_exprs), cast_exprs)


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Cast columns to double, replacing unparseable and non-finite values with null."""
    return _apply_cast_rules(df, dict.fromkeys(columns, _cast_number))


def flags_to_int(df: DataFrame, columns: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Cast string, boolean or numeric flags to 1, 0 or null."""
    return _apply_cast_rules(df, dict.fromkeys(columns, _cast_flag))


def cast_payment_columns(
    df: DataFrame, skip: Sequence[str] = (), timestamp_formats: Sequence[str] = ()
) -> DataFrame:
    """Cast payment columns to their target types and clean all other string columns. No rows are dropped.

    ``timestamp_formats`` are Spark datetime patterns to try, in order, on timestamps that are not ISO 8601.
    """
    cast_rules = _PAYMENT_CAST_RULES | {
        TIMESTAMP: partial(_cast_timestamp, formats=timestamp_formats)
    }
    return _apply_cast_rules(
        df,
        {
            name: cast_rules.get(name, _clean_text)
            for name in df.columns
            if name not in skip
        },
    )


def parse_timestamps(
    df: DataFrame,
    column: str = TIMESTAMP,
    on_error: Literal["null", "drop", "raise"] = "null",
    formats: Sequence[str] = (),
) -> DataFrame:
    """Parse each value of a column as a timestamp.

    ``on_error`` controls how missing or unparseable values are handled: set to null, drop the row or fail the job.
    """
    if on_error not in ("null", "drop", "raise"):
        raise ValueError(
            f"on_error must be 'null', 'drop' or 'raise', not {on_error!r}."
        )
    parse_expr = _cast_timestamp(
        quote_identifier(column), column in text_columns(df), formats
    )
    if on_error == "raise":
        message = f"concat_ws(': ', {literal(f'Unreadable {column}')}, string({quote_identifier(column)}))"
        parse_expr = f"coalesce({parse_expr}, raise_error({message}))"
    parsed_df = select(
        with_columns_no_pushdown(normalize_strings(df, [column]), {column: parse_expr}),
        df.columns,
    )
    return drop_missing_keys(parsed_df, [column]) if on_error == "drop" else parsed_df


def cast_key_columns(df: DataFrame, timestamp_formats: Sequence[str] = ()) -> DataFrame:
    """Cast only the transaction ID and timestamp, which determine whether a row is valid."""
    typed_df = cast_payment_columns(
        df, [name for name in df.columns if name not in KEY_COLUMNS], timestamp_formats
    )
    return with_columns_no_pushdown(
        typed_df, {key: quote_identifier(key) for key in KEY_COLUMNS}
    )


def drop_missing_keys(df: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    conditions = [
        f"{quote_identifier(name)} IS NOT NULL"
        for name in columns
        if name in df.columns
    ]
    return df.filter(" AND ".join(conditions)) if conditions else df


def get_valid_payments(
    df: DataFrame, timestamp_formats: Sequence[str] = ()
) -> DataFrame:
    """Return typed rows that have a transaction ID and a valid timestamp, without deduplicating."""
    return select(
        cast_payment_columns(
            drop_missing_keys(cast_key_columns(df, timestamp_formats)), skip=KEY_COLUMNS
        ),
        df.columns,
    )


def dedupe_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (ROW_ID,),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``, optionally adding the key's row count.

    Uses an aggregation instead of a window: each task keeps one candidate per key before the
    shuffle, so heavily duplicated keys do not cause skew. Supports streaming DataFrames.
    """
    value_columns = [name for name in df.columns if name not in keys]
    count_agg = {count_as: "count(*)"} if count_as else {}
    first_row_agg = {
        "_first": f"min_by(struct({names(value_columns)}), struct({names(order_by)}))"
    }
    select_exprs = [
        quote_identifier(name) if name in keys else f"_first.{quote_identifier(name)}"
        for name in df.columns
    ]
    return aggregate(df, keys, first_row_agg | count_agg).selectExpr(
        *select_exprs, *map(quote_identifier, count_agg)
    )


def clean_export(raw_df: DataFrame) -> DataFrame:
    """Cast and deduplicate a raw export, keeping each transaction's first row with a valid timestamp.

    Invalid rows are dropped before deduplication, so a malformed first attempt never replaces a valid retry.
    """
    return select(deduplicate_valid_payments(cast_key_columns(raw_df)), raw_df.columns)


def deduplicate_valid_payments(df: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate and cast non-key columns. Expects the output of ``cast_key_columns``."""
    return cast_payment_columns(
        dedupe_first(drop_missing_keys(df), ["transaction_id"]), skip=KEY_COLUMNS
    )
