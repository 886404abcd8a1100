"""Schema validation and column-level transformations."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskloom.columns import ID_COLUMNS, LABEL, RECORD_KEY, ROW_ID, TIMESTAMP
from riskloom.operators.cleaning import coerce_numeric, text_columns
from riskloom.operators.profiling import constant_columns, text_kinds

# Matches one or more characters that are not allowed in a feature name.
UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9_]+"

# Identifier and metadata columns, which must never be used as model features.
METADATA_COLUMNS = (
    ROW_ID,
    *RECORD_KEY,
    *ID_COLUMNS,
    TIMESTAMP,
    "split_name",
    "n_filled",
)


class SchemaDiff(NamedTuple):
    """Sorted names of missing and unexpected columns."""

    missing: list[str]
    extra: list[str]


class FeatureColumns(NamedTuple):
    """Feature column names, grouped by type."""

    numeric: list[str]
    categorical: list[str]


def schema_diff(df: DataFrame, expected: Iterable[str]) -> SchemaDiff:
    """Compare column names with ``expected``, case-sensitively. The row ID is never reported as extra."""
    actual, expected = set(df.columns), set(expected)
    return SchemaDiff(sorted(expected - actual), sorted(actual - expected - {ROW_ID}))


def require_columns(df: DataFrame, expected: Iterable[str]) -> DataFrame:
    """Return ``df``, failing fast with ``ValueError`` if an expected column is missing."""
    if missing := schema_diff(df, expected).missing:
        raise ValueError(f"The table lacks required columns: {', '.join(missing)}.")
    return df


def infer_feature_columns(df: DataFrame) -> FeatureColumns:
    """Classify columns as numeric (including boolean) or categorical, excluding metadata and the label."""
    fields = [
        field for field in df.schema if field.name not in (*METADATA_COLUMNS, LABEL)
    ]
    return FeatureColumns(
        [
            field.name
            for field in fields
            if isinstance(field.dataType, NumericType | BooleanType)
        ],
        [field.name for field in fields if isinstance(field.dataType, StringType)],
    )


def promote_numeric(
    df: DataFrame, exclude: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Cast a string column to double only if all of its values are numeric."""
    candidates = [name for name in text_columns(df) if name not in exclude]
    if not candidates:
        return df
    numeric_profiles = text_kinds(df, candidates).filter("kind = 'numeric'").collect()
    return coerce_numeric(df, [row.column_name for row in numeric_profiles])


def drop_constant_columns(
    df: DataFrame, profile_df: DataFrame | None = None
) -> DataFrame:
    """Drop constant columns, reusing a precomputed ``profile_df`` if provided."""
    profile_df = constant_columns(df) if profile_df is None else profile_df
    return df.drop(*(row.column_name for row in profile_df.filter("dropped").collect()))


def make_safe_names(names: Sequence[str]) -> list[str]:
    """Sanitize names to ASCII letters, digits and underscores, and make them case-insensitively unique.

    When names collide, the first is kept and the rest get a numeric suffix starting at 2. The separator
    is longer than any run of underscores in the names, so a suffix cannot cause a new collision.
    """
    base_names = [re.sub(UNSAFE_CHARS_PATTERN, "_", name) for name in names]
    separator = "_" + max(re.findall("_+", " ".join(base_names)), key=len, default="")
    counts, unique_names = Counter(), []
    for base in base_names:
        counts[base.lower()] += 1
        unique_names.append(
            base
            if counts[base.lower()] == 1
            else f"{base}{separator}{counts[base.lower()]}"
        )
    return unique_names


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename all columns using ``make_safe_names``."""
    return df.toDF(*make_safe_names(df.columns))
