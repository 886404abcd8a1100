"""Tests for type coercion, cleaning rules and schema operators. The malformed text is synthetic."""

from datetime import datetime

import pytest

from riskloom.functions.sql import literal, quote_identifier
from riskloom.operators import cleaning, layout, profiling
from riskloom.operators.frames import create_local_df
from tests.support import as_arrow


def make_string_df(spark, name, values):
    return create_local_df(spark, [(value,) for value in values], f"{name} string")


def values(df):
    return as_arrow(df).column(0).to_pylist()


def test_sql_literals_and_identifiers_round_trip(spark):
    edge_cases = [
        "it's",
        "a\\b",
        "${spark.master}",
        "\\u0041",
        "x\n--y",
        "\\%",
        5e-324,
        -1e308,
        -(2**63),
        True,
        None,
    ]
    row = (
        spark.range(1)
        .selectExpr(*map(literal, edge_cases), f"1 AS {quote_identifier('a`b.c')}")
        .first()
    )
    assert list(row)[:-1] == edge_cases
    assert row["a`b.c"] == 1


def test_categories_are_trimmed_lowercased_and_corrected_per_column(spark):
    raw_values = [" WEB\xa0", "weeb", "Unknown", "\t", None, "standrd", "Mobile  App"]
    corrected = cleaning.correct_categories(
        make_string_df(spark, "channel", raw_values)
    )
    assert values(corrected) == [
        "web",
        "web",
        None,
        None,
        None,
        "standrd",
        "mobile  app",
    ]


def test_case_is_normalized_per_column(spark):
    df = create_local_df(
        spark,
        [(" Web", "us ", " Kept ")],
        "channel string, home_country string, memo string",
    )
    assert tuple(
        cleaning.normalize_case(df, ["channel"], ["home_country"]).first()
    ) == ("web", "US", " Kept ")


def test_numeric_coercion_is_stricter_than_cast(spark):
    raw_values = [" 2 ", "1E3", ".5", "1,000.5", "1d", "inf", "nan", "1e999", "0x1p3"]
    assert (
        values(cleaning.coerce_numeric(make_string_df(spark, "fee", raw_values)))
        == [2, 1000, 0.5] + [None] * 6
    )


def test_flags_are_parsed_from_strings_booleans_and_numbers(spark):
    raw_values = ["TRUE", "false", "1.0", "0", "2", "yes", None]
    assert values(
        cleaning.flags_to_int(make_string_df(spark, "new_device", raw_values))
    ) == [1, 0, 1, 0, None, None, None]
    typed_df = create_local_df(
        spark,
        [(True, 0.0), (None, 0.5)],
        "new_device boolean, location_mismatch double",
    )
    assert [tuple(row) for row in cleaning.flags_to_int(typed_df).collect()] == [
        (1, 0),
        (None, None),
    ]


def test_timestamp_error_modes(spark):
    raw_values = [
        "2024-01-01t10:00:00z",
        "2024-01-04T10:00:00+02:00",
        "2024-03-10 02:30:00",
        "2024-13-40",
        "now",
    ]
    df = make_string_df(spark, "txn_timestamp", raw_values)
    valid = [
        datetime(2024, 1, 1, 10),
        datetime(2024, 1, 4, 8),
        datetime(2024, 3, 10, 2, 30),
    ]
    assert values(cleaning.parse_timestamps(df)) == [*valid, None, None]
    assert values(cleaning.parse_timestamps(df, on_error="drop")) == valid
    assert profiling.count_invalid_timestamps(df) == 2
    with pytest.raises(Exception, match="Unreadable txn_timestamp"):
        cleaning.parse_timestamps(df, on_error="raise").collect()


def test_custom_format_and_naive_timestamps_are_parsed_as_utc(spark):
    df = make_string_df(spark, "txn_timestamp", ["31/07/2023 10:15", "2023-07-31"])
    parsed = cleaning.parse_timestamps(df, formats=["dd/MM/yyyy HH:mm"])
    assert values(parsed) == [datetime(2023, 7, 31, 10, 15), datetime(2023, 7, 31)]
    ntz_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' AS txn_timestamp")
    assert values(cleaning.parse_timestamps(ntz_df)) == [datetime(2024, 3, 10, 2, 30)]


def test_invalid_records_are_dropped_before_deduplication(spark):
    rows = [
        (3, " T1", "2024-01-02"),
        (1, "T1", "soon"),
        (2, "t1", "2024-01-01"),
        (4, "n/a", "2024-01-01"),
    ]
    raw_df = create_local_df(
        spark, rows, "row_id bigint, transaction_id string, txn_timestamp string"
    )
    assert values(cleaning.clean_export(raw_df)) == [2]


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned = cleaning.clean_export(
        spark.read.parquet(f"{odd_dir}/payments_raw.parquet")
    )
    assert sorted(cleaning.clean_export(cleaned).collect()) == sorted(cleaned.collect())


def test_one_invalid_value_prevents_numeric_promotion(spark):
    rows = [("1", " 2 ", "1e3", None), ("2", "n/a", "1d", None)]
    df = create_local_df(
        spark, rows, "customer_id string, good string, bad string, empty string"
    )
    assert [dtype for _, dtype in layout.promote_numeric(df).dtypes] == [
        "string",
        "double",
        "string",
        "string",
    ]


def test_drops_constant_columns_except_label(spark):
    rows = [(1, 1, None, 1, 0), (1, None, None, 2, 0)]
    df = create_local_df(
        spark, rows, "same int, gappy int, empty int, varied int, is_fraud int"
    )
    assert layout.drop_constant_columns(df).columns == ["varied", "is_fraud"]


def test_schema_validation_matches_exact_column_names(spark):
    df = create_local_df(spark, [], "row_id bigint, a int, C int")
    assert layout.schema_diff(df, ["a", "b", "c"]) == (["b", "c"], ["C"])
    assert layout.require_columns(df, ["a"]) is df
    with pytest.raises(ValueError, match="lacks required columns: b"):
        layout.require_columns(df, ["a", "b"])


def test_inferred_features_exclude_identifiers_and_label(spark):
    schema = "row_id bigint, device_id string, txn_timestamp timestamp, is_fraud int, x double, y boolean, z string"
    assert layout.infer_feature_columns(create_local_df(spark, [], schema)) == (
        ["x", "y"],
        ["z"],
    )


def test_sanitized_column_names_are_unique(spark):
    assert layout.make_safe_names(["a b", "a-/b", "A_B"]) == ["a_b", "a_b__2", "A_B__3"]
    assert layout.make_safe_names(["a b", "a-b", "a_b__2"]) == [
        "a_b",
        "a_b___2",
        "a_b__2",
    ]
    assert layout.sanitize_names(
        create_local_df(spark, [], "`x y` int, `x.y` int")
    ).columns == ["x_y", "x_y__2"]
