"""Calendar, amount and behaviour features for typed payments."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from riskloom.columns import (
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    ROW_ID,
    TIMESTAMP,
    existing_columns,
)
from riskloom.functions.clock import utc_date, utc_hour
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.sql import literal, over_clause
from riskloom.operators.cleaning import correct_categories, flags_to_int
from riskloom.operators.frames import aggregate, select, with_columns
from riskloom.operators.trailing import (
    TrailingAggregate,
    with_trailing_aggregates,
    prune_history,
)
from riskloom.operators.trailing_by_file import with_trailing_by_file
from riskloom.workspace import materialize

DAY = timedelta(hours=24)
WEEK = timedelta(days=7)
MONTH = timedelta(days=30)

# All calendar features use UTC. Weeks start on Monday (0).
CALENDAR_FEATURES = {
    "txn_hour": utc_hour(TIMESTAMP),
    "txn_day_of_week": f"weekday({utc_date(TIMESTAMP)})",
    "txn_day": f"day({utc_date(TIMESTAMP)})",
    "txn_month": f"month({utc_date(TIMESTAMP)})",
    "is_weekend": f"int(weekday({utc_date(TIMESTAMP)}) >= 5)",
}
CALENDAR_PARTS = ("txn_hour", "txn_day_of_week", "txn_day", "txn_month")
LIGHT_CALENDAR_PARTS = ("txn_hour", "txn_day_of_week", "txn_month")

# Added to the amount so that the fee ratio is defined for zero-amount payments.
AMOUNT_OFFSET = 1e-6
AMOUNT_FEATURES = {
    "fee_pct": finite_or_null(
        f"try_divide(fee, {finite_or_null('amount_usd')} + {literal(AMOUNT_OFFSET)})"
    ),
    "log_amount": finite_or_null("log1p(amount_usd)"),
}

VELOCITY_AGGREGATES = (
    TrailingAggregate("txn_count_24h", "count", DAY),
    TrailingAggregate("txn_count_7d", "count", WEEK),
    TrailingAggregate("avg_amount_7d", "mean", WEEK, finite_or_null("amount_usd")),
)
DEVICE_IP_AGGREGATES = (
    TrailingAggregate("distinct_devices_30d", "distinct", MONTH, "device_id"),
    TrailingAggregate("distinct_ips_30d", "distinct", MONTH, "ip_address"),
)
BEHAVIOUR_AGGREGATES = VELOCITY_AGGREGATES + DEVICE_IP_AGGREGATES
BEHAVIOUR_FEATURES = tuple(agg.name for agg in BEHAVIOUR_AGGREGATES)
BEHAVIOUR_INPUTS = ("customer_id", TIMESTAMP, "amount_usd", "device_id", "ip_address")
MAX_WINDOW_SPAN = max(agg.span for agg in BEHAVIOUR_AGGREGATES)

DERIVED_FEATURES = (*CALENDAR_FEATURES, *AMOUNT_FEATURES, *BEHAVIOUR_FEATURES)

# Columns each feature requires in addition to the timestamp. A feature is skipped if any is missing.
_FEATURE_DEPENDENCIES = {
    "fee_pct": {"fee", "amount_usd"},
    "log_amount": {"amount_usd"},
    "txn_count_24h": {"customer_id"},
    "txn_count_7d": {"customer_id"},
    "avg_amount_7d": {"customer_id", "amount_usd"},
    "distinct_devices_30d": {"customer_id", "device_id"},
    "distinct_ips_30d": {"customer_id", "ip_address"},
}

# Numeric model inputs for each feature set, from smallest to largest.
STORED_INPUTS = (*NUMERIC_COLUMNS, *FLAG_COLUMNS)
LIGHT_INPUTS = (*STORED_INPUTS, *LIGHT_CALENDAR_PARTS)
FULL_INPUTS = (*STORED_INPUTS, *DERIVED_FEATURES)

# 2^14 HyperLogLog registers give a standard error of 0.8%; small sets are counted exactly.
SKETCH_LG_K = 14


def get_available_inputs(columns: Collection[str]) -> list[str]:
    """Return the numeric model inputs present in ``columns``."""
    return existing_columns(FULL_INPUTS, columns)


def _is_derivable(feature: str, df: DataFrame) -> bool:
    return _FEATURE_DEPENDENCIES.get(feature, set()).issubset(df.columns)


def with_calendar_features(
    df: DataFrame, parts: Sequence[str] = CALENDAR_PARTS
) -> DataFrame:
    """Add the named calendar features."""
    return with_columns(df, {part: CALENDAR_FEATURES[part] for part in parts})


def with_light_features(df: DataFrame) -> DataFrame:
    """Add scoring features that need no history: hour, weekday, month and 0/1 flags."""
    return flags_to_int(with_calendar_features(df, LIGHT_CALENDAR_PARTS))


def with_row_features(df: DataFrame) -> DataFrame:
    """Add all calendar features, the fee ratio and the log amount."""
    amount_features = {
        name: expr for name, expr in AMOUNT_FEATURES.items() if _is_derivable(name, df)
    }
    return with_columns(df, CALENDAR_FEATURES | amount_features)


def with_behaviour_features(
    df: DataFrame, aggregates: Sequence[TrailingAggregate] = BEHAVIOUR_AGGREGATES
) -> DataFrame:
    """Add per-customer aggregates over trailing windows that end at each payment."""
    derivable_aggs = [agg for agg in aggregates if _is_derivable(agg.name, df)]
    return (
        with_trailing_aggregates(df, "customer_id", derivable_aggs)
        if derivable_aggs
        else df
    )


def with_full_features(payments_df: DataFrame) -> DataFrame:
    """Build the full training feature set: corrected categories and all derived features."""
    return with_row_features(correct_categories(with_behaviour_features(payments_df)))


def _prepare_records_and_history(
    records_df: DataFrame, history_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    materialized_df = materialize(records_df)
    return materialized_df, prune_history(
        select(history_df, BEHAVIOUR_INPUTS),
        materialized_df,
        "customer_id",
        MAX_WINDOW_SPAN,
    )


def with_features_from_history(
    records_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Add derived features to cleaned new records, computed the same way as in training.

    Trailing windows are computed over the typed ``history_df`` and all of ``records_df``.
    """
    records_df, pruned_history_df = _prepare_records_and_history(records_df, history_df)
    combined_df = with_columns(records_df, {"_is_new": "TRUE"}).unionByName(
        pruned_history_df, allowMissingColumns=True
    )
    return with_row_features(
        with_behaviour_features(combined_df).filter("_is_new").drop("_is_new")
    )


def with_features_by_upload(
    records_df: DataFrame, history_df: DataFrame, arrival_column: str | None = None
) -> DataFrame:
    """Like ``with_features_from_history``, but windows cover only the history and the record's own upload.

    If ``arrival_column`` is given, windows also cover earlier uploads, as ordered by that column.
    """
    records_df, pruned_history_df = _prepare_records_and_history(records_df, history_df)
    return with_row_features(
        with_trailing_by_file(
            records_df,
            pruned_history_df,
            "customer_id",
            BEHAVIOUR_AGGREGATES,
            "upload_id",
            arrival_column,
        )
    )


def shared_device_counts(payments_df: DataFrame) -> DataFrame:
    """For each payment, count recent customers of its device and IP address, and recent payments on its device."""
    device_aggs = (
        TrailingAggregate("device_customers_30d", "distinct", MONTH, "customer_id"),
        TrailingAggregate("device_txn_count_24h", "count", DAY),
    )
    ip_aggs = (TrailingAggregate("ip_customers_30d", "distinct", MONTH, "customer_id"),)

    def aggregate_by_key(
        key: str, aggregates: Sequence[TrailingAggregate]
    ) -> DataFrame:
        counts_df = with_trailing_aggregates(
            payments_df.select(ROW_ID, key, "customer_id", TIMESTAMP), key, aggregates
        )
        return counts_df.drop(key, "customer_id", TIMESTAMP)

    return aggregate_by_key("device_id", device_aggs).join(
        aggregate_by_key("ip_address", ip_aggs), ROW_ID
    )


def approx_daily_device_ip_counts(payments_df: DataFrame) -> DataFrame:
    """Compute 30-day payment counts and approximate distinct device and IP counts per customer and active day.

    Rows are pre-aggregated into one mergeable HLL sketch per customer and day before the shuffle,
    so the window processes one row per day even for the most active customer.
    """
    source_columns = {"approx_devices_30d": "device_id", "approx_ips_30d": "ip_address"}
    # Hash the values first: HLL sketches ignore empty strings, which are valid values here.
    sketch_aggs = {
        name: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_LG_K})"
        for name, column in source_columns.items()
    }
    dated_df = with_columns(
        payments_df.filter("customer_id IS NOT NULL"), {"txn_date": utc_date(TIMESTAMP)}
    )
    daily_df = aggregate(
        dated_df, ["customer_id", "txn_date"], {"n_payments": "count(*)", **sketch_aggs}
    )
    window = over_clause(
        ["customer_id"], "unix_date(txn_date)", f"RANGE {MONTH.days - 1} PRECEDING"
    )
    return select(
        daily_df,
        ["customer_id", "txn_date"],
        n_payments_30d=f"sum(n_payments) {window}",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}) {window})"
            for name in source_columns
        },
    )
