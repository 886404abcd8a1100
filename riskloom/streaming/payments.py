"""Streaming jobs over payment tables whose files may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import PAYMENT_COLUMNS, ROW_ID, TIMESTAMP
from riskloom.functions.clock import floor_to_multiple, to_micros, utc_date
from riskloom.operators import cleaning
from riskloom.operators.features import (
    BEHAVIOUR_AGGREGATES,
    BEHAVIOUR_INPUTS,
    MAX_WINDOW_SPAN,
)
from riskloom.operators.frames import aggregate, select, with_columns
from riskloom.operators.fraud_rates import FRAUD_FIGURES
from riskloom.operators.joins import broadcast_if_small, filter_by_keys
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.tables import PAYMENTS_SCHEMA, stream_table
from riskloom.streaming.runner import Pace, RunningStream, start

EXPORT_SCHEMA = ", ".join(
    [f"{ROW_ID} bigint", *(f"{name} string" for name in PAYMENT_COLUMNS)]
)
PROFILE_SCHEMA = """
    customer_id string, n_payments bigint, last_timestamp timestamp, txn_count_24h bigint,
    txn_count_7d bigint, avg_amount_7d double, distinct_devices_30d bigint, distinct_ips_30d bigint"""


def stream_deduplicated_export(
    spark: SparkSession, export: str, output: str, progress: str, pace: Pace = Pace()
) -> RunningStream:
    """Maintain a cleaned, deduplicated table of transactions with their occurrence counts.

    The row with the lowest row ID is kept even if it arrives last, so the state stores that row per transaction.
    """
    valid_df = cleaning.drop_missing_keys(
        cleaning.cast_key_columns(
            stream_table(spark, export, EXPORT_SCHEMA, pace.files_per_batch)
        )
    )
    deduped_df = cleaning.dedupe_first(
        valid_df, ["transaction_id"], count_as="n_copies"
    )
    typed_df = cleaning.apply_value_corrections(
        cleaning.cast_payment_columns(deduped_df, skip=["transaction_id"])
    )
    return start(
        typed_df,
        BatchTable(spark, output, typed_df.schema, ["transaction_id"]),
        progress,
        pace,
    )


def stream_channel_rates(
    spark: SparkSession, payments: str, output: str, progress: str, pace: Pace = Pace()
) -> RunningStream:
    """Maintain payment counts and fraud rates per UTC day and channel."""
    payments_df = cleaning.correct_categories(
        stream_table(spark, payments, PAYMENTS_SCHEMA, pace.files_per_batch)
    )
    dated_df = with_columns(
        payments_df.filter("channel IS NOT NULL"), {"txn_date": utc_date(TIMESTAMP)}
    )
    group_keys = ["txn_date", "channel"]
    rates_df = aggregate(dated_df, group_keys, FRAUD_FIGURES)
    return start(
        rates_df, BatchTable(spark, output, rates_df.schema, group_keys), progress, pace
    )


def follow_customer_profiles(
    spark: SparkSession, payments: str, output: str, progress: str, pace: Pace = Pace()
) -> RunningStream:
    """Maintain each customer's behaviour features as of their latest payment in ``<output>/profiles``.

    Exact window aggregates need the individual payments. These are stored in ``<output>/activity``,
    because a state store would hold a high-volume customer's entire month as one value in one task.
    Each micro-batch recomputes only the customers that appear in it.
    """
    payments_df = stream_table(spark, payments, PAYMENTS_SCHEMA, pace.files_per_batch)
    input_df = select(payments_df.filter("customer_id IS NOT NULL"), BEHAVIOUR_INPUTS)
    activity_table = BatchTable(
        spark, f"{output}/activity", input_df.schema, order=[TIMESTAMP]
    )
    profiles_table = BatchTable(
        spark, f"{output}/profiles", PROFILE_SCHEMA, ["customer_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sort by timestamp so that later batches can skip old data using Parquet statistics.
        new_payments_df = activity_table.write(
            batch_df.sortWithinPartitions(TIMESTAMP), batch_id
        )
        profiles_df = profiles_table.read(before=batch_id)
        if batch_id:
            profiles_df = filter_by_keys(profiles_df, new_payments_df, "customer_id")
        totals_df = broadcast_if_small(
            _update_running_totals(new_payments_df, profiles_df)
        )
        profiles_table.write(
            _compute_latest_window_features(
                totals_df, activity_table.read(before=batch_id + 1)
            ),
            batch_id,
        )

    return start(input_df, profiles_table, progress, pace, process_batch)


def _update_running_totals(
    new_payments_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    batch_totals_df = aggregate(
        new_payments_df,
        ["customer_id"],
        {"n_new": "count(*)", "newest": f"max({TIMESTAMP})"},
    )
    return select(
        batch_totals_df.join(profiles_df, "customer_id", "left"),
        ["customer_id"],
        n_payments="n_new + coalesce(n_payments, 0)",
        last_timestamp="greatest(newest, last_timestamp)",
    )


def _build_lookback_filter(totals_df: DataFrame) -> str:
    """Build a SQL predicate covering these customers' lookback windows.

    Using disjoint time ranges means a dormant customer adds only their own range to the scan.
    """
    span = to_micros(MAX_WINDOW_SPAN)
    end_buckets = {
        end
        for (end,) in totals_df.selectExpr(
            floor_to_multiple("unix_micros(last_timestamp)", span)
        )
        .distinct()
        .collect()
    }
    buckets = end_buckets | {end - span for end in end_buckets}
    starts = sorted(bucket for bucket in buckets if bucket - span not in buckets)
    stops = sorted(bucket + span for bucket in buckets if bucket + span not in buckets)
    predicates = [
        f"{TIMESTAMP} >= timestamp_micros({lo}L) AND {TIMESTAMP} < timestamp_micros({hi}L)"
        for lo, hi in zip(starts, stops)
    ]
    return " OR ".join(predicates) or "FALSE"


def _compute_latest_window_features(
    totals_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    lookback_df = activity_df.filter(_build_lookback_filter(totals_df))
    age = f"unix_micros(last_timestamp) - unix_micros({TIMESTAMP})"
    templates = {
        "count": "count({})",
        "mean": "coalesce(avg({}), 0D)",
        "distinct": "count(DISTINCT {})",
    }
    agg_exprs = {
        agg.name: templates[agg.kind].format(
            f"IF({age} <= {agg.reach}, {agg.value}, NULL)"
        )
        for agg in BEHAVIOUR_AGGREGATES
    }
    in_window_df = lookback_df.join(totals_df, "customer_id").filter(
        f"{age} <= {to_micros(MAX_WINDOW_SPAN)}"
    )
    return aggregate(in_window_df, totals_df.columns, agg_exprs)
