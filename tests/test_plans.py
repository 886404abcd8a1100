"""Tests for the physical plan properties that the library relies on to scale."""

import contextlib
import io
import re

import pytest

from riskloom.operators import cleaning, joins
from riskloom.operators.features import BEHAVIOUR_AGGREGATES, with_behaviour_features
from riskloom.operators.trailing import with_trailing_aggregates
from riskloom.queries import exploration, splits, uploads
from riskloom.queries.inputs import read_history
from tests.support import as_pandas, assert_same_rows


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def nodes(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_all_five_behaviour_features_share_one_shuffle(spark, odd_dir):
    assert (
        nodes(with_behaviour_features(read_history(spark, odd_dir))).count("Exchange")
        == 1
    )


def test_range_frames_start_at_unbounded_preceding(spark, odd_dir):
    frame_starts = re.findall(
        r"specifiedwindowframe\(RangeFrame, ([-\w]+)",
        get_query_plan(with_behaviour_features(read_history(spark, odd_dir))),
    )
    assert frame_starts and set(frame_starts) == {"unboundedpreceding"}


def test_shuffle_keys_exclude_raw_upload_text(spark, odd_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\(.*",
        get_query_plan(uploads.daily_review_queue(spark, odd_dir)),
    )
    assert shuffle_keys and not [
        key for key in shuffle_keys if "line_text" in key or "csv_text" in key
    ]


@pytest.mark.parametrize("query", [splits.class_weights, splits.training_sample])
def test_training_cutoff_filter_is_pushed_down_to_scan(spark, odd_dir, query):
    result = query(spark, odd_dir)
    assert not {"Exchange", "Sort", "Window"} & set(nodes(result))
    assert "LessThanOrEqual(txn_timestamp" in get_query_plan(result)


def test_clean_export_deduplicates_before_shuffle_and_parses_timestamps_once(
    spark, odd_dir
):
    cleaned_df = cleaning.clean_export(
        spark.read.parquet(f"{odd_dir}/payments_raw.parquet")
    )
    assert "partial_min_by" in get_query_plan(cleaned_df)
    assert nodes(cleaned_df).count("Exchange") == 1
    assert get_query_plan(cleaned_df).count("RLIKE(txn_timestamp") == 1


def test_upload_scoring_runs_in_jvm_and_limits_before_final_shuffle(spark, odd_dir):
    plan_nodes = nodes(uploads.daily_review_queue(spark, odd_dir))
    assert plan_nodes.count("WindowGroupLimit") == 2
    assert not [
        node
        for node in plan_nodes
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", node)
    ]


def test_broadcast_and_shuffle_joins_return_same_rows(
    spark, odd_dir, monkeypatch, session_settings
):
    expected = exploration.approx_box_stats(spark, odd_dir).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_df = exploration.approx_box_stats(spark, odd_dir)
    assert "BroadcastExchange" not in nodes(shuffled_df)
    assert_same_rows(shuffled_df, expected)


@pytest.mark.parametrize(
    "micros", ["id * 1000", "IF(id % 3 = 0, 0, id)"], ids=["burst", "one instant"]
)
def test_skewed_customer_key_is_spread_across_partitions(
    spark, session_settings, micros
):
    session_settings(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    payments = spark.range(0, 30_000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, 'busy', string(id % 3000)) AS customer_id",
        f"timestamp_micros({micros}) AS txn_timestamp",
        "double(id) AS amount_usd",
        "string(id) AS device_id",
        "'proxy' AS ip_address",
    )
    features_df = with_trailing_aggregates(
        payments, "customer_id", BEHAVIOUR_AGGREGATES, busy_rows=1_000
    )
    result = as_pandas(features_df.selectExpr("*", "spark_partition_id() AS task"))
    assert result.task.value_counts().max() < 4_000
    assert result.distinct_devices_30d.max() == result.txn_count_24h.max() == 10_000


def test_window_partition_count_scales_with_row_count(spark, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "1"})
    payments = spark.range(300_000).selectExpr(
        "id % 50000 AS customer_id", "timestamp_micros(id) AS txn_timestamp"
    )
    features_df = with_trailing_aggregates(
        payments, "customer_id", BEHAVIOUR_AGGREGATES[:1]
    )
    result = as_pandas(
        features_df.selectExpr("txn_count_24h", "spark_partition_id() AS task")
    )
    assert result.task.value_counts().max() < 140_000
    assert result.txn_count_24h.value_counts().to_dict() == dict.fromkeys(
        range(1, 7), 50_000
    )


def test_window_partition_count_scales_with_row_width(spark, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "1"})
    extra_columns = [f"string(id) AS note{n}" for n in range(40)]
    payments = spark.range(60_000).selectExpr(
        "id AS customer_id", "timestamp_micros(id) AS txn_timestamp", *extra_columns
    )
    features_df = with_trailing_aggregates(
        payments, "customer_id", BEHAVIOUR_AGGREGATES[:1]
    )
    result = as_pandas(
        features_df.selectExpr("txn_count_24h", "spark_partition_id() AS task")
    )
    assert result.task.value_counts().max() < 30_000
    assert result.txn_count_24h.value_counts().to_dict() == {1: 60_000}
