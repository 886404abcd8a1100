"""Tests for trailing window boundaries and consistent results for skewed and non-skewed keys."""

import random
from datetime import UTC, datetime, timedelta
from statistics import fmean

import pytest

from riskloom.operators import joins
from riskloom.operators.features import BEHAVIOUR_AGGREGATES, BEHAVIOUR_FEATURES
from riskloom.operators.frames import create_local_df
from riskloom.operators.trailing import with_trailing_aggregates, prune_history
from tests.test_plans import nodes

SCHEMA = "id int, customer_id string, txn_timestamp timestamp, amount_usd double, device_id string, ip_address string"
ALL_QUIET, SOME_BUSY, ALL_BUSY = 10**6, 60, 0


def make_timestamp(days, microseconds=0):
    return datetime(1969, 12, 20, tzinfo=UTC) + timedelta(
        days=days, microseconds=microseconds
    )


def random_rows(seed, ids):
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", "a", "b", "c", None, None]),
            make_timestamp(
                rng.randrange(70), rng.choice([0, 0, 1, -1, rng.randrange(10**10)])
            ),
            rng.choice([rng.random()] * 8 + [None, 1e18]),
            rng.choice([None, "", *(f"d{n}" for n in range(25))]),
            rng.choice([None, "i1", "i2", "d1"]),
        )
        for row_id in ids
    ]


def reference_window_features(row, all_rows):
    def get_window_rows(days):
        return [
            r
            for r in all_rows
            if row[1]
            and r[1] == row[1]
            and row[2] - timedelta(days=days) <= r[2] <= row[2]
        ]

    amounts = [r[3] for r in get_window_rows(7) if r[3] is not None]
    distinct_counts = [
        len({r[column] for r in get_window_rows(30)} - {None}) for column in (4, 5)
    ]
    return pytest.approx(
        (
            len(get_window_rows(1)),
            len(get_window_rows(7)),
            fmean(amounts or [0]),
            *distinct_counts,
        ),
        rel=1e-12,
    )


def features(df):
    return {
        row[0]: tuple(row[1:]) for row in df.select("id", *BEHAVIOUR_FEATURES).collect()
    }


@pytest.mark.parametrize("busy_rows", [ALL_QUIET, ALL_BUSY])
def test_window_boundaries(spark, busy_rows):
    cases = {
        (1, "a", make_timestamp(0), 10.0, "d0", "i1"): (1, 1, 10, 1, 1),
        (2, "a", make_timestamp(1), 20.0, "d2", "i1"): (3, 3, 15, 2, 2),
        (3, "a", make_timestamp(1), None, None, "i2"): (3, 3, 15, 2, 2),
        (4, "a", make_timestamp(2, 1), 60.0, "d1", "i3"): (1, 4, 30, 3, 3),
        (5, "a", make_timestamp(30), float("nan"), "d3", "i1"): (1, 1, 0, 4, 3),
        (6, "a", make_timestamp(30, 1), 8.0, "d3", "i1"): (2, 2, 8, 3, 3),
        (7, None, make_timestamp(0), 5.0, "d9", "i9"): (0, 0, 0, 0, 0),
    }
    result = with_trailing_aggregates(
        create_local_df(spark, list(cases), SCHEMA),
        "customer_id",
        BEHAVIOUR_AGGREGATES,
        busy_rows=busy_rows,
    )
    assert features(result) == {row[0]: expected for row, expected in cases.items()}


@pytest.mark.parametrize("busy_rows", [ALL_QUIET, SOME_BUSY, ALL_BUSY])
def test_matches_brute_force_with_very_large_amounts(spark, busy_rows):
    rows = random_rows(1, range(400))
    result = with_trailing_aggregates(
        create_local_df(spark, rows, SCHEMA),
        "customer_id",
        BEHAVIOUR_AGGREGATES,
        busy_rows=busy_rows,
    )
    assert result.count() == len(rows)
    assert features(result) == {
        row[0]: reference_window_features(row, rows) for row in rows
    }


def test_matches_brute_force_when_skewed_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    rows = random_rows(2, range(150))
    result = with_trailing_aggregates(
        create_local_df(spark, rows, SCHEMA),
        "customer_id",
        BEHAVIOUR_AGGREGATES,
        busy_rows=5,
    )
    assert features(result) == {
        row[0]: reference_window_features(row, rows) for row in rows
    }


def test_prune_history_keeps_only_matching_keys_within_lookback_window(spark):
    timestamps = {
        1: make_timestamp(10, -1),
        2: make_timestamp(10),
        3: make_timestamp(40),
        4: make_timestamp(40, 1),
    }
    history = [(n, "a", ts, 1.0, None, None) for n, ts in timestamps.items()] + [
        (5, "b", make_timestamp(20), 1.0, None, None)
    ]
    new_df = create_local_df(
        spark, [(9, "a", make_timestamp(40), 1.0, None, None)], SCHEMA
    )
    pruned_df = prune_history(
        create_local_df(spark, history, SCHEMA),
        new_df,
        "customer_id",
        timedelta(days=30),
    )
    assert sorted(row.id for row in pruned_df.collect()) == [2, 3]
