"""Tests for order statistics, row numbers and running totals against Python reference results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators import selection
from riskloom.operators.frames import create_local_df
from riskloom.operators.ordering import (
    RunningTotal,
    with_row_number,
    with_running_totals,
)
from riskloom.operators.selection import RowCutoffIndex, ValueIndex

QUANTILE_LEVELS = [0.0, 0.25, 0.5, 0.9, 1.0]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e300, 1e300)
        | st.sampled_from([0.0, -0.0, 1.0, 1.0 + 2**-52, 5e-324]),
        min_size=1,
    )
)
def test_quantiles_match_numpy_for_arbitrary_floats(spark, numbers):
    df = create_local_df(spark, [(number,) for number in [*numbers, None]], "x double")
    assert ValueIndex(df, "x").quantiles(QUANTILE_LEVELS)[()] == pytest.approx(
        np.quantile(numbers, QUANTILE_LEVELS), rel=1e-12
    )


def test_multi_pass_quantiles_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(selection, "CELLS_PER_SUBDIVISION", 4)
    rng = random.Random(1)
    groups = {
        "tight": [1 + rng.random() * 1e-9 for _ in range(300)],
        "tied": [-2.0] * 200 + [rng.random()] * 5,
    }
    df = create_local_df(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "name string, x double",
    )
    expected = {
        (name,): pytest.approx(np.quantile(xs, QUANTILE_LEVELS), rel=1e-15)
        for name, xs in groups.items()
    }
    assert ValueIndex(df, "x", ["name"]).quantiles(QUANTILE_LEVELS) == expected


def test_first_n_rows_are_exact_with_ties_and_beyond_double_precision(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([2**63 - 1, 2**63 - 2, -(2**63), 0, 0, 0]), 2**62 + n)
        for n in range(60)
    ]
    df = create_local_df(spark, rows, "value bigint, id bigint")
    counts = [0, 1, 25, 52, 60]
    for count, condition in zip(
        counts, RowCutoffIndex(df, "value", "id").first([{(): n} for n in counts])
    ):
        assert (
            sorted(map(tuple, df.filter(condition).collect())) == sorted(rows)[:count]
        )


def test_row_numbers_are_contiguous_across_files_and_reset_per_group(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [
        (rng.choice("aaab"), rng.choice(["x", "Y", "é", None]), n) for n in range(200)
    ]
    numbered = with_row_number(
        create_local_df(spark, rows, "g string, s string, n int"),
        ["s", "n"],
        "pos",
        by=["g"],
    )
    assert len(numbered.inputFiles()) > 2
    for group in "ab":
        group_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda r: (r[1] is None, r[1] or "", r[2]),
        )
        actual = (
            numbered.filter(f"g = '{group}'").select("pos", "n", "group_size").collect()
        )
        assert sorted(map(tuple, actual)) == [
            (pos, row[2], len(group_rows)) for pos, row in enumerate(group_rows, 1)
        ]


def test_running_totals_in_both_directions_with_resets_and_null_groups(spark):
    rows = [
        (group, t, t // 40, t % 7, t % 5) for group in ("a", None) for t in range(100)
    ]
    totals = [
        RunningTotal("up", "x"),
        RunningTotal("down", "y", descending=True, restart="block"),
    ]
    df = create_local_df(spark, rows, "g string, t int, block int, x bigint, y bigint")
    result = with_running_totals(df, "t", totals, ["g"]).collect()
    expected_asc = list(accumulate(t % 7 for t in range(100)))
    expected_desc = [
        sum(u % 5 for u in range(t, 100) if u // 40 == t // 40) for t in range(100)
    ]
    assert len(result) == len(rows)
    assert {(r.g, r.t): (r.up, r.down) for r in result} == {
        (g, t): (expected_asc[t], expected_desc[t]) for g, t, *_ in rows
    }
