"""Exact, skew-tolerant counts, means and distinct counts over trailing time windows.

A row's window covers rows with the same key from ``span`` before its timestamp up to its timestamp,
including both bounds and ties. A null key has no history, and an empty window yields 0.

Most keys have few rows and need one shuffle and standard window functions. A skewed key would put
all its work on a single task, so its rows go through a ``Timeline`` instead. Both paths are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame

from riskloom.columns import TIMESTAMP
from riskloom.functions.clock import floor_to_multiple, to_micros
from riskloom.functions.sql import over_clause, quote_identifier
from riskloom.operators.frames import (
    repartition_by_size,
    select,
    union_all,
    with_columns,
)
from riskloom.operators.joins import (
    BUSY_KEY_ROWS,
    SkewedKeys,
    join_key_hash_list,
    build_key_hash_list,
)
from riskloom.operators.timeline import Timeline


@dataclass(frozen=True)
class TrailingAggregate:
    """A trailing aggregate with output column ``name``. ``value`` is a SQL expression; nulls are ignored."""

    name: str
    kind: Literal["count", "mean", "distinct"]
    span: timedelta
    value: str = "1"

    @property
    def reach(self) -> int:
        """The window span in microseconds."""
        return to_micros(self.span)

    @property
    def lifetime(self) -> int:
        """Microseconds until a row first falls outside the window."""
        return self.reach + 1


def with_trailing_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Sequence[TrailingAggregate],
    time_col: str = TIMESTAMP,
    busy_rows: int = BUSY_KEY_ROWS,
) -> DataFrame:
    """Add trailing aggregates per ``key``. Keys with more than ``busy_rows`` rows are treated as skewed.

    ``df`` is read more than once, so pass a stored or materialized table if it is expensive to compute.
    """
    timed_df = with_columns(df, {"_at": f"unix_micros({quote_identifier(time_col)})"})
    skewed_keys = SkewedKeys.among(df, [key], busy_rows)
    result_dfs = []
    if skewed_keys.n_ordinary or not skewed_keys.n_busy:
        result_dfs.append(
            _aggregate_with_windows(
                skewed_keys.ordinary(timed_df), key, aggregates, skewed_keys.n_ordinary
            )
        )
    if skewed_keys.n_busy:
        result_dfs.append(
            _aggregate_with_timeline(
                skewed_keys.busy(timed_df),
                key,
                aggregates,
                skewed_keys.n_busy,
                busy_rows,
            )
        )
    return union_all(
        select(result_df, [*df.columns, *(agg.name for agg in aggregates)])
        for result_df in result_dfs
    )


def prune_history(
    history_df: DataFrame,
    df: DataFrame,
    key: str,
    before: timedelta,
    after: timedelta = timedelta(0),
    time_col: str = TIMESTAMP,
) -> DataFrame:
    """Filter history to the keys and time range of ``df``, extended by ``before`` and ``after``.

    The time filter is pushed down to the scan. Keys are filtered only if the key list is small enough
    to broadcast: extra rows cost time but do not affect the result.
    """
    quoted_time_col = quote_identifier(time_col)
    min_micros, max_micros = df.selectExpr(
        f"unix_micros(min({quoted_time_col}))", f"unix_micros(max({quoted_time_col}))"
    ).first()
    if min_micros is None:
        return history_df.filter("FALSE")
    in_range_df = history_df.filter(
        f"{quote_identifier(key)} IS NOT NULL AND {quoted_time_col} >= timestamp_micros({min_micros - to_micros(before)}L) "
        f"AND {quoted_time_col} <= timestamp_micros({max_micros + to_micros(after)}L)"
    )
    key_hashes = build_key_hash_list(df, [key])
    return (
        in_range_df
        if key_hashes is None
        else join_key_hash_list(in_range_df, [key], key_hashes, "left_semi")
    )


def _aggregate_with_windows(
    timed_df: DataFrame, key: str, aggregates: Sequence[TrailingAggregate], n_rows: int
) -> DataFrame:
    """Aggregate with one shuffle by key and only expanding frames, since Spark recomputes sliding frames per row.

    A count is cumulative entries minus cumulative expiries.
    """
    block_exprs = {}
    helper_exprs = {}
    result_exprs = {}
    for agg in aggregates:
        entry_marker = expiry_marker = agg.value
        if agg.kind == "distinct":
            # Sessionize each value: consecutive occurrences at most one span apart count once.
            entry_marker = f"_enters_{len(helper_exprs)}"
            expiry_marker = f"_expires_{len(helper_exprs)}"
            value_window = (
                f"OVER (PARTITION BY {quote_identifier(key)}, {agg.value} ORDER BY _at)"
            )
            is_null = f"({agg.value}) IS NULL"
            helper_exprs[entry_marker] = (
                f"IF({is_null} OR _at - lag(_at) {value_window} <= {agg.reach}, NULL, 1)"
            )
            helper_exprs[expiry_marker] = (
                f"IF({is_null} OR lead(_at) {value_window} - _at <= {agg.reach}, NULL, 1)"
            )
        cumulative_window = over_clause([key], "_at", "RANGE UNBOUNDED PRECEDING")
        expired_frame = (
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {agg.lifetime} PRECEDING"
        )
        agg_expr = f"count({entry_marker}) {cumulative_window} - count({expiry_marker}) {over_clause([key], '_at', expired_frame)}"
        if agg.kind == "mean":
            # Avoid subtracting amounts by splitting time into blocks of one lifetime. A window is then the
            # current block so far, plus the tail of the previous block if its oldest row falls there.
            tail_sum_col = f"_rest_{len(helper_exprs)}"
            block_start = floor_to_multiple("_at", agg.lifetime)
            block_sum_sql = f"sum(double({agg.value})) OVER (PARTITION BY {quote_identifier(key)}, _block_{agg.lifetime} ORDER BY _at"
            block_exprs[f"_block_{agg.lifetime}"], helper_exprs[tail_sum_col] = (
                block_start,
                f"{block_sum_sql} DESC)",
            )
            lookback_window = over_clause(
                [key],
                "_at DESC",
                f"RANGE BETWEEN UNBOUNDED PRECEDING AND {agg.reach} FOLLOWING",
            )
            prev_block_sum = f"IF(last(_at) {lookback_window} < {block_start}, last({tail_sum_col}) {lookback_window}, NULL)"
            agg_expr = f"try_divide(coalesce({block_sum_sql}), 0) + coalesce({prev_block_sum}, 0), {agg_expr})"
        result_exprs[agg.name] = (
            f"IF({quote_identifier(key)} IS NULL, 0, coalesce({agg_expr}, 0))"
        )
    return reduce(
        with_columns,
        [block_exprs, helper_exprs, result_exprs],
        repartition_by_size(timed_df, [key], n_rows),
    )


def _aggregate_with_timeline(
    timed_df: DataFrame,
    key: str,
    aggregates: Sequence[TrailingAggregate],
    n_rows: int,
    busy_rows: int,
) -> DataFrame:
    timeline = Timeline([key], aggregates)
    event_dfs = timeline.events(
        timed_df.filter(f"{quote_identifier(key)} IS NOT NULL"), wanted=True
    )
    return timeline.attach(timed_df, timeline.sums(event_dfs, n_rows), busy_rows)
