"""Exact order statistics without sorting.

A median, or the last row of a training split, is the value at one position of the sorted data.
``ValueIndex`` finds such values by histogram refinement: one pass builds a coarse histogram, and each
further pass subdivides only the buckets containing a requested position, until each has one distinct value.
Every pass is a map-side aggregation whose output is bounded by the bucket count, not the row count.
A million rows take two passes and a trillion about four, regardless of skew or ties.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from riskloom.functions.clock import MICROS_PER_DAY, floor_to_multiple
from riskloom.functions.sql import literal, quote_identifier, rows
from riskloom.operators.frames import aggregate, create_local_df, select, with_columns

GroupKey = tuple

CELLS_PER_DOUBLING = 128
CELLS_PER_SUBDIVISION = 4096
# Testing a value against this many ranges is cheaper than looking up its group's buckets.
MAX_TESTED_RANGES = 24
QUARTILES = (0.25, 0.5, 0.75)


class ValueBucket(NamedTuple):
    """A histogram bucket of ``size`` values from ``low`` to ``high``, preceded by ``before`` smaller values."""

    before: int
    size: int
    low: float
    high: float


def _build_sorted_buckets(histogram: Iterable[tuple], before: int) -> list[ValueBucket]:
    buckets = []
    for low, high, size in sorted(histogram):
        buckets.append(ValueBucket(before, size, low, high))
        before += size
    return buckets


def _find_bucket(buckets: Sequence[ValueBucket], position: int) -> ValueBucket:
    return buckets[
        bisect_right(buckets, position, key=lambda bucket: bucket.before) - 1
    ]


def _bucket_prefilter(buckets: Iterable[ValueBucket]) -> str:
    """Build a compact, group-independent predicate matching all values in ``buckets``, with few false positives."""
    ranges = sorted({(bucket.low, bucket.high) for bucket in buckets})
    chunk_size = math.ceil(len(ranges) / MAX_TESTED_RANGES)
    chunks = [
        zip(*ranges[i : i + chunk_size]) for i in range(0, len(ranges), chunk_size)
    ]
    return " OR ".join(
        f"_value >= {literal(min(lows))} AND _value <= {literal(max(highs))}"
        for lows, highs in chunks
    )


class ValueIndex:
    """Looks up the values of a column by their position in sorted order, within groups.

    ``column`` must contain finite numbers or timestamps; nulls are skipped. Grouping keys must have low
    cardinality, such as column names or class labels, because the histograms are collected to the driver.
    """

    def __init__(self, df: DataFrame, column: str, by: Sequence[str] = ()):
        self._by = list(by)
        self._is_time = isinstance(df.schema[column].dataType, TimestampType)
        value = (
            f"unix_micros({quote_identifier(column)})"
            if self._is_time
            else quote_identifier(column)
        )
        self._values = select(df, by, _value=value).filter("_value IS NOT NULL")
        if self._is_time:
            bucket_exprs = {"_cell": floor_to_multiple("_value", MICROS_PER_DAY)}
        else:
            magnitude = f"floor(log2(abs(double(_value))) * {CELLS_PER_DOUBLING})"
            bucket_exprs = {"_cell": f"2 * {magnitude} + int(_value < 0)"}
        histograms = self._count(with_columns(self._values, bucket_exprs), self._by)
        self._cells = {
            group: _build_sorted_buckets(histogram, 0)
            for group, histogram in histograms.items()
        }

    @property
    def sizes(self) -> dict[GroupKey, int]:
        """The number of non-null values in each non-empty group."""
        return {
            group: buckets[-1].before + buckets[-1].size
            for group, buckets in self._cells.items()
        }

    def extremes(self, group: GroupKey) -> tuple[float, float]:
        """Return a group's minimum and maximum values."""
        return self._cells[group][0].low, self._cells[group][-1].high

    def literal(self, value: float) -> str:
        """Format a value from the index as a SQL literal of the column's type."""
        return (
            f"timestamp_micros({literal(value)})" if self._is_time else literal(value)
        )

    def find(
        self, wanted: Iterable[tuple[GroupKey, int]]
    ) -> dict[tuple[GroupKey, int], ValueBucket]:
        """For each group and 0-based position, return the bucket of equal values that contains it."""
        buckets = {
            (group, position): _find_bucket(self._cells[group], position)
            for group, position in wanted
        }
        while unresolved := {
            key: bucket for key, bucket in buckets.items() if bucket.low != bucket.high
        }:
            sub_buckets = self._subdivide(
                list({(group, bucket) for (group, _), bucket in unresolved.items()})
            )
            for (group, position), bucket in unresolved.items():
                buckets[group, position] = _find_bucket(
                    sub_buckets[group, bucket], position
                )
        return buckets

    def quantiles(self, probabilities: Sequence[float]) -> dict[GroupKey, list[float]]:
        """Return each group's quantiles, linearly interpolated at position ``p * (n - 1)`` for probability ``p``."""
        positions = {
            group: [p * (n - 1) for p in probabilities]
            for group, n in self.sizes.items()
        }
        buckets = self.find(
            (group, round_fn(position))
            for group in positions
            for position in positions[group]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(group: GroupKey, position: float) -> float:
            lower = buckets[group, math.floor(position)].low
            upper = buckets[group, math.ceil(position)].low
            return lower + (upper - lower) * (position % 1)

        return {
            group: [interpolate(group, position) for position in positions[group]]
            for group in positions
        }

    @staticmethod
    def _count(
        bucketed_df: DataFrame, by: Sequence[str]
    ) -> dict[GroupKey, list[tuple]]:
        agg_exprs = {"low": "min(_value)", "high": "max(_value)", "size": "count(*)"}
        histograms = defaultdict(list)
        for *group, _, low, high, size in aggregate(
            bucketed_df, [*by, "_cell"], agg_exprs
        ).collect():
            histograms[tuple(group)].append((low, high, size))
        return histograms

    def _subdivide(
        self, buckets: Sequence[tuple[GroupKey, ValueBucket]]
    ) -> dict[tuple, list[ValueBucket]]:
        fields = [*self._by, "_parent", "_low", "_high"]
        bounds_expr = rows(
            dict(zip(fields, map(literal, (*group, parent, bucket.low, bucket.high))))
            for parent, (group, bucket) in enumerate(buckets)
        )
        if self._by:
            lookup_df = self._values.sparkSession.sql(f"SELECT inline({bounds_expr})")
            candidates_df = self._values.filter(
                _bucket_prefilter(bucket for _, bucket in buckets)
            ).join(F.broadcast(lookup_df), self._by)
        else:
            candidates_df = self._values.selectExpr("*", f"inline({bounds_expr})")
        # Subdivide small buckets finely enough that each distinct value gets its own sub-bucket.
        subdivisions = [
            CELLS_PER_SUBDIVISION if bucket.size > CELLS_PER_SUBDIVISION else 1 << 52
            for _, bucket in buckets
        ]
        subdivisions_expr = (
            f"array({', '.join(map(literal, subdivisions))})[int(_parent)]"
        )
        in_range_df = candidates_df.filter("_value >= _low AND _value <= _high")
        bucketed_df = with_columns(
            in_range_df,
            {"_cell": f"floor((_value - _low) / (_high - _low) * {subdivisions_expr})"},
        )
        histograms = self._count(bucketed_df, ["_parent"])
        return {
            (group, bucket): _build_sorted_buckets(histograms[(parent,)], bucket.before)
            for parent, (group, bucket) in enumerate(buckets)
        }


def exact_quantiles(
    df: DataFrame, column: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return a broadcast-hinted DataFrame with one row per group and one column per named quantile."""
    quantiles = ValueIndex(df, column, by).quantiles(list(probabilities.values()))
    fields = [df.schema[name] for name in by] + [
        StructField(name, DoubleType()) for name in probabilities
    ]
    records = [(*group, *values) for group, values in quantiles.items()]
    return F.broadcast(create_local_df(df.sparkSession, records, StructType(fields)))


class RowCutoffIndex:
    """Builds filter predicates for the first k rows, so splitting a table needs no sort or shuffle.

    Rows are ordered by ``column`` and then by ``tie_breaker``, which must be unique.
    """

    def __init__(
        self, df: DataFrame, column: str, tie_breaker: str, by: Sequence[str] = ()
    ):
        self._df = df
        self._column = column
        self._tie_breaker = tie_breaker
        self._by = by
        self._index = ValueIndex(df, column, by)
        self.sizes = self._index.sizes

    def first(self, cutoffs: Sequence[Mapping[GroupKey, int]]) -> list[str]:
        """For each ``{group: k}`` cutoff, return a predicate matching exactly the first k rows per group."""
        boundary_buckets = self._index.find(
            (g, k - 1) for cutoff in cutoffs for g, k in cutoff.items() if k
        )
        return [
            " OR ".join(
                self._leading(g, k, boundary_buckets[g, k - 1])
                for g, k in cutoff.items()
                if k
            )
            or "FALSE"
            for cutoff in cutoffs
        ]

    def _leading(self, group: GroupKey, count: int, bucket: ValueBucket) -> str:
        group_filter = "".join(
            f"{quote_identifier(c)} = {literal(v)} AND "
            for c, v in zip(self._by, group)
        )
        column = quote_identifier(self._column)
        bound = self._index.literal(bucket.low)
        predicate = f"{group_filter}{column} <= {bound}"
        if count < bucket.before + bucket.size:
            tie_index = ValueIndex(
                self._df.filter(f"{group_filter}{column} = {bound}"), self._tie_breaker
            )
            (tie_bucket,) = tie_index.find([((), count - 1 - bucket.before)]).values()
            tie_predicate = f"{quote_identifier(self._tie_breaker)} <= {tie_index.literal(tie_bucket.low)}"
            predicate += f" AND ({column} < {bound} OR {tie_predicate})"
        return f"({predicate})"
