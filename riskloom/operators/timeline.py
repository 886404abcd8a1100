"""Trailing aggregates computed as running totals, so even a single key can be processed in parallel.

A row stays in the window for its *lifetime*: the span plus one microsecond. A count is therefore the
running total of +1 when a row enters the window and -1 when it expires.

Distinct counts must count each value once, however often it occurs. Time is split into blocks of one
lifetime, so no occurrence expires within its own block. A value enters at its first occurrence in a
block and exits in the next block, when its last occurrence expires or a new one supersedes it.

Amounts are never subtracted, since a very large one would leave a permanent rounding error. Instead,
the window sum adds the rows that have entered in the current block to those that expire later in it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from riskloom.functions.clock import floor_to_multiple
from riskloom.functions.sql import literal, quote_identifier, rows
from riskloom.operators.frames import aggregate, select, union_all, with_columns
from riskloom.operators.joins import (
    BUSY_KEY_ROWS,
    build_key_hash_list,
    salted_left_join,
)
from riskloom.operators.ordering import RunningTotal, with_running_totals

if TYPE_CHECKING:
    from riskloom.operators.trailing import TrailingAggregate

# Identifies an occurrence by distinct-count aggregate index, counted value and time block.
OCCURRENCE_KEY = ("_kind", "_value", "_block")


class Timeline:
    """Converts rows to events and accumulates them into trailing sums per group.

    Input rows hold their timestamp in microseconds in ``_at``. Every aggregate has a trailing sum
    ``n_<name>``, and a mean also has ``total_<name>``. An event holds each count's delta, the entering
    (``in_``) and expiring (``out_``) amounts, and a ``_wanted`` flag requesting sums at its timestamp.
    """

    def __init__(
        self, group_cols: Sequence[str], aggregates: Sequence[TrailingAggregate]
    ):
        self._groups = list(group_cols)
        self._aggregates = aggregates
        self._distinct = [agg for agg in aggregates if agg.kind == "distinct"]
        self._means = [agg for agg in aggregates if agg.kind == "mean"]
        self._totals = [
            RunningTotal(f"n_{agg.name}", f"change_{agg.name}") for agg in aggregates
        ]
        for agg in self._means:
            block_col = f"_block{agg.lifetime}"
            self._totals += [
                RunningTotal(
                    f"entered_{agg.name}", f"in_{agg.name}", restart=block_col
                ),
                RunningTotal(
                    f"expiring_{agg.name}",
                    f"out_{agg.name}",
                    restart=block_col,
                    descending=True,
                    inclusive=False,
                ),
            ]

    @property
    def sum_names(self) -> list[str]:
        """Names of the columns computed by ``sums``."""
        return [f"n_{agg.name}" for agg in self._aggregates] + [
            f"total_{agg.name}" for agg in self._means
        ]

    @property
    def counts_distinct(self) -> bool:
        """Whether any aggregate is a distinct count."""
        return bool(self._distinct)

    def events(self, timed_df: DataFrame, wanted: bool = False) -> list[DataFrame]:
        """Build the event DataFrames for all aggregates."""
        event_dfs = [self.row_events(timed_df, wanted)]
        if self.counts_distinct:
            event_dfs.append(
                self._emit(
                    self.sightings(timed_df), self._presence("_first", "_last", 1)
                )
            )
        return event_dfs

    def row_events(self, timed_df: DataFrame, wanted: bool = False) -> DataFrame:
        """Build each row's entry and expiry events for counts and means."""
        entry_exprs, expiry_exprs = {}, defaultdict(dict)
        for agg in self._aggregates:
            if agg.kind != "distinct":
                entry_exprs[f"change_{agg.name}"] = f"int(({agg.value}) IS NOT NULL)"
                expiry_exprs[agg.lifetime][
                    f"change_{agg.name}"
                ] = f"-int(({agg.value}) IS NOT NULL)"
            if agg.kind == "mean":
                entry_exprs[f"in_{agg.name}"] = expiry_exprs[agg.lifetime][
                    f"out_{agg.name}"
                ] = agg.value
        expiry_events = [
            self._event(f"_at + {lifetime}", amounts)
            for lifetime, amounts in expiry_exprs.items()
        ]
        return self._emit(
            timed_df, [self._event("_at", entry_exprs, wanted), *expiry_events]
        )

    def lookups(self, timed_df: DataFrame) -> DataFrame:
        """Build events that request the sums at each row's timestamp without changing them."""
        return self._emit(timed_df, [self._event("_at", {}, wanted=True)])

    def sightings(self, timed_df: DataFrame) -> DataFrame:
        """Return the first occurrence (``_first``) and last expiry (``_last``) per counted value and block."""
        occurrences = []
        for agg_index, agg in enumerate(self._distinct):
            key_exprs = {"_kind": str(agg_index), "_value": f"string({agg.value})"}
            expiry = f"_at + {agg.lifetime}"
            occurrences += [
                key_exprs
                | {
                    "_block": floor_to_multiple("_at", agg.lifetime),
                    "_first": "_at",
                    "_last": "NULL",
                },
                key_exprs
                | {
                    "_block": floor_to_multiple(expiry, agg.lifetime),
                    "_first": "NULL",
                    "_last": expiry,
                },
            ]
        occurrences_df = timed_df.selectExpr(
            *map(quote_identifier, self._groups), f"inline({rows(occurrences)})"
        )
        bounds = {"_first": "min(_first)", "_last": "max(_last)"}
        return aggregate(
            occurrences_df.filter("_value IS NOT NULL"),
            [*self._groups, *OCCURRENCE_KEY],
            bounds,
        )

    def extension_events(self, occurrences_df: DataFrame) -> DataFrame:
        """Build distinct-count delta events, net of what ``_had_first`` and ``_had_last`` already cover."""
        merged_events = self._presence(
            "least(_first, _had_first)", "greatest(_last, _had_last)", 1
        )
        return self._emit(
            occurrences_df,
            merged_events + self._presence("_had_first", "_had_last", -1),
        )

    def sums(self, event_dfs: Iterable[DataFrame], n_rows: int = 0) -> DataFrame:
        """Compute trailing sums per group and requested timestamp, sizing tasks for ``n_rows`` input rows."""
        agg_exprs = {"_wanted": "max(_wanted)"} | {
            total.amount: f"sum({quote_identifier(total.amount)})"
            for total in self._totals
        }
        deltas_df = aggregate(union_all(event_dfs), [*self._groups, "_at"], agg_exprs)
        block_exprs = {
            f"_block{agg.lifetime}": floor_to_multiple("_at", agg.lifetime)
            for agg in self._means
        }
        running_totals_df = with_running_totals(
            with_columns(deltas_df, block_exprs),
            "_at",
            self._totals,
            self._groups,
            n_rows,
        )
        total_exprs = {
            f"total_{agg.name}": f"{quote_identifier(f'entered_{agg.name}')} + {quote_identifier(f'expiring_{agg.name}')}"
            for agg in self._means
        }
        return select(
            with_columns(running_totals_df.filter("_wanted"), total_exprs),
            [*self._groups, "_at", *self.sum_names],
        )

    def attach(
        self,
        timed_df: DataFrame,
        sums_df: DataFrame,
        skew_threshold: int = BUSY_KEY_ROWS,
    ) -> DataFrame:
        """Join aggregates to rows by group and timestamp, with salting since even one timestamp can be skewed."""
        result_exprs = {}
        for agg in self._aggregates:
            count = quote_identifier(f"n_{agg.name}")
            total = quote_identifier(f"total_{agg.name}")
            result_exprs[agg.name] = (
                f"try_divide({total}, {count})"
                if agg.kind == "mean"
                else f"bigint({count})"
            )
        join_keys = [*self._groups, "_at"]
        skewed_keys = build_key_hash_list(
            timed_df, join_keys, f"count(*) > {skew_threshold}"
        )
        joined_df = salted_left_join(
            timed_df, select(sums_df, join_keys, **result_exprs), join_keys, skewed_keys
        )
        return with_columns(
            joined_df,
            {name: f"coalesce({quote_identifier(name)}, 0)" for name in result_exprs},
        )

    def _presence(
        self, first_seen: str, last_expiry: str, weight: int
    ) -> list[dict[str, str]]:
        def build_deltas(delta: int) -> dict[str, str]:
            return {
                f"change_{agg.name}": f"IF(_kind = {agg_index}, {delta}, 0)"
                for agg_index, agg in enumerate(self._distinct)
            }

        exit_time = (
            f"IF({last_expiry} IS NULL, NULL, least({last_expiry}, {first_seen}))"
        )
        return [
            self._event(first_seen, build_deltas(weight)),
            self._event(exit_time, build_deltas(-weight)),
        ]

    def _event(
        self, time_expr: str, amounts: Mapping[str, str], wanted: bool = False
    ) -> dict[str, str]:
        amount_exprs = {
            name: f"coalesce(double({sql}), 0D)" for name, sql in amounts.items()
        }
        return (
            {"_at": time_expr, "_wanted": literal(wanted)}
            | {total.amount: "0D" for total in self._totals}
            | amount_exprs
        )

    def _emit(self, df: DataFrame, events: Sequence[Mapping[str, str]]) -> DataFrame:
        events_df = df.selectExpr(
            *map(quote_identifier, self._groups), f"inline({rows(events)})"
        )
        return events_df.filter("_at IS NOT NULL")
