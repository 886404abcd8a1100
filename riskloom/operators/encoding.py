"""Turning text columns into numbers: indicators for few levels, code tables for very many."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import CATEGORICAL_COLUMNS
from riskloom.functions.sql import literal, quote_identifier
from riskloom.operators.frames import (
    aggregate,
    create_local_df,
    select,
    unpivot,
    with_columns,
)
from riskloom.operators.joins import (
    BUSY_KEY_ROWS,
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    build_key_hash_list,
    salted_left_join,
)
from riskloom.operators.layout import UNSAFE_CHARS_PATTERN, make_safe_names
from riskloom.operators.learned import JsonSerializable
from riskloom.operators.ordering import with_row_number
from riskloom.workspace import materialize

# The level that a code table gives to null.
MISSING_LEVEL = "nan"


def get_category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct non-null values of text columns, as ``(column_name, level_value)``."""
    return (
        unpivot(df, columns, value="level_value")
        .filter("level_value IS NOT NULL")
        .distinct()
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, int]]:
    """The rows of each non-null level, by column. For levels that each become a column or a model input."""
    counts: dict[str, dict[str, int]] = {column: {} for column in columns}
    if columns:
        levels = unpivot(df, columns, value="level_value").filter(
            "level_value IS NOT NULL"
        )
        for column, level, n_rows in aggregate(
            levels, levels.columns, {"n_rows": "count(*)"}
        ).collect():
            counts[column][level] = n_rows
    return counts


@dataclass(frozen=True)
class Vocabulary(JsonSerializable):
    """The levels that get an indicator, sorted, per column. Null and unseen values match none."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str] = CATEGORICAL_COLUMNS,
        drop_first: bool = False,
    ) -> Vocabulary:
        """``drop_first`` leaves out each column's first level, which the others then imply.

        Columns that ``train`` lacks are skipped.
        """
        present = [column for column in columns if column in train.columns]
        return cls(
            {
                c: sorted(counts)[int(drop_first) :]
                for c, counts in level_counts(train, present).items()
            }
        )

    def indicators(
        self, taken: Sequence[str] = (), among: Collection[str] | None = None
    ) -> dict[str, str]:
        """Each 0/1 indicator under a safe name that is not ``taken``; optionally only for the columns ``among``."""
        pairs = [
            (column, level)
            for column, levels in self.levels.items()
            for level in levels
        ]
        unique = make_safe_names(
            [*taken, *(f"{column}_{level}" for column, level in pairs)]
        )
        return {
            name: f"int({quote_identifier(column)} <=> {literal(level)})"
            for name, (column, level) in zip(unique[len(taken) :], pairs)
            if among is None or column in among
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the text columns by their indicators."""
        kept = [name for name in df.columns if name not in self.levels]
        return select(df, kept, **self.indicators(kept))

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add the sparse form: per column, the number of its indicator that is 1, or null.

        Levels are joined as a table, so a row costs the same however many there are.
        """
        slotted, unseen, n_slots = df, ["0"], 0
        for column, levels in self.levels.items():
            slot = quote_identifier(f"{column}_slot")
            table = create_local_df(
                df.sparkSession,
                list(enumerate(levels, n_slots)),
                f"{slot} int, _level string",
            )
            fits = (
                len(levels) <= MAX_BROADCAST_ROWS
                and sum(map(len, map(str.encode, levels))) <= MAX_BROADCAST_BYTES
            )
            matches = F.expr(f"{quote_identifier(column)} = _level")
            slotted = slotted.join(
                F.broadcast(table) if fits else table.hint("merge"), matches, "left"
            ).drop("_level")
            unseen.append(
                f"int({quote_identifier(column)} IS NOT NULL AND {slot} IS NULL)"
            )
            n_slots += len(levels)
        return with_columns(
            slotted, {"n_slots": str(n_slots), "n_unseen": " + ".join(unseen)}
        )

    def with_active_indicators(
        self, df: DataFrame, name: str, separator: str
    ) -> DataFrame:
        """Add a list of each row's indicators that are 1, as ``<column>_<level>``, by column name."""
        active = [
            f"IF({quote_identifier(f'{column}_slot')} IS NULL, NULL, {literal(f'{column}_')} || {quote_identifier(column)})"
            for column in sorted(self.levels)
        ]
        listed = f"concat_ws({', '.join([literal(separator), *active])})"
        return select(self.with_slots(df), df.columns, **{name: listed})


def get_indicator_names(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """The name that ``safe_names`` gives each level's indicator, for any number of levels."""
    base_name = f"regexp_replace(column_name || '_' || level_value, {literal(UNSAFE_CHARS_PATTERN)}, '_')"
    levels = materialize(
        with_columns(get_category_levels(df, columns), {"base_name": base_name})
    )
    (longest_run,) = levels.selectExpr(
        "max(array_max(split(base_name, '[^_]+')))"
    ).first()
    use = "row_number() OVER (PARTITION BY lower(base_name) ORDER BY level_value, column_name)"
    suffix = f"IF({use} = 1, '', {literal(f'_{longest_run}')} || string({use}))"
    sharing = "count(*) OVER (PARTITION BY lower(base_name))"
    return with_columns(
        levels, {"n_sharing": sharing, "feature_name": f"base_name || {suffix}"}
    )


def build_code_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number each column's levels from 0 in sorted order. The table can be as large as ``df``."""
    levels = unpivot(df, columns, value="level_value").fillna(MISSING_LEVEL)
    counted = aggregate(levels, levels.columns, {"n_rows": "count(*)"})
    numbered = with_row_number(counted, ["level_value"], "place", by=["column_name"])
    return select(numbered, levels.columns, level_code="place - 1", n_rows="n_rows")


def encode_levels(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Put codes in place of levels. A level that the stored table ``codes`` lacks becomes null."""
    return _map_via_code_table(
        df.fillna(MISSING_LEVEL, list(columns)),
        codes,
        columns,
        "level_value",
        "level_code",
    )


def decode_levels(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Put levels back in place of their codes."""
    return _map_via_code_table(df, codes, columns, "level_code", "level_value")


def _map_via_code_table(
    df: DataFrame, codes: DataFrame, columns: Sequence[str], source: str, target: str
) -> DataFrame:
    """One join per column: broadcast if its codes prove few, else shuffled with busy levels salted."""
    is_small = dict(
        aggregate(
            codes,
            ["column_name"],
            {"fits": fits_broadcast(codes.select(source, target))},
        ).collect()
    )
    translated = df
    for column in columns:
        own_codes = codes.filter(f"column_name = {literal(column)}")
        lookup = select(own_codes, [], **{column: source, f"_new_{column}": target})
        if is_small.get(column, True):
            translated = translated.join(F.broadcast(lookup), column, "left")
        else:
            busy = build_key_hash_list(
                own_codes.filter(f"n_rows > {BUSY_KEY_ROWS}"), [source]
            )
            translated = salted_left_join(translated, lookup, [column], busy)
    return select(
        translated,
        [],
        **{c: quote_identifier(f"_new_{c}" if c in columns else c) for c in df.columns},
    )
