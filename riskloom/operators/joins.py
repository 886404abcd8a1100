"""Join helpers that guard against oversized broadcasts and key skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import names, quote_identifier
from riskloom.operators.frames import aggregate, select, with_columns
from riskloom.workspace import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

# Keys with more rows than this are treated as hot keys and split across tasks.
BUSY_KEY_ROWS = 20_000
SALTS = 256


def fits_broadcast(df: DataFrame) -> str:
    """Build a SQL aggregate that checks ``df`` against the broadcast row and byte limits. Assumes a flat schema."""
    length_exprs = [
        f"coalesce(octet_length({quote_identifier(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([f"{8 * len(df.columns)}L", *length_exprs])
    return f"count(*) <= {MAX_BROADCAST_ROWS} AND coalesce(sum({row_bytes}), 0) <= {MAX_BROADCAST_BYTES}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize an aggregate for joining back to its source, and broadcast it if it is small enough.

    If it is too large, materializing still gives the join its own shuffle on both sides, which is
    the plan shape Spark needs to split skewed partitions.
    """
    materialized_df = materialize(df)
    (can_broadcast,) = materialized_df.selectExpr(
        fits_broadcast(materialized_df)
    ).first()
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def filter_by_keys(table: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter a large ``table`` to the keys in ``df``, without shuffling it if the keys can be broadcast."""
    return table.join(
        broadcast_if_small(select(df, [key]).distinct()), key, "left_semi"
    )


def anti_join_existing(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return rows of ``df`` whose key is not in a large ``table``, without shuffling all of the table's keys."""
    existing_keys_df = filter_by_keys(select(table, [key]), df, key).distinct()
    return df.join(broadcast_if_small(existing_keys_df), key, "left_anti")


def key_hash(key: Sequence[str]) -> str:
    """Build the hash expression for key lists. Hashing bounds their size; collisions only affect performance."""
    return f"xxhash64({names(key)})"


def build_key_hash_list(
    df: DataFrame, key: Sequence[str], having: str = "TRUE"
) -> DataFrame | None:
    """Return the hashes of keys that satisfy the aggregate condition ``having``, in column ``_listed``.

    The result has a broadcast hint, or is ``None`` if there are too many keys to broadcast.
    """
    grouped_df = aggregate(
        with_columns(df, {"_listed": key_hash(key)}), ["_listed"], {"_meets": having}
    )
    key_hashes = (
        grouped_df.filter("_meets")
        .select("_listed")
        .limit(MAX_BROADCAST_ROWS + 1)
        .toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(key_hashes))
        if key_hashes.num_rows <= MAX_BROADCAST_ROWS
        else None
    )


def join_key_hash_list(
    df: DataFrame, key: Sequence[str], key_hashes_df: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to the output of ``build_key_hash_list`` on the key hash."""
    return df.join(key_hashes_df, F.expr(f"{key_hash(key)} = _listed"), how)


class SkewedKeys(NamedTuple):
    """Hot key hashes, in the ``build_key_hash_list`` format, and row counts for hot and non-hot keys.

    If there are too many hot keys to broadcast, every key is treated as hot.
    """

    hashed: str
    listed: DataFrame | None
    n_busy: int
    n_ordinary: int

    @classmethod
    def among(cls, df: DataFrame, key: Sequence[str], threshold: int) -> SkewedKeys:
        """Find the keys with more than ``threshold`` rows."""
        # Cast before hashing: hashes depend on the data type, and ``df`` may be a union of tables with narrower types.
        cast_exprs = ", ".join(
            f"CAST({quote_identifier(name)} AS {dtype})"
            for name, dtype in select(df, key).dtypes
        )
        hash_expr = f"xxhash64({cast_exprs})"
        key_counts_df = aggregate(
            select(df, [], _key=hash_expr), ["_key"], {"n": "count(*)"}
        )
        summary_df = aggregate(
            select(key_counts_df, ["n"], _listed=f"IF(n > {threshold}, _key, NULL)"),
            ["_listed"],
            {"n": "sum(n)"},
        )
        counts = summary_df.limit(MAX_BROADCAST_ROWS + 2).toArrow()
        hot_key_counts = counts.drop_null().combine_chunks()
        if hot_key_counts.num_rows > MAX_BROADCAST_ROWS:
            return cls(hash_expr, None, df.count(), 0)
        n_rows, n_hot_rows = (
            int(table["n"].to_numpy().sum()) for table in (counts, hot_key_counts)
        )
        hot_keys_df = (
            F.broadcast(
                df.sparkSession.createDataFrame(hot_key_counts.select(["_listed"]))
            )
            if n_hot_rows
            else None
        )
        return cls(hash_expr, hot_keys_df, n_hot_rows, n_rows - n_hot_rows)

    def busy(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key. Assumes ``n_busy > 0``."""
        return (
            df.join(self.listed, F.expr(f"{self.hashed} = _listed"), "left_semi")
            if self.n_ordinary
            else df
        )

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key. Assumes ``n_ordinary > 0``."""
        return (
            df.join(self.listed, F.expr(f"{self.hashed} = _listed"), "left_anti")
            if self.n_busy
            else df
        )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Left-join a large lookup table that has one row per key, salting the keys in ``hot_keys_df``.

    The salt comes from the source partition ID, so it is stable across task retries. Lookup rows for
    hot keys are replicated once per salt. If no hot keys are given, skew handling is left to Spark.
    """
    if hot_keys_df is None or hot_keys_df.isEmpty():
        return df.join(lookup_df, list(key), "left")

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            join_key_hash_list(input_df, key, hot_keys_df, "left")
            .selectExpr("*", f"{salt_expr} AS _salt")
            .drop("_listed")
        )

    salted_df = add_salt(df, f"IF(_listed IS NULL, 0, spark_partition_id() % {SALTS})")
    salted_lookup_df = add_salt(
        lookup_df, f"explode(sequence(0, IF(_listed IS NULL, 0, {SALTS - 1})))"
    )
    return salted_df.join(salted_lookup_df, [*key, "_salt"], "left").drop("_salt")
