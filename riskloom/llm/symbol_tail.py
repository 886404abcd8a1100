"""Distributed lookup and aggregation for tail symbols, which are too numerous to broadcast.

Sequences are partitioned into *blocks* of bounded size, and tail symbols into *shards*. Each block and shard
exchange one *packed row* (``PARCEL``) with values (``figures``) for each shared symbol, however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.llm.arrays import binary_array, flatten_binary_array, find_run_offsets
from riskloom.llm.corpus import write_bucketed
from riskloom.llm.scratch import ScratchDir

# A sequence is a binary value containing one or more symbols of this dtype.
SYMBOL = np.dtype("<u4")
# Target number of symbol occurrences per shard.
SHARD_PLACES = 1 << 18
PARCEL = "shard long, numbers binary, figures binary"

BlockFunction = Callable[
    [Iterable[pa.RecordBatch], np.ndarray, np.ndarray], Iterator[pa.RecordBatch]
]


class TailSymbols(NamedTuple):
    """Symbols that are not broadcast. ``wanted`` holds each ``block``'s lookup requests: packed rows without values."""

    wanted: DataFrame
    shards: int
    scratch: ScratchDir

    def sent(
        self, sums: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Fill the lookup requests with the values from ``sum_by_symbol``, after applying ``transform``."""

        def fill_requests(shard_sums, requests):
            symbols, values = unpack_symbol_values(shard_sums, width)
            values = transform(values).astype(np.float32)
            requested_symbols, offsets = flatten_binary_array(
                requests["numbers"].combine_chunks()
            )
            requested_values = values.take(
                symbols.searchsorted(requested_symbols.view(np.int64)), axis=0
            )
            column = binary_array(
                requested_values.tobytes(),
                offsets // symbols.itemsize * width * requested_values.itemsize,
            )
            return requests.drop_columns("figures").append_column("figures", column)

        cogrouped = sums.groupBy("shard").cogroup(self.wanted.groupBy("shard"))
        return cogrouped.applyInArrow(fill_requests, f"block long, {PARCEL}")


def with_tail(
    sequences: DataFrame, places: DataFrame, head_size: int, scratch: ScratchDir
) -> tuple[DataFrame, TailSymbols | None]:
    """Write tail symbols into the sequences and return the materialized result with its ``TailSymbols``, if any.

    Both tables have ``block`` and ``row``. ``places`` gives the ``symbol`` (at least ``head_size``) that overrides
    a ``position``. Each block assigns its tail symbols consecutive local IDs from ``head_size``, in sorted order.
    """
    num_shards = math.ceil(places.count() / SHARD_PLACES)
    if not num_shards:
        return scratch.store(sequences).frame, None

    def apply_overrides(block, overrides):
        block = block.sort_by("row")
        data, offsets = flatten_binary_array(block["symbols"].combine_chunks())
        rows, positions, symbols = (
            overrides[name].to_numpy() for name in ("row", "position", "symbol")
        )
        updated_symbols = data.view(SYMBOL).copy()
        row_starts = (
            offsets[block["row"].to_numpy().searchsorted(rows)] // SYMBOL.itemsize
        )
        tail_symbols, local_ids = np.unique(symbols, return_inverse=True)
        updated_symbols[row_starts + positions] = head_size + local_ids
        block = block.drop_columns("symbols").append_column(
            "symbols", binary_array(updated_symbols.view(np.uint8), offsets)
        )
        requests = pack_symbol_values(
            tail_symbols, np.zeros((len(tail_symbols), 0)), num_shards
        )
        requests = requests.add_column(
            0, "block", pa.repeat(block["block"][0], len(requests))
        )
        return pa.concat_tables([block, requests], promote_options="default")

    schema = StructType([*sequences.schema, *StructType.fromDDL(PARCEL)]).toNullable()
    combined = (
        sequences.groupBy("block")
        .cogroup(places.groupBy("block"))
        .applyInArrow(apply_overrides, schema)
    )
    # Bucket by block so that each pass shuffles only the packed rows, not the sequences.
    combined = write_bucketed(
        combined, "block", sequences.rdd.getNumPartitions(), f"{scratch.folder}/blocks"
    )
    requests = scratch.store(
        combined.filter("shard IS NOT NULL").select(
            "block", "shard", "numbers", "figures"
        )
    ).frame
    return combined.filter("shard IS NULL").select(sequences.columns), TailSymbols(
        requests, num_shards, scratch
    )


def map_blocks(
    sequences: DataFrame,
    packed_rows: DataFrame | None,
    width: int,
    block_fn: BlockFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``block_fn`` to each block, passing its sequences, its tail symbols and their values.

    If ``packed_rows`` is None, there are no tail symbols and each partition is treated as a block.
    """
    if packed_rows is None:
        empty_tail = np.zeros(0, np.int64), np.zeros((0, width), np.float32)
        return sequences.mapInArrow(
            lambda batches: block_fn(map(_sort_by_length, batches), *empty_tail), schema
        )

    def process_block(block, tail_rows):
        if not len(block):
            return pa.table({})
        return pa.Table.from_batches(
            block_fn(
                _sort_by_length(block).to_batches(),
                *unpack_symbol_values(tail_rows, width),
            )
        )

    return (
        sequences.groupBy("block")
        .cogroup(packed_rows.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _sort_by_length(sequences: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
    """Sort sequences by length, since batching similar lengths minimizes the number of vectorized steps."""
    return sequences.take(pc.sort_indices(pc.binary_length(sequences["symbols"])))


def sum_by_symbol(packed_rows: DataFrame, width: int) -> DataFrame:
    """Sum each symbol's ``width`` values element-wise, returning one packed row per shard."""

    def sum_shard(shard_rows):
        return pack_symbol_values(
            *unpack_symbol_values(shard_rows, width), 1
        ).set_column(0, "shard", shard_rows["shard"][:1])

    return packed_rows.groupBy("shard").applyInArrow(sum_shard, PARCEL)


def pack_symbol_values(
    symbols: np.ndarray, figures: np.ndarray, num_shards: int
) -> pa.Table:
    """Pack symbols and their value vectors (the rows of ``figures``) into one row per shard."""
    order = np.argsort(
        (symbols % num_shards).astype(np.min_scalar_type(num_shards)), kind="stable"
    )
    symbols = symbols[order]
    figures = figures.astype(np.float32, copy=False).take(order, axis=0)
    offsets = find_run_offsets(symbols % num_shards)
    return pa.table(
        {
            "shard": symbols[offsets[:-1]] % num_shards,
            "numbers": binary_array(symbols.tobytes(), offsets * symbols.itemsize),
            "figures": binary_array(
                figures.tobytes(), offsets * figures.shape[1] * figures.itemsize
            ),
        }
    )


def unpack_symbol_values(
    packed_rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows into sorted distinct symbols and the element-wise sums of their ``width`` values."""
    symbol_bytes, value_bytes = (
        b"".join(packed_rows[name].to_pylist()) for name in ("numbers", "figures")
    )
    symbols = np.frombuffer(symbol_bytes, np.int64)
    # Each packed row is already sorted, which speeds up the stable sort.
    order = np.argsort(symbols, kind="stable")
    group_starts = find_run_offsets(symbols[order])[:-1]
    sums = (
        np.frombuffer(value_bytes, np.float32)
        .reshape(len(symbols), width)
        .take(order, axis=0)
    )
    if len(group_starts) < len(symbols):
        sums = np.add.reduceat(sums.astype(float), group_starts).astype(np.float32)
    return symbols[order[group_starts]], sums
