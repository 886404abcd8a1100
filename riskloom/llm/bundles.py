"""Efficient shuffling and grouping of small records that far outnumber the documents.

Each task packs its records for a *shard* into a single row, called a *bundle*. Spark shuffles and groups
the bundles, which amortizes the per-row overhead across many records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import binary_array, flatten_binary_array, find_run_offsets
from riskloom.llm.words import mix64

BUNDLE = "shard long, records binary"
# Approximate number of records a task holds in memory, both when bundling and when processing a shard.
SHARD_RECORDS = 1 << 19


def required_shard_count(n_records: int) -> int:
    """Return the number of shards needed for ``n_records`` records."""
    return max(1, math.ceil(n_records / SHARD_RECORDS))


def build_records(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of dtype ``kind`` from equal-length columns. Omitted fields are zero-filled."""
    records = np.zeros(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def coalesce_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate chunks into arrays of about ``SHARD_RECORDS`` records."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (n_buffered := n_buffered + len(chunk)) >= SHARD_RECORDS:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def pack_by_key(records: np.ndarray, keys: np.ndarray) -> list[pa.Array]:
    """Return the distinct keys and, for each key, its records packed into one binary value."""
    order = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[order])
    values = binary_array(
        records.take(order).view(np.uint8), offsets * records.itemsize
    )
    return [pa.array(keys[order[offsets[:-1]]].astype(np.int64)), values]


def bundle_records(
    records: np.ndarray, keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Hash-partition records into bundles by their 64-bit ``keys``, so equal keys go to the same shard."""
    shard_ids = (mix64(keys.view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    return pa.record_batch(pack_by_key(records, shard_ids), ["shard", "records"])


def map_shards(
    bundles: DataFrame,
    kind: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str = BUNDLE,
) -> DataFrame:
    """Call ``func`` once per shard with all of that shard's records. Record order is not guaranteed."""

    def apply(shard_table):
        return pa.table(
            func(
                flatten_binary_array(shard_table["records"].combine_chunks())[0].view(
                    kind
                )
            )
        )

    return bundles.groupBy("shard").applyInArrow(apply, schema)
