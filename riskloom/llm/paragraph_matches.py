"""The two high-volume shuffles of paragraph deduplication, each with a record for every few words of the corpus.

To avoid data skew, each task resolves what it can on the map side and spreads those records across
the shards. A passage that appears in every document therefore does not overload a single shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import find_run_offsets
from riskloom.llm.bundles import (
    bundle_records,
    map_shards,
    coalesce_records,
    pack_by_key,
    build_records,
)
from riskloom.llm.spans import (
    SPANS_TYPE,
    disjoint_origins,
    build_span_lists,
    merge_ranges,
)
from riskloom.llm.words import mix64

LOCATION_DTYPE = np.dtype([("row", "<i8"), ("start", "<i4"), ("end", "<i4")])
POSTING_DTYPE = np.dtype(
    [*LOCATION_DTYPE.descr, ("key", "<u8"), ("floating", "?"), ("busy", "?")]
)
# ``turn`` is the document order: the row with the lower value is the earlier document.
RUN_DTYPE = np.dtype(
    [*LOCATION_DTYPE.descr, ("turn", "<i8"), ("digest", "<u8", 2), ("later", "?")]
)

# A key is hot (flagged ``busy``) if it has more than this many postings in a single batch of a task.
HOT_KEY_POSTINGS = 64


def shard_postings(
    pieces: Iterable[np.ndarray], shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition ``POSTING_DTYPE`` records into bundles by key.

    For a hot key, one representative posting per batch goes to the key's shard and the rest are spread out.
    """
    for postings in coalesce_records(pieces):
        keys = postings["key"].copy()
        sorted_keys = np.sort(postings["key"])
        hot_keys = np.unique(
            sorted_keys[HOT_KEY_POSTINGS:][
                sorted_keys[HOT_KEY_POSTINGS:] == sorted_keys[:-HOT_KEY_POSTINGS]
            ]
        )
        if len(hot_keys):
            postings["busy"] = (
                hot_keys.take(hot_keys.searchsorted(keys), mode="clip") == keys
            )
            hot_indices = np.flatnonzero(postings["busy"])
            spread_indices = np.delete(
                hot_indices, np.unique(keys[hot_indices], return_index=True)[1]
            )
            keys[spread_indices] = _member_ids(postings)[spread_indices]
        yield bundle_records(postings, keys, shards)


def find_colliding_postings(bundles: DataFrame, shards: int) -> DataFrame:
    """Return ``(row, hits)`` for the postings from ``shard_postings`` that share a key, replacing it with a bucket id.

    Keys with the same members get the same bucket id unless they are hot, so a pair that collides on many
    keys is compared only once. Postings flagged ``floating`` need no bucket id and get 0.
    """

    def find_collisions(postings: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(postings["key"])
        group_sizes = np.diff(find_run_offsets(postings["key"][order]))
        hits = postings.take(order[(group_sizes > 1).repeat(group_sizes)])
        group_sizes = group_sizes[group_sizes > 1]
        group_starts = np.cumsum(group_sizes) - group_sizes
        member_ids = _member_ids(hits)
        bucket_ids = mix64(
            mix64(group_sizes.astype(np.uint64))
            + np.minimum.reduceat(member_ids, group_starts)
        )
        bucket_ids = mix64(bucket_ids + np.maximum.reduceat(member_ids, group_starts))
        bucket_ids = np.where(
            np.logical_or.reduceat(hits["busy"], group_starts),
            hits["key"][group_starts],
            bucket_ids,
        )
        hits["key"] = bucket_ids.repeat(group_sizes) * ~hits["floating"]
        return bundle_records(hits, hits["row"], shards)

    def group_by_row(hits: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(pack_by_key(hits, hits["row"]), ["row", "hits"])

    return map_shards(
        map_shards(bundles, POSTING_DTYPE, find_collisions),
        POSTING_DTYPE,
        group_by_row,
        "row long, hits binary",
    )


def shard_runs(pieces: Iterable[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Partition ``RUN_DTYPE`` records into bundles.

    Only the runs from a digest's earliest document in the batch need to go to that digest's shard.
    The rest are known duplicates and are spread out.
    """
    for runs in coalesce_records(pieces):
        runs["later"] = _has_earlier_duplicate(runs)
        yield bundle_records(
            runs,
            np.where(runs["later"], _member_ids(runs), runs["digest"][:, 0]),
            shards,
        )


def find_duplicate_runs(bundles: DataFrame, shards: int) -> DataFrame:
    """Return merged ``(row, start, end)`` spans of the runs from ``shard_runs`` that also occur in an earlier document."""

    def select_duplicates(runs: np.ndarray) -> pa.RecordBatch:
        runs = runs.compress(runs["later"] | _has_earlier_duplicate(runs))
        return bundle_records(
            build_records(
                LOCATION_DTYPE, **{name: runs[name] for name in LOCATION_DTYPE.names}
            ),
            runs["row"],
            shards,
        )

    def merge_spans_by_row(locations: np.ndarray) -> pa.RecordBatch:
        rows, row_indices = np.unique(locations["row"], return_inverse=True)
        origins = disjoint_origins(len(rows))
        merged_ranges = merge_ranges(
            origins[row_indices] + locations["start"],
            origins[row_indices] + locations["end"],
        )
        return pa.record_batch(
            {"row": rows, "spans": build_span_lists(*merged_ranges, origins)}
        )

    spans_df = map_shards(
        map_shards(bundles, RUN_DTYPE, select_duplicates),
        LOCATION_DTYPE,
        merge_spans_by_row,
        f"row long, spans {SPANS_TYPE}",
    )
    return spans_df.selectExpr("row", "inline(spans)")


def _member_ids(locations: np.ndarray) -> np.ndarray:
    return (locations["row"] ^ (locations["start"].astype(np.int64) << 16)).view(
        np.uint64
    )


def _has_earlier_duplicate(runs: np.ndarray) -> np.ndarray:
    """Return a mask of the runs whose digest also occurs in an earlier document within ``runs``."""
    order = np.lexsort(runs["digest"].T)
    (low, high), doc_order = (half[order] for half in runs["digest"].T), runs["turn"][
        order
    ]
    group_starts = np.flatnonzero(
        np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
    )
    is_duplicate = np.empty(len(runs), bool)
    is_duplicate[order] = doc_order > np.minimum.reduceat(
        doc_order, group_starts
    ).repeat(np.diff(group_starts, append=len(runs)))
    return is_duplicate
