"""Remove long repeated substrings from a corpus using sharded suffix arrays.

A window is a byte string of the given length. Its anchor (minimizer) is the minimum hash of its short
substrings, so equal windows have equal anchors regardless of position. Consecutive windows with the
same anchor form a chunk. Sharding chunks by anchor puts all occurrences of a window in one suffix
array, where they are adjacent and share a prefix of at least the window length.

Most text has a unique anchor and is never shuffled. Identical chunks are deduplicated before the
shuffle, and anchors that still have too many chunks are split using longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    flatten_binary_array,
    flatten_list_array,
    offsets_to_segment_ids,
    ranges,
    split_batches,
    sliding_reduce,
    rebatch_by_key,
)
from riskloom.llm.corpus import Corpus
from riskloom.llm.induced_sorting import MAX_PREFIX, SuffixBlock, sort_suffixes
from riskloom.llm.scratch import ScratchDir, keep
from riskloom.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    remove_spans_column,
    disjoint_origins,
    build_span_lists,
    merge_ranges,
)
from riskloom.llm.spill_queue import SpillQueue, temp_spill_dir
from riskloom.llm.words import hash_multipliers
from riskloom.operators.frames import union_all

# Anchor length for each successive chunking pass, as a fraction of the window length.
ANCHOR_SHARES = (0.16, 0.64, 0.92, 1.0)
MAX_PIECE_WINDOWS = 512

_LOCATION_SCHEMA = "row long, start int, windows int, anchor long, echo boolean"


class ShardingConfig(NamedTuple):
    """Limits on per-task memory usage. These do not affect the result.

    Each suffix array covers up to ``shard_bytes``, and each of its queues holds ``queue_entries`` in
    memory. An anchor with more than ``crowd`` distinct chunks is treated as skewed and split.
    """

    shard_bytes: int = 12 << 20
    queue_entries: int = 1 << 22
    crowd: int = 2048


def remove_repeated_substrings(
    docs: DataFrame,
    text: str = "text",
    length: int = 200,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add ``n_bytes``, ``spans``, ``n_removed`` and ``kept_bytes`` to every document.

    A UTF-8 byte is removed if it is part of a ``length``-byte substring that also occurs elsewhere, in
    the same document or another. All occurrences are removed; they may overlap but never cross document
    boundaries. ``spans`` holds the maximal removed ranges. ``kept_bytes`` is binary because a range may
    end inside a character. The result is exact: hashes only select candidates for byte comparison.

    Null text is treated as empty. Duplicate rows count as repeats, so their text is removed entirely if
    it has at least ``length`` bytes. Empty input returns an empty DataFrame.
    """
    if not 2 <= length <= MAX_PREFIX:
        raise ValueError(f"length must be between 2 and {MAX_PREFIX}.")
    corpus = Corpus.pin(docs)
    text_bytes = Corpus.bytes(text).alias("text")
    with ScratchDir(docs.sparkSession, "repeated-substrings") as scratch:
        candidates = _find_candidate_locations(
            corpus.frame.select("row", text_bytes), length, scratch
        )
        chunks = corpus.joined(candidates).select(
            "row", "places", F.explode(F.array(text_bytes)).alias("text")
        )
        chunks = chunks.selectExpr("row", "text", "inline(places)").selectExpr(
            "anchor",
            f"substring(text, start + 1, windows + {length - 1}) AS text",
            "row",
            "start",
            "1L AS copies",
        )
        unique_windows = _find_unique_windows(chunks, length, sharding, scratch)
        # Candidate windows are repeated unless found unique, so each boundary toggles between the two states.
        boundaries = candidates.selectExpr(
            "row",
            "flatten(transform(places, p -> array(p.start, p.start + p.windows))) edges",
        )
        boundaries = boundaries.union(
            unique_windows.select("row", F.array("start", "end"))
        ).repartition("row")
        boundaries = boundaries.groupBy("row").agg(
            F.flatten(F.collect_list("edges")).alias("edges")
        )
        to_spans = F.arrow_udf(
            lambda boundary_lists: _spans_between(boundary_lists, length), SPANS_TYPE
        )
        repeated_spans = keep(
            boundaries.select("row", to_spans("edges").alias("spans")), "repeated-spans"
        ).frame

    docs_with_spans = corpus.joined(repeated_spans, "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    result = F.struct(
        F.octet_length(text_bytes).cast("long").alias("n_bytes"),
        "spans",
        total_span_length(F.col("spans")).alias("n_removed"),
        remove_spans_column(Corpus.bytes(text), F.col("spans")).alias("kept_bytes"),
    )
    return Corpus.restore(docs_with_spans, result)


def _find_candidate_locations(
    texts: DataFrame, length: int, scratch: ScratchDir
) -> DataFrame:
    """Return ``(row, places)`` with the locations of chunks whose anchor occurs more than once."""
    with ScratchDir(texts.sparkSession, "anchors") as anchor_scratch:
        locations = anchor_scratch.store(
            texts.mapInArrow(partial(_locate_chunks, length), _LOCATION_SCHEMA)
        ).frame
        anchors = locations.groupBy("anchor").agg(
            F.expr("count(*) > 1 OR bool_or(echo) AS shared")
        )
        repeated_anchors = anchor_scratch.store(
            anchors.filter("shared").select("anchor")
        ).frame
        candidates = (
            locations.join(repeated_anchors.hint("shuffle_hash"), "anchor")
            .repartition("row")
            .groupBy("row")
        )
        return scratch.store(
            candidates.agg(
                F.expr("collect_list(struct(start, windows, anchor)) AS places")
            )
        ).frame


def _find_unique_windows(
    chunks: DataFrame, length: int, sharding: ShardingConfig, scratch: ScratchDir
) -> DataFrame:
    """Return ``(row, start, end)`` for each run of windows that occur only once across all chunks."""
    shard_inputs, total_bytes = [], 0
    for next_anchor_share in [*ANCHOR_SHARES[1:], None]:
        # A chunk's location only matters if it has no duplicates, in which case min() returns it unchanged.
        agg_exprs = map(
            F.expr, ("min(row) AS row", "min(start) AS start", "sum(copies) AS copies")
        )
        deduplicated = scratch.store(chunks.groupBy("anchor", "text").agg(*agg_exprs))
        total_bytes += deduplicated.size
        skewed_anchors = scratch.store(
            deduplicated.frame.groupBy("anchor")
            .count()
            .filter(f"count > {sharding.crowd}")
        )
        if not (next_anchor_share and skewed_anchors.rows):
            shard_inputs.append(deduplicated.frame)
            break
        shard_inputs.append(
            deduplicated.frame.join(skewed_anchors.for_join(), "anchor", "left_anti")
        )
        chunks = deduplicated.frame.join(
            skewed_anchors.for_join(), "anchor", "left_semi"
        )
        chunks = chunks.mapInArrow(
            partial(_extract_chunks, length, next_anchor_share),
            deduplicated.frame.schema,
        )

    num_partitions = max(
        chunks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / sharding.shard_bytes),
    )
    shards = (
        union_all(shard_inputs)
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor")
    )
    return shards.mapInArrow(
        partial(_scan_unique_windows, length, sharding, scratch.uri()),
        "row long, start int, end int",
    )


class TextChunks(NamedTuple):
    """Parallel arrays with each chunk's source text index, start offset, window count and anchor.

    ``echo`` flags chunks in which the anchor occurs more than once, which may contain internal repeats.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    echo: np.ndarray


def split_into_chunks(texts: pa.Array, length: int, anchor_share: float) -> TextChunks:
    """Split each text into chunks of consecutive windows that share an anchor."""
    data, text_offsets = flatten_binary_array(texts)
    anchor_length = math.ceil(length * anchor_share)
    multipliers = iter(hash_multipliers(16))
    hashes = sliding_reduce(
        lambda left, right: left * next(multipliers) + right,
        hash_multipliers(256).take(data),
        anchor_length,
    )
    anchors = sliding_reduce(np.minimum, hashes, length - anchor_length + 1)
    same_anchor = anchors[1:] == anchors[:-1]
    repeat_positions = np.flatnonzero(
        same_anchor & (hashes[: len(same_anchor)] == anchors[1:])
    )

    window_limits = np.maximum(text_offsets[1:] - length + 1, text_offsets[:-1])
    boundaries = np.unique(
        np.concatenate([np.flatnonzero(~same_anchor) + 1, text_offsets, window_limits])
    )
    chunk_counts = (np.diff(boundaries) - 1) // MAX_PIECE_WINDOWS + 1
    boundaries = np.append(
        boundaries[:-1].repeat(chunk_counts)
        + MAX_PIECE_WINDOWS * ranges(0, chunk_counts),
        boundaries[-1],
    )
    text_ids = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < window_limits[text_ids]
    text_ids = text_ids[is_valid]
    starts = boundaries[:-1][is_valid]
    ends = boundaries[1:][is_valid]
    local_starts = (starts - text_offsets[text_ids]).astype(np.int32)
    window_counts = (ends - starts).astype(np.int32)
    has_repeated_anchor = np.searchsorted(repeat_positions, ends - 1) > np.searchsorted(
        repeat_positions, starts
    )
    return TextChunks(
        text_ids,
        local_starts,
        window_counts,
        anchors[starts].view(np.int64),
        has_repeated_anchor,
    )


def _locate_chunks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        fields = split_into_chunks(batch["text"], length, ANCHOR_SHARES[0])._asdict()
        yield pa.record_batch({"row": batch["row"].take(fields.pop("text"))} | fields)


def _extract_chunks(
    length: int, anchor_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        chunks, texts = (
            split_into_chunks(batch["text"], length, anchor_share),
            batch["text"].to_pylist(),
        )
        bounds = zip(
            chunks.text.tolist(),
            chunks.start.tolist(),
            (chunks.start + chunks.windows + length - 1).tolist(),
        )
        yield pa.record_batch(
            {
                "anchor": chunks.anchor,
                "text": [texts[text_id][start:end] for text_id, start, end in bounds],
                "row": batch["row"].take(chunks.text),
                "start": batch["start"].to_numpy()[chunks.text] + chunks.start,
                "copies": batch["copies"].take(chunks.text),
            }
        )


def _scan_unique_windows(
    length: int,
    sharding: ShardingConfig,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of unique windows in each shard of chunks."""
    for shard in rebatch_by_key(batches, "anchor", sharding.shard_bytes):
        # Skip anchors whose chunks all have duplicates, since none of their windows can be unique.
        shard = shard.filter(
            pc.is_in(
                shard["anchor"], shard["anchor"].filter(pc.equal(shard["copies"], 1))
            )
        )
        data, chunk_offsets = flatten_binary_array(shard["text"])
        window_counts = np.diff(chunk_offsets) - length + 1
        run_lengths = np.stack(
            [window_counts, np.full(len(window_counts), length - 1)], axis=1
        ).ravel()
        is_window = np.tile([True, False], len(window_counts)).repeat(run_lengths)
        with temp_spill_dir(folder) as spill_fs:
            suffixes = sort_suffixes(
                data,
                length,
                partial(SpillQueue, page_size=sharding.queue_entries, store=spill_fs),
            )
            is_unique = _unmark_duplicate_windows(is_window, suffixes, length)
        is_unique &= (shard["copies"].to_numpy() == 1).repeat(np.diff(chunk_offsets))

        starts, ends = (
            np.flatnonzero(np.diff(is_unique, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        chunk_ids = np.searchsorted(chunk_offsets, starts, "right") - 1
        shift = shard["start"].to_numpy()[chunk_ids] - chunk_offsets[chunk_ids]
        bounds = {
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
        }
        yield pa.record_batch({"row": shard["row"].take(chunk_ids)} | bounds)


def _unmark_duplicate_windows(
    is_window: np.ndarray, suffixes: Iterator[SuffixBlock], length: int
) -> np.ndarray:
    """Unmark windows that share a ``length``-byte prefix with the previous or next window in suffix order."""
    is_unique = is_window.copy()
    last_position = 0
    last_group_id = -1
    group_offset = 0
    for positions, lcp in suffixes:
        group_ids = group_offset + np.cumsum(lcp < length)
        group_offset = group_ids[-1]
        window_mask = is_window[positions]
        positions = np.append(last_position, positions[window_mask])
        group_ids = np.append(last_group_id, group_ids[window_mask])
        duplicates = np.flatnonzero(group_ids[1:] == group_ids[:-1])
        is_unique[positions[duplicates]] = is_unique[positions[duplicates + 1]] = False
        last_position = positions[-1]
        last_group_id = group_ids[-1]
    return is_unique


def _spans_between(boundaries: pa.Array, length: int) -> pa.Array:
    values, offsets = flatten_list_array(boundaries)
    text_offsets = disjoint_origins(len(boundaries))
    starts, ends = (
        np.sort(values + text_offsets[offsets_to_segment_ids(offsets)]).reshape(-1, 2).T
    )
    return build_span_lists(
        *merge_ranges(starts[starts < ends], ends[starts < ends] + length - 1),
        text_offsets,
    )
