"""Utilities for building, merging and removing byte ranges in text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    binary_array,
    flatten_binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    struct_array,
    batched_text_udf,
)

# Sorted, disjoint ranges of zero-based UTF-8 byte offsets. The end is exclusive.
SPANS_TYPE = "array<struct<start: long, end: long>>"


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    """Convert ranges over concatenated texts, which start at ``text_offsets``, to one ``SPANS_TYPE`` list per text."""
    span_offsets = np.searchsorted(starts, text_offsets)
    base_offsets = text_offsets[offsets_to_segment_ids(span_offsets)]
    return list_array(
        struct_array(start=starts - base_offsets, end=ends - base_offsets), span_offsets
    )


def flatten_spans(
    spans: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to ranges over the concatenated texts. Inverse of ``build_span_lists``."""
    base_offsets = text_offsets[offsets_to_segment_ids(spans.offsets.to_numpy())]
    flat_spans = spans.flatten()
    return (
        flat_spans.field("start").to_numpy() + base_offsets,
        flat_spans.field("end").to_numpy() + base_offsets,
    )


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the bytes of each text with its spans removed."""
    data, text_offsets = flatten_binary_array(texts)
    starts, ends = flatten_spans(spans, text_offsets)
    gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, text_offsets)
    ]
    return binary_array(
        np.concatenate([data[start:end] for start, end in gaps]),
        text_offsets - removed_before,
    )


def remove_spans_column(text: Column, spans: Column) -> Column:
    """Apply ``remove_spans`` to a binary column and its spans. Both must be non-null."""
    return batched_text_udf(remove_spans, "binary")(text, spans)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans in bytes."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into maximal disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = starts > np.concatenate([[-1], ends[:-1]])
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def disjoint_origins(num_texts: int) -> np.ndarray:
    """Return base offsets spaced so that ranges from different texts never overlap, regardless of text length."""
    return np.arange(num_texts + 1) << 32


def merge_ranges_column(ranges: Column) -> Column:
    """Merge lists of unsorted, possibly overlapping ranges into a ``SPANS_TYPE`` column."""

    def merge_batch(range_lists):
        text_offsets = disjoint_origins(len(range_lists))
        return build_span_lists(
            *merge_ranges(*flatten_spans(range_lists, text_offsets)), text_offsets
        )

    return F.arrow_udf(merge_batch, SPANS_TYPE)(ranges)
