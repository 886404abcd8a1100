"""Detect and remove benchmark contamination using a broadcast hash index of word n-grams."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    flatten_binary_array,
    offsets_to_segment_ids,
    ranges,
    struct_array,
    batched_text_udf,
)
from riskloom.llm.corpus import utf8_bytes, column, temp_column_name, with_struct_fields
from riskloom.llm.spans import (
    SPANS_TYPE,
    remove_spans_column,
    flatten_spans,
    build_span_lists,
)
from riskloom.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    window_hashes,
)
from riskloom.operators.frames import spread
from riskloom.workspace import materialize

MAX_BENCHMARK_BYTES = 8 << 20

_FILTER_BITS = 22
_FINDINGS = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}"


class NgramIndex(NamedTuple):
    """Index of the benchmark n-grams of one length, sorted by hash.

    N-gram ``i`` has the normalized text ``spellings[i]`` and occurs in ``items[owners[i]:owners[i + 1]]``.
    ``maybe`` is a prefilter on the leading hash bits that lets most corpus n-grams skip the binary search.
    """

    width: int
    maybe: np.ndarray
    hashes: np.ndarray
    spellings: pa.Array
    owners: np.ndarray
    items: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is ``width`` consecutive words of a benchmark item, or all the words of a shorter item. A document
    word counts as a hit if it is part of a matching n-gram; candidates are found by hash and verified
    against the text. ``item_ids`` holds the matched item ids, sorted as strings, and ``spans`` holds
    the UTF-8 byte ranges of consecutive matched words.

    Null texts have no words. Rows that share an item id count as one item; an item with a null id
    still matches but is omitted from ``item_ids``. Duplicate documents get the same result. An empty
    benchmark produces no matches.

    The corpus is not shuffled. A benchmark larger than ``max_benchmark_bytes`` is broadcast in chunks
    of about that size, with one pass over the corpus per chunk.
    """
    result_col = temp_column_name(docs)
    scanned_df = _scan_documents(
        docs,
        result_col,
        benchmark,
        width,
        text,
        item_id,
        item_text,
        max_benchmark_bytes,
    )
    return with_struct_fields(scanned_df, F.col(result_col)).drop(result_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    width: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Remove the ``"documents"`` that ``find_contamination`` flags, or only their matching ``"spans"``.

    The input columns are preserved, and null texts stay null.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}.")
    result_col = temp_column_name(docs)
    scanned_df = _scan_documents(
        docs,
        result_col,
        benchmark,
        width,
        text,
        item_id,
        item_text,
        max_benchmark_bytes,
    )
    if remove == "documents":
        return scanned_df.filter(F.col(result_col).n_hit == 0).drop(result_col)
    cleaned_text = remove_spans_column(utf8_bytes(text), F.col(result_col).spans).cast(
        "string"
    )
    return scanned_df.withColumn(
        text, F.when(column(text).isNotNull(), cleaned_text)
    ).drop(result_col)


def _scan_documents(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    width: int,
    text: str,
    item_id: str,
    item_text: str,
    max_bytes: int,
) -> DataFrame:
    """Add the struct column ``name`` with each document's matches, accumulated over all benchmark chunks."""
    items_df = benchmark.select(
        column(item_id).cast("string").alias("id"), utf8_bytes(item_text).alias("text")
    ).distinct()
    empty_result = F.expr(
        f"CAST(struct(0, 0, array(), array()) AS STRUCT<{_FINDINGS}>)"
    )
    scanned_df = spread(docs).withColumn(name, empty_result)
    for chunk_idx, chunk in enumerate(_split_benchmark(items_df, max_bytes)):
        indexes = [
            tuple(index)
            for index in _build_ngram_indexes(chunk["text"].combine_chunks(), width)
        ]
        index_bc = docs.sparkSession.sparkContext.broadcast(
            (chunk["id"].to_pylist(), indexes)
        )
        scan_udf = batched_text_udf(
            lambda texts, before, index_bc=index_bc: _scan(
                texts, before, *index_bc.value
            ),
            _FINDINGS,
        )
        scanned_df = (materialize(scanned_df) if chunk_idx else scanned_df).withColumn(
            name, scan_udf(utf8_bytes(text), name)
        )
    return scanned_df


def _split_benchmark(
    items_df: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively hash-partition the items until each chunk fits in ``max_bytes`` or holds a single item."""
    n_items, n_bytes = items_df.selectExpr(
        "count(*)", "sum(octet_length(text) + coalesce(octet_length(id), 0) + 8)"
    ).first()
    if n_items == 1 or (n_items and n_bytes <= max_bytes):
        yield items_df.toArrow()
    elif n_items:
        n_buckets = min(n_items, math.ceil(1.25 * n_bytes / max_bytes))
        for bucket in range(n_buckets):
            yield from _split_benchmark(
                items_df.filter(
                    f"pmod(xxhash64({depth}, id, text), {n_buckets}) = {bucket}"
                ),
                max_bytes,
                depth + 1,
            )


def _ngram_texts(words: TokenizedTexts, starts: np.ndarray, width: int) -> pa.Array:
    """Return the normalized text of the n-grams that begin at the word indices ``starts``."""
    tokens = words.spellings()
    return pc.binary_join_element_wise(
        *[tokens.take(starts + offset) for offset in range(width)], b" "
    )


def _build_ngram_indexes(texts: pa.Array, max_width: int) -> Iterator[NgramIndex]:
    words = split_words(texts, NON_ALPHANUMERIC)
    word_hashes = words.hashes()
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, max_width)
    for width in np.unique(widths[widths > 0]).tolist():
        items = np.flatnonzero(widths == width)
        ngram_counts = lengths[items] - width + 1
        starts = ranges(words.bounds[items], ngram_counts)
        hashes = window_hashes(word_hashes, width)[starts]
        ngrams = pa.table(
            {
                "hash": hashes,
                "spelling": _ngram_texts(words, starts, width),
                "item": items.repeat(ngram_counts),
            }
        )
        ngrams = (
            ngrams.group_by(["hash", "spelling"])
            .aggregate([("item", "distinct")])
            .sort_by("hash")
        )
        postings = ngrams["item_distinct"].combine_chunks()
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[hashes >> 64 - _FILTER_BITS] = True
        ngram_texts = ngrams["spelling"].combine_chunks()
        yield NgramIndex(
            width,
            prefilter,
            ngrams["hash"].to_numpy(),
            ngram_texts,
            postings.offsets.to_numpy(),
            postings.values.to_numpy(),
        )


def _find_ngram_matches(
    words: TokenizedTexts, word_hashes: np.ndarray, index: NgramIndex
) -> tuple[np.ndarray, ...]:
    """Return the text index, starting word index and n-gram id of every verified match."""
    hashes = window_hashes(word_hashes, index.width)
    starts = np.flatnonzero(index.maybe[(hashes >> 64 - _FILTER_BITS).view(np.int64)])
    low, high = (
        np.searchsorted(index.hashes, hashes[starts], side)
        for side in ("left", "right")
    )
    starts, ngram_ids = starts.repeat(high - low), ranges(low, high - low)
    text_ids = np.searchsorted(words.bounds, starts, "right") - 1
    is_equal = pc.equal(
        _ngram_texts(words, starts, index.width), index.spellings.take(ngram_ids)
    )
    is_match = is_equal.to_numpy(zero_copy_only=False) & (
        starts + index.width <= words.bounds[text_ids + 1]
    )
    return text_ids[is_match], starts[is_match], ngram_ids[is_match]


def _scan(
    texts: pa.Array, before: pa.Array, ids: list[str | None], indexes: list[tuple]
) -> pa.Array:
    words = split_words(texts, NON_ALPHANUMERIC)
    text_offsets = flatten_binary_array(texts)[1]
    word_hashes = words.hashes()
    is_hit = np.zeros(len(word_hashes), bool)
    low, high = (
        np.searchsorted(words.starts, bounds)
        for bounds in flatten_spans(before.field("spans"), text_offsets)
    )
    is_hit[ranges(low, high - low)] = True

    matched_items = defaultdict(set)
    for index in map(NgramIndex._make, indexes):
        text_ids, starts, ngram_ids = _find_ngram_matches(words, word_hashes, index)
        for offset in range(index.width):
            is_hit[starts + offset] = True
        for text_id, ngram_id in set(zip(text_ids.tolist(), ngram_ids.tolist())):
            matched_items[text_id].update(
                ids[item]
                for item in index.items[
                    index.owners[ngram_id] : index.owners[ngram_id + 1]
                ]
            )
    item_ids = before.field("item_ids").to_pylist()
    for text_id, new_ids in matched_items.items():
        item_ids[text_id] = sorted(new_ids.union(item_ids[text_id]) - {None})

    hits = np.flatnonzero(is_hit)
    hit_offsets = np.searchsorted(hits, words.bounds)
    text_ids = offsets_to_segment_ids(hit_offsets)
    # Adding the text index creates a gap between consecutive texts, so spans never cross a text boundary.
    is_span_start = np.diff(hits + text_ids, prepend=-2) > 1
    first_words = hits[is_span_start]
    last_words = hits[np.roll(is_span_start, -1)]
    return struct_array(
        n_words=np.diff(words.bounds),
        n_hit=np.diff(hit_offsets),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        spans=build_span_lists(
            words.starts[first_words], words.ends(last_words), text_offsets
        ),
    )
