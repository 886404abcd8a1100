"""Deduplicate paragraphs and passages across documents using MinHash locality-sensitive hashing (LSH).

Paragraphs are bucketed by the bands of their MinHash signatures. Colliding candidates are verified by the
exact Jaccard similarity of their shingles, the verified pairs are clustered, and each cluster is kept
only in its first document. Lines too short to be paragraphs are merged with the short lines that follow.

Line matching misses passages that are embedded within a line or span several short lines. These are
detected with winnowed runs (flagged ``floating``): fixed-length word sequences whose start positions
depend only on their content, so every copy of a passage yields the same runs. A winnowed run has a
single band and is clustered only with exact duplicates. Matching runs then act as seeds for a
seed-and-extend step: wherever the copies of a seed diverge, all neighbouring runs are compared as well,
which locates the exact word at which each match ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.arrays import (
    flatten_binary_array,
    list_array,
    offsets_to_segment_ids,
    ranges,
    split_batches,
    sliding_reduce,
)
from riskloom.llm.bundles import BUNDLE, build_records, required_shard_count
from riskloom.llm.corpus import Corpus
from riskloom.llm.paragraph_matches import (
    POSTING_DTYPE,
    RUN_DTYPE,
    find_colliding_postings,
    shard_postings,
    shard_runs,
    find_duplicate_runs,
)
from riskloom.llm.scratch import ScratchDir, keep, look_up
from riskloom.llm.similar_sets import (
    SimilarityPredicate,
    find_cluster_representatives,
    group_by_digest,
    jaccard_at_least,
    find_spanning_edges,
)
from riskloom.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    remove_spans_column,
    merge_ranges_column,
)
from riskloom.llm.words import (
    HashedSets,
    TokenizedTexts,
    mix64,
    hash_multipliers,
    shingle_sets,
    split_words,
    window_hashes,
)

_RANGE_SCHEMA = "start int, end int"
_PARAGRAPH_SCHEMA = f"{_RANGE_SCHEMA}, digest binary, buckets array<long>, payload array<long>, before long, after long, joined boolean"
# Low estimate of the bytes per word, including its separator. Only used to size shards.
_WORD_BYTES = 5


def remove_repeated_paragraphs(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    min_words: int = 36,
    passage_words: int = 50,
    recall: float = 0.999,
) -> DataFrame:
    """Deduplicate paragraphs across documents, adding ``spans``, ``n_removed`` and ``kept_text`` columns.

    A paragraph is a line of at least ``min_words`` words, or a winnowed run of exactly that many.
    Words are split on ASCII whitespace, with A-Z lower-cased. Two lines match if their sets of
    ``width``-word shingles have a Jaccard similarity of at least ``threshold``. The LSH bands are tuned to
    detect a pair exactly at the threshold with probability ``recall``.

    Consecutive shorter lines are merged into one paragraph if they total at least ``min_words``. So is the
    shortest sequence of them, starting at any line, that reaches ``passage_words``. Merged lines are removed
    only from the first to the last shingle shared with the kept copy, which preserves unrelated adjacent lines.

    Each cluster is kept in the document with the smallest id (nulls last) and removed from all others;
    among duplicate rows, only one keeps it. Any passage of ``passage_words`` words shared by two documents
    is removed in full from the later one, as is a shorter passage containing a matched winnowed run.
    Repeats within a single document are kept.

    ``spans`` holds the removed UTF-8 byte ranges and ``n_removed`` their total length in bytes. Null and
    empty texts are unchanged, and an empty input produces an empty result.
    """
    if not width <= min_words <= passage_words:
        raise ValueError(
            "A paragraph must be at least as long as a shingle, and no longer than a passage."
        )
    is_similar = jaccard_at_least(threshold)
    scanner = ParagraphScanner(
        width, min_words, passage_words, *tune_bands(threshold, recall)
    )
    corpus = Corpus.pin(docs)
    text_col = Corpus.bytes(text).alias("text")
    rank_text_cols = [Corpus.rank(doc_id).alias("rank"), text_col]
    with ScratchDir(docs.sparkSession, "repeated-paragraphs") as scratch:
        with ScratchDir(docs.sparkSession, "paragraph-clusters") as cluster_scratch:
            hits = cluster_scratch.store(
                _find_lsh_collisions(corpus.frame.select("row", text_col), scanner)
            ).frame
            candidates = cluster_scratch.store(
                _rescan_matched_rows(
                    corpus, rank_text_cols, hits, scanner.describe, _PARAGRAPH_SCHEMA
                )
            ).frame
            seeds = scratch.store(
                _find_boundary_seeds(candidates, cluster_scratch)
            ).frame
            full_ranges, to_trim = _find_cluster_duplicates(
                candidates, is_similar, cluster_scratch
            )
            trimmed_ranges = _rescan_matched_rows(
                corpus, rank_text_cols, to_trim, scanner.trim, _RANGE_SCHEMA
            ).select("rank.row", "start", "end")
            duplicates = scratch.store(full_ranges.union(trimmed_ranges)).frame
        removals = duplicates.union(
            _find_boundary_duplicates(corpus, rank_text_cols, seeds, scanner, scratch)
        ).groupBy("row")
        removals = removals.agg(
            F.collect_list(F.struct("start", "end")).alias("ranges")
        )
        removals = keep(
            removals.select("row", merge_ranges_column(F.col("ranges")).alias("spans")),
            "paragraph-removals",
        ).frame

    rows = corpus.joined(removals, "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    kept_text = F.when(
        Corpus.input(text).isNotNull(),
        remove_spans_column(Corpus.bytes(text), F.col("spans")).cast("string"),
    )
    result = F.struct(
        "spans",
        total_span_length(F.col("spans")).alias("n_removed"),
        kept_text.alias("kept_text"),
    )
    return Corpus.restore(rows, result)


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 32
) -> tuple[int, int]:
    """Return the LSH ``(bands, rows)`` that reach ``recall`` at ``threshold``, maximizing rows within ``max_hashes``."""
    for rows in range(max_hashes, 0, -1):
        bands = (
            1
            if threshold == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        )
        if bands * rows <= max_hashes:
            break
    return bands, rows


def _find_lsh_collisions(texts: DataFrame, scanner: ParagraphScanner) -> DataFrame:
    """Return ``(row, hits)`` listing each paragraph and LSH bucket in which it collides with another paragraph."""
    line_count_sql = r"1 + length(text) - octet_length(replace(string(text), '\n'))"
    n_bytes, n_lines = (
        texts.selectExpr(
            "sum(length(text)) AS bytes", f"sum({line_count_sql}) AS lines"
        )
        .fillna(0)
        .first()
    )
    # On average, winnowing selects two out of every ``reach + 2`` runs.
    n_shards = required_shard_count(
        scanner.bands * n_lines + 2 * n_bytes // (_WORD_BYTES * (scanner.reach + 2))
    )
    return find_colliding_postings(
        texts.mapInArrow(
            lambda batches: shard_postings(scanner.post(batches), n_shards), BUNDLE
        ),
        n_shards,
    )


def _find_cluster_duplicates(
    candidates: DataFrame, is_similar: SimilarityPredicate, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the paragraphs outside their cluster's first document, split into full removals and those to trim."""
    # A cluster of lines is identified by the digest of its first member.
    rank_with_cluster = F.col("rank").withField(
        "cluster", F.expr("IF(size(buckets) > 0, digest, NULL)")
    )
    nodes = group_by_digest(
        candidates.withColumn("rank", rank_with_cluster), "buckets", "payload"
    )
    nodes = scratch.store(
        nodes.withColumn("node", F.monotonically_increasing_id())
    ).frame

    members = nodes.selectExpr(
        "explode(buckets) AS bucket", "node", "payload", "copies AS centrality"
    )
    shared_buckets = scratch.store(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    edges = find_spanning_edges(
        scratch.store(members.join(shared_buckets.for_join(), "bucket")).frame,
        is_similar,
        scratch,
    )

    representatives = find_cluster_representatives(nodes, edges, scratch).selectExpr(
        "digest", "first.row AS keeper", "first.cluster"
    )
    representatives = scratch.store(representatives)
    occurrences = candidates.selectExpr("digest", "rank.row", "start", "end", "joined")
    duplicates = scratch.store(
        look_up(occurrences, representatives, ["digest"])
        .filter("row != keeper")
        .drop("digest", "keeper")
    ).frame
    to_trim = _join_original_shingles(
        duplicates.filter("joined"), candidates, representatives.frame, scratch
    )
    return duplicates.filter("NOT joined").select("row", "start", "end"), to_trim


def _rescan_matched_rows(
    corpus: Corpus,
    rank_text_cols: list[Column],
    hits: DataFrame,
    scan_fn: Callable,
    fields_ddl: str,
) -> DataFrame:
    """Map ``scan_fn`` over the ``rank``, ``text`` and ``hits`` of matched rows, producing ``rank`` and ``fields_ddl``."""
    texts = corpus.joined(hits).select(*rank_text_cols, "hits")
    return texts.mapInArrow(
        scan_fn, StructType([texts.schema["rank"], *StructType.fromDDL(fields_ddl)])
    )


def _join_original_shingles(
    duplicates: DataFrame,
    candidates: DataFrame,
    representatives: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``(row, hits)`` with, per cluster, the duplicates' ``ranges`` and the kept copy's ``shingles``."""
    clusters = scratch.store(duplicates.select("cluster").distinct())
    originals = scratch.store(
        representatives.join(clusters.for_join(), "cluster").withColumnRenamed(
            "keeper", "row"
        )
    )
    shingles = candidates.select("digest", "rank.row", "payload").join(
        originals.for_join(), ["digest", "row"]
    )
    shingles = shingles.selectExpr("cluster", "explode(payload) AS shingle").groupBy(
        "cluster"
    )
    shingles = scratch.store(shingles.agg(F.collect_set("shingle").alias("shingles")))
    matches = duplicates.groupBy("row", "cluster").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    matches = matches.join(shingles.for_join(), "cluster").groupBy("row")
    return matches.agg(F.collect_list(F.struct("ranges", "shingles")).alias("hits"))


def _find_boundary_seeds(candidates: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``(row, hits)`` with the winnowed runs that may be near a match boundary, and the sides to extend.

    If all copies have the same context on one side, they share another seed there, so that side is not extended.
    """
    seeds = candidates.filter("size(buckets) = 0")
    sides = ("before", "after")
    context_differs = [
        F.expr(f"count({side}) < count(*) OR min({side}) != max({side}) AS {side}")
        for side in sides
    ]
    boundaries = seeds.groupBy("digest").agg(
        F.expr("min(rank.row) != max(rank.row) AS shared"), *context_differs
    )
    boundaries = scratch.store(
        boundaries.filter("shared AND (before OR after)").drop("shared")
    )
    boundary_seeds = seeds.select("digest", "rank.row", "start").join(
        boundaries.for_join(), "digest"
    )
    return (
        boundary_seeds.repartition("row")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", *sides)).alias("hits"))
    )


def _find_boundary_duplicates(
    corpus: Corpus,
    rank_text_cols: list[Column],
    seeds: DataFrame,
    scanner: ParagraphScanner,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``(row, start, end)`` for the runs around boundary ``seeds`` that also appear in an earlier document."""
    sorted_ranks = corpus.frame.select(*rank_text_cols).select("rank").orderBy("rank")
    doc_order = scratch.store(
        sorted_ranks.select("rank.row", F.monotonically_increasing_id().alias("turn"))
    )
    n_shards = required_shard_count(
        (2 * scanner.reach + 1) * (seeds.selectExpr("sum(size(hits))").first()[0] or 0)
    )
    seeds = seeds.join(doc_order.frame.hint("shuffle_hash"), "row")
    texts = (
        corpus.joined(seeds).select("row", "turn", *rank_text_cols, "hits").drop("rank")
    )
    runs = texts.mapInArrow(
        lambda batches: shard_runs(scanner.extend(batches), n_shards), BUNDLE
    )
    return find_duplicate_runs(runs, n_shards)


def _line_offsets(words: TokenizedTexts, data: np.ndarray) -> np.ndarray:
    """Return the word offset of each non-blank line, followed by the end offset of the last line."""
    return np.union1d(
        words.bounds, np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    )


@dataclass(frozen=True)
class ParagraphScanner:
    """Arrow batch passes that compute LSH keys, extract candidate features and locate match boundaries."""

    width: int
    min_words: int
    passage_words: int
    bands: int
    rows: int

    @property
    def reach(self) -> int:
        """The maximum offset, in words, between two runs in the same passage."""
        return self.passage_words - self.min_words

    def post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield one ``POSTING_DTYPE`` record per paragraph and LSH band."""
        for batch in split_batches(batches, "text"):
            data, text_offsets = flatten_binary_array(batch["text"])
            words = split_words(batch["text"])
            hashes = words.hashes()
            line_starts, line_lengths, line_keys = self._line_bands(words, hashes, data)
            run_starts, run_keys = self._floating(words, hashes)
            first_word = np.concatenate([line_starts, run_starts])
            last_word = (
                np.concatenate(
                    [line_starts + line_lengths, run_starts + self.min_words]
                )
                - 1
            )
            text_idx = np.searchsorted(words.bounds, first_word, "right") - 1
            yield build_records(
                POSTING_DTYPE,
                row=batch["row"].to_numpy()[text_idx],
                start=words.starts[first_word] - text_offsets[text_idx],
                end=words.ends(last_word) - text_offsets[text_idx],
                floating=np.arange(len(first_word)) >= len(line_starts),
                key=np.concatenate([line_keys, run_keys]),
            )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per paragraph in ``hits``, with buckets and shingles for lines and context hashes for runs."""
        for batch in split_batches(batches, "text"):
            packed, hit_offsets = flatten_binary_array(batch["hits"])
            hits, text_idx = packed.view(POSTING_DTYPE), offsets_to_segment_ids(
                hit_offsets // POSTING_DTYPE.itemsize
            )
            hit_cols = {
                name: hits[name].copy() for name in ("start", "end", "floating")
            }
            hits = pa.table(
                hit_cols | {"text": text_idx, "bucket": hits["key"].astype(np.int64)}
            )
            hits = hits.group_by(
                ["text", "start", "end", "floating"], use_threads=False
            )
            hits = hits.aggregate([("bucket", "distinct")])
            words, (data, text_offsets) = split_words(
                batch["text"]
            ), flatten_binary_array(batch["text"])
            hashes = words.hashes()
            line_offsets = _line_offsets(words, data)
            for is_run in (False, True):
                subset = hits.filter(hits["floating"].to_numpy() == is_run)
                text_idx = subset["text"].to_numpy()
                first_word, end_word = (
                    words.starts.searchsorted(
                        text_offsets[text_idx] + subset[bound].to_numpy()
                    )
                    for bound in ("start", "end")
                )
                location = {
                    "rank": batch["rank"].take(text_idx),
                    "start": subset["start"],
                    "end": subset["end"],
                }
                if is_run:
                    empty_lists = list_array(
                        np.zeros(0, np.int64), np.zeros(len(first_word) + 1)
                    )
                    features = {
                        "digest": self._run_digests(hashes, first_word),
                        "buckets": empty_lists,
                        "payload": empty_lists,
                    }
                    features |= self._surroundings(words, hashes, text_idx, first_word)
                else:
                    shingles = shingle_sets(
                        hashes, first_word, end_word - first_word, self.width
                    )
                    features = {
                        "digest": shingles.digests(),
                        "buckets": subset["bucket_distinct"],
                        "payload": shingles.as_lists(),
                    }
                    features |= dict.fromkeys(
                        ("before", "after"), pa.nulls(len(first_word), pa.int64())
                    )
                next_line = line_offsets[line_offsets.searchsorted(first_word, "right")]
                features["joined"] = (next_line < end_word) & (not is_run)
                yield from pa.table(location | features).to_batches()

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield one ``RUN_DTYPE`` record per run within ``reach`` words of a seed in ``hits``, on its flagged sides."""
        for batch in split_batches(batches, "text"):
            hits, text_idx = batch["hits"].flatten(), offsets_to_segment_ids(
                batch["hits"].offsets.to_numpy()
            )
            words = split_words(batch["text"])
            text_offsets = flatten_binary_array(batch["text"])[1]
            start, extend_before, extend_after = (
                field.to_numpy(zero_copy_only=False) for field in hits.flatten()
            )
            seed_word = words.starts.searchsorted(text_offsets[text_idx] + start)
            low = np.maximum(
                seed_word - self.reach * extend_before, words.bounds[text_idx]
            )
            high = np.minimum(
                seed_word + self.reach * extend_after,
                words.bounds[text_idx + 1] - self.min_words,
            )
            first_word = np.flatnonzero(np.bincount(ranges(low, high - low + 1)))
            text_idx = np.searchsorted(words.bounds, first_word, "right") - 1
            yield build_records(
                RUN_DTYPE,
                row=batch["row"].to_numpy()[text_idx],
                turn=batch["turn"].to_numpy()[text_idx],
                start=words.starts[first_word] - text_offsets[text_idx],
                end=words.ends(first_word + self.min_words - 1)
                - text_offsets[text_idx],
                digest=flatten_binary_array(
                    self._run_digests(words.hashes(), first_word)
                )[0]
                .view(np.uint64)
                .reshape(-1, 2),
            )

    def trim(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Trim each range in ``hits`` to the first and last shingle it shares with the kept copy."""
        for batch in split_batches(batches, "text"):
            words, text_offsets = (
                split_words(batch["text"]),
                flatten_binary_array(batch["text"])[1],
            )
            shingles = mix64(window_hashes(words.hashes(), self.width)).view(np.int64)
            trimmed = []
            for hit, text_idx in zip(
                batch["hits"].flatten(),
                offsets_to_segment_ids(batch["hits"].offsets.to_numpy()),
            ):
                bounds = hit["ranges"].values.flatten()
                first_word, end = (
                    words.starts.searchsorted(text_offsets[text_idx] + bound.to_numpy())
                    for bound in bounds
                )
                positions = np.unique(
                    ranges(first_word, end - first_word - self.width + 1)
                )
                shared = positions[
                    np.isin(shingles[positions], hit["shingles"].values.to_numpy())
                ]
                low = shared.searchsorted(first_word)
                high = shared.searchsorted(end - self.width, "right")
                first_word = shared[low[low < high]]
                last_word = shared[high[low < high] - 1] + self.width - 1
                trimmed.append(
                    np.stack(
                        [
                            np.full(len(first_word), text_idx),
                            words.starts[first_word],
                            words.ends(last_word),
                        ]
                    )
                )
            text_idx, *bounds = np.hstack(trimmed)
            start, end = (
                (bound - text_offsets[text_idx]).astype(np.int32) for bound in bounds
            )
            yield pa.record_batch(
                {"rank": batch["rank"].take(text_idx), "start": start, "end": end}
            )

    def _surroundings(
        self,
        words: TokenizedTexts,
        hashes: np.ndarray,
        text: np.ndarray,
        run_starts: np.ndarray,
    ) -> dict:
        """Hash the context before and after each run, up to the maximum distance to the next winnowed run.

        A hash is null when an overlapping run on that side is not guaranteed.
        """
        context_len = self.passage_words - self.min_words + 1
        windows = window_hashes(hashes, context_len).view(np.int64)
        context_hashes = {}
        for side, start in (
            ("before", run_starts - context_len),
            ("after", run_starts + self.min_words),
        ):
            is_valid = (
                (words.bounds[text] <= start)
                & (start + context_len <= words.bounds[text + 1])
                & (context_len < self.min_words)
            )
            context_hashes[side] = pa.array(
                windows[np.where(is_valid, start, 0)], mask=~is_valid
            )
        return context_hashes

    def _run_digests(self, hashes: np.ndarray, run_starts: np.ndarray) -> pa.Array:
        """Return an order-sensitive digest of each run by hashing its set of (word, position) pairs."""
        positional_hashes = mix64(
            hashes[run_starts[:, None] + np.arange(self.min_words)]
            + hash_multipliers(self.min_words)
        )
        return HashedSets(
            positional_hashes.ravel(), self.min_words * np.arange(len(run_starts) + 1)
        ).digests()

    def _line_bands(
        self, words: TokenizedTexts, hashes: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the word offset, length and LSH key for each band of each sufficiently long single or merged line."""
        starts, lengths = self._lines(_line_offsets(words, data), words.bounds)
        signatures = shingle_sets(hashes, starts, lengths, self.width).signatures(
            self.bands * self.rows
        )
        keys = mix64(signatures).reshape(-1, self.rows).sum(axis=1)
        return starts.repeat(self.bands), lengths.repeat(self.bands), keys

    def _lines(
        self, line_offsets: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offsets and lengths of long lines, blocks of short lines, and passages within those blocks."""
        is_long_line = np.diff(line_offsets) >= self.min_words
        block_offsets = np.unique(
            np.concatenate(
                [
                    text_bounds,
                    line_offsets[:-1][is_long_line],
                    line_offsets[1:][is_long_line],
                ]
            )
        )
        is_long_block = np.diff(block_offsets) >= self.min_words
        start = line_offsets[line_offsets + self.passage_words <= line_offsets[-1]]
        end = line_offsets[line_offsets.searchsorted(start + self.passage_words)]
        block_idx = block_offsets.searchsorted(start, "right") - 1
        is_sub_block = (end <= block_offsets[block_idx + 1]) & (
            end - start < np.diff(block_offsets)[block_idx]
        )
        return np.append(
            block_offsets[:-1][is_long_block], start[is_sub_block]
        ), np.append(np.diff(block_offsets)[is_long_block], (end - start)[is_sub_block])

    def _floating(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Winnow the runs, returning the word offset and hash of each run that has the minimum hash in some passage."""
        run_hashes = mix64(window_hashes(hashes, self.min_words))
        window_size = self.passage_words - self.min_words + 1
        passage_starts = ranges(
            words.bounds[:-1],
            np.maximum(np.diff(words.bounds) - self.passage_words + 1, 0),
        )
        min_hashes = np.zeros(len(run_hashes) + window_size - 1, np.uint64)
        min_hashes[passage_starts + window_size - 1] = sliding_reduce(
            np.minimum, run_hashes, window_size
        )[passage_starts]
        selected = np.flatnonzero(
            run_hashes == sliding_reduce(np.maximum, min_hashes, window_size)
        )
        return selected, run_hashes[selected]
