"""Near-duplicate detection using an inverted-index join on the coordinates of MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index each remaining document under every (coordinate, value) pair of its signature.
3. Apply the prefix filter: a pair with enough collisions must share one of the shortest posting lists of
   both documents. Only those lists are merged; collisions in longer ones are counted from the signatures.
4. Store the pairs that reach the match threshold as a spanning forest, whose trees are candidate clusters.
5. Verify edges within each candidate cluster on the full shingle sets. The resulting connected
   components are the duplicate groups.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    list_array,
    offsets_to_segment_ids,
    struct_array,
    batched_text_udf,
)
from riskloom.llm.components import connected_components
from riskloom.llm.corpus import Corpus
from riskloom.llm.scratch import ScratchDir, keep, look_up
from riskloom.llm.similar_sets import (
    SimilarityPredicate,
    find_cluster_representatives,
    group_by_digest,
    jaccard_at_least,
    label_component_nodes,
    merge,
    find_shared_postings,
    find_spanning_edges,
)
from riskloom.llm.words import HashedSets, shingle_sets, split_words

# Number of coordinates to compare before pruning pairs that can no longer reach the threshold.
_STRIDE = 16


def find_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    coordinates: int = 64,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Add the columns ``n_shingles``, ``component_id`` and ``kept`` to every document.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by
    its distinct shingles of ``width`` words, stored as 64-bit hashes; a shorter text is a single shingle.
    Documents with a Jaccard similarity of at least ``threshold`` are linked. ``component_id`` is the
    smallest id in the connected component (nulls last). ``kept`` is true for that one row only, even if
    the input contains duplicate rows.

    Every link is verified on the full sets. A pair exactly at the threshold is missed with probability at
    most ``miss_rate``, and more similar pairs far less often. A null text or one without words has no
    shingles, is never linked and is always kept. Empty input returns no rows.
    """
    grouped_df = _group_near_duplicates(
        docs, doc_id, text, width, threshold, coordinates, miss_rate
    )
    return Corpus.restore(grouped_df, F.struct("n_shingles", "component_id", "kept"))


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    coordinates: int = 64,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as ``kept``, without adding columns."""
    return Corpus.restore(
        _group_near_duplicates(
            docs, doc_id, text, width, threshold, coordinates, miss_rate
        ).filter("kept")
    )


def match_threshold(similarity: float, coordinates: int, miss_rate: float) -> int:
    """Return the highest collision threshold whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    probabilities = (
        math.comb(coordinates, k)
        * similarity**k
        * (1 - similarity) ** (coordinates - k)
        for k in range(coordinates)
    )
    min_collisions = sum(cdf <= miss_rate for cdf in accumulate(probabilities))
    if not min_collisions:
        raise ValueError(
            f"{coordinates} coordinates are too few for this similarity and miss rate."
        )
    return min_collisions


def _group_near_duplicates(
    docs: DataFrame,
    doc_id: str,
    text: str,
    width: int,
    threshold: float,
    coordinates: int,
    miss_rate: float,
) -> DataFrame:
    jaccard_predicate = jaccard_at_least(threshold)
    min_collisions = match_threshold(threshold, coordinates, miss_rate)
    sketch_udf = batched_text_udf(
        partial(_compute_sketches, width, coordinates),
        "n_shingles long, digest binary, signature array<long>",
    )
    shingles_udf = batched_text_udf(
        lambda texts: _build_shingle_sets(width, texts).as_lists(), "array<long>"
    )
    corpus = Corpus.pin(docs)
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        sketches_df = corpus.frame.select(
            Corpus.rank(doc_id).alias("rank"),
            sketch_udf(Corpus.bytes(text)).alias("sketch"),
        )
        sketches_df = scratch.store(sketches_df.select("rank", "sketch.*")).frame
        distinct_df = group_by_digest(
            sketches_df.filter("n_shingles > 0"), "signature"
        ).withColumn("node", F.col("first.row"))
        distinct_df = scratch.store(distinct_df).frame

        prefixes_df = scratch.store(
            _prefix_filter(distinct_df, min_collisions, scratch)
        ).frame
        postings_df = prefixes_df.selectExpr(
            "explode(buckets) AS bucket", "node", "payload", "centrality"
        )
        candidate_edges = find_spanning_edges(
            postings_df, _collisions_at_least(min_collisions), scratch
        )

        candidates_df = (
            label_component_nodes(
                connected_components(candidate_edges, scratch), scratch
            )
            .for_join()
            .join(prefixes_df, "node")
        )
        shingles_df = corpus.joined(
            candidates_df.selectExpr("node AS row", "root AS bucket", "centrality")
        ).select(
            "bucket",
            F.col("row").alias("node"),
            shingles_udf(Corpus.bytes(text)).alias("payload"),
            "centrality",
        )
        verified_edges = find_spanning_edges(
            scratch.store(shingles_df).frame, jaccard_predicate, scratch
        )

        representatives = scratch.store(
            find_cluster_representatives(distinct_df, verified_edges, scratch)
        )
        assignments_df = look_up(
            sketches_df.drop("signature"), representatives, ["digest"]
        ).selectExpr(
            "rank.row",
            "n_shingles",
            "coalesce(first, rank).id AS component_id",
            "coalesce(first, rank).row = rank.row AS kept",
        )
        return corpus.joined(keep(assignments_df, "near-duplicate-groups").frame)


def _build_shingle_sets(width: int, texts: pa.Array) -> HashedSets:
    words = split_words(texts)
    return shingle_sets(words.hashes(), words.bounds[:-1], np.diff(words.bounds), width)


def _compute_sketches(width: int, coordinates: int, texts: pa.Array) -> pa.Array:
    shingles = _build_shingle_sets(width, texts)
    signature = list_array(
        shingles.signatures(coordinates).view(np.int64).ravel(),
        coordinates * np.arange(len(texts) + 1),
    )
    return struct_array(
        n_shingles=np.diff(shingles.offsets),
        digest=shingles.digests(),
        signature=signature,
    )


def _prefix_filter(
    distinct_df: DataFrame, needed: int, scratch: ScratchDir
) -> DataFrame:
    """For each node that can reach ``needed`` collisions, return all but its ``needed - 1`` longest posting lists.

    Signatures are truncated to 16 bits per coordinate for the shuffle, which can only add collisions.
    """
    postings_df = distinct_df.selectExpr("node", "posexplode(signature)").selectExpr(
        "node", "xxhash64(pos, col) AS key"
    )
    posting_lists_df = (
        find_shared_postings(postings_df, "node", scratch)
        .repartition("node")
        .groupBy("node")
        .agg(
            F.expr("sort_array(collect_list(struct(length, bucket))) AS lists"),
            F.sum("length").alias("centrality"),
        )
        .filter(f"size(lists) >= {needed}")
        .withColumn(
            "buckets",
            F.expr(
                f"array_distinct(slice(lists.bucket, 1, size(lists) - {needed - 1}))"
            ),
        )
    )
    truncated_signature = "transform(signature, value -> smallint((shiftright(value, 16) & 65535) - 32768)) AS payload"
    return posting_lists_df.drop("lists").join(
        distinct_df.selectExpr("node", truncated_signature), "node"
    )


def _collisions_at_least(needed: int) -> SimilarityPredicate:
    return SimilarityPredicate(
        f"size(filter(payload, (value, at) -> value = other[at])) >= {needed}",
        partial(_merge_posting_lists, needed),
    )


def _merge_posting_lists(
    needed: int, values: np.ndarray, offsets: np.ndarray, tiles: np.ndarray
) -> np.ndarray:
    """Connect entries of a posting list with at least ``needed`` collisions, and return each entry's component root.

    Comparisons are vectorized across lists, in order of the distance between entries within a list.
    Pairs that are already connected are skipped, as are lists that form a single component, and a pair
    is pruned as soon as it cannot reach the threshold.
    """
    signatures = values.reshape(len(offsets) - 1, -1)
    max_mismatches = signatures.shape[1] - needed
    tile_ids = offsets_to_segment_ids(tiles)
    roots = active = np.arange(len(signatures))
    for distance in count(1):
        active = active[active + distance < tiles[tile_ids[active] + 1]]
        if not len(active):
            return roots
        left = active[roots[active] != roots[active + distance]]
        mismatches = np.zeros(len(left), np.int64)
        for start in range(0, signatures.shape[1], _STRIDE):
            chunk = signatures[:, start : start + _STRIDE]
            mismatches += np.count_nonzero(
                chunk[left] != chunk[left + distance], axis=1
            )
            left = left[mismatches <= max_mismatches]
            mismatches = mismatches[mismatches <= max_mismatches]
        if len(left):
            roots = merge(roots, left, left + distance)
            active = active[
                (np.maximum.reduceat(roots, tiles[:-1]) > tiles[:-1])[tile_ids[active]]
            ]
