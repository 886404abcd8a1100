"""Link similar members within buckets without materializing all pairs, and cluster the resulting graph."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    flatten_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
    rebatch_by_key,
)
from riskloom.llm.components import connected_components
from riskloom.llm.scratch import ScratchDir, MaterializedTable, look_up

# Approximate limits on members and payload values per block. A tile consists of one or two blocks.
BLOCK_MEMBERS = 256
BLOCK_VALUES = 1 << 19

_TILE_BATCH_BYTES = 2 << 20
_MATRIX_CELLS = 1 << 22


class SimilarityPredicate(NamedTuple):
    """A similarity test between two arrays, implemented in both SQL and NumPy.

    ``condition`` is a SQL predicate over ``payload`` and ``other``. ``roots`` takes flattened payloads,
    their offsets and the tile offsets, and returns the lowest index in each member's connected component.
    For sets, ``overlap_share`` is the minimum intersection size of a similar pair, relative to its summed sizes.
    """

    condition: str
    roots: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    overlap_share: Fraction | None = None


def jaccard_at_least(threshold: float) -> SimilarityPredicate:
    """Build an exact Jaccard similarity predicate, using integer arithmetic so the threshold is inclusive."""
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold must be above 0 and at most 1.")
    ratio = Fraction(threshold).limit_denominator(10**6)
    intersection_weight = ratio.numerator + ratio.denominator
    size_weight = ratio.numerator
    return SimilarityPredicate(
        f"{intersection_weight}L * size(array_intersect(payload, other)) >= {size_weight}L * (size(payload) + size(other))",
        partial(_jaccard_roots, intersection_weight, size_weight),
        Fraction(size_weight, intersection_weight),
    )


def find_shared_postings(
    postings: DataFrame, member_expr: str, scratch: ScratchDir
) -> DataFrame:
    """Return postings whose ``key`` occurs more than once, with the posting list's ``length`` and ``bucket`` ID.

    ``member_expr`` is a numeric SQL expression. Lists with the same members get the same bucket ID, so a
    pair that collides repeatedly is compared once. The lists grow with the corpus and are never broadcast;
    Spark splits the skewed partitions caused by very long lists.
    """
    bucket_id = F.expr(
        f"xxhash64(count(*), min({member_expr}), max({member_expr})) AS bucket"
    )
    posting_lists = postings.groupBy("key").agg(F.count("*").alias("length"), bucket_id)
    return postings.join(
        scratch.store(posting_lists.filter("length > 1")).frame.hint("shuffle_hash"),
        "key",
    )


def find_spanning_edges(
    members: DataFrame, similarity: SimilarityPredicate, scratch: ScratchDir
) -> DataFrame:
    """Return edges with the same connected components as the graph of all similar pairs within each bucket.

    ``members`` has ``bucket``, ``node``, an array ``payload`` and ``centrality``; it is read more than
    once. A bucket that fits in one block is a single tile. In larger buckets, each member is first compared
    with the leader (the most central member). Matching members need not be compared with each other, so a
    group of near-duplicates takes linear time. Sets with too many unique values to match anything are pruned,
    which does the same for near misses. The rest are compared with every member, distributed across the
    cluster as one pair of blocks per tile. Each tile emits a spanning forest rather than all similar pairs.
    """
    members = members.withColumn(
        "load", F.greatest(F.size("payload") / BLOCK_VALUES, F.lit(1 / BLOCK_MEMBERS))
    )
    large_buckets = scratch.store(
        members.groupBy("bucket")
        .agg(F.sum("load").alias("blocks"))
        .filter("blocks > 1")
    )
    tile_exprs = ("xxhash64(bucket) AS tile", "node", "payload")
    if not large_buckets.rows:
        return _links_within(members.selectExpr(*tile_exprs), similarity)

    small_bucket_members, large_bucket_members = (
        members.join(large_buckets.for_join(), "bucket", how)
        for how in ("left_anti", "left_semi")
    )
    leaders = large_bucket_members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "payload")).alias("best")
    )
    leaders = scratch.store(
        leaders.selectExpr("bucket", "best.node AS leader", "best.payload AS other")
    )
    if similarity.overlap_share:
        large_bucket_members = large_bucket_members.join(
            _prune_by_overlap_bound(
                large_bucket_members, similarity.overlap_share, scratch
            ),
            ["bucket", "node"],
            "left_semi",
        )
    flagged_members = look_up(large_bucket_members, leaders, ["bucket"]).withColumn(
        "loose", ~F.expr(similarity.condition)
    )
    flagged_members = scratch.store(flagged_members.drop("other")).frame
    tiles = small_bucket_members.selectExpr(*tile_exprs).union(
        _build_block_pairs(flagged_members, scratch)
    )
    return _links_within(tiles, similarity).union(
        flagged_members.filter("NOT loose").select("node", "leader")
    )


def group_by_digest(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Deduplicate by ``digest``, returning the row count (``copies``), minimum ``rank`` (``first``) and shared columns."""
    passthrough_aggs = [F.any_value(name).alias(name) for name in passthrough_cols]
    return df.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("rank").alias("first"), *passthrough_aggs
    )


def find_cluster_representatives(
    distinct: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return ``(digest, first)`` for ``group_by_digest`` rows that have duplicates or whose ``node`` has an edge.

    ``first`` becomes the lowest rank in the whole connected component.
    """
    node_labels = label_component_nodes(connected_components(edges, scratch), scratch)
    clustered = look_up(
        distinct.select("digest", "node", "copies", "first"), node_labels, ["node"]
    )
    clustered = clustered.filter("copies > 1 OR root IS NOT NULL")
    min_ranks = (
        clustered.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("first").alias("earliest"))
    )
    return look_up(clustered, scratch.store(min_ranks), ["root"]).selectExpr(
        "digest", "coalesce(earliest, first) AS first"
    )


def label_component_nodes(
    components: MaterializedTable, scratch: ScratchDir
) -> MaterializedTable:
    """Extend the output of ``connected_components`` with a row mapping each root to itself."""
    roots = components.frame.selectExpr("root AS node", "root").distinct()
    return scratch.store(components.frame.union(roots))


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with vectorized union-find and return each element's root (its component's lowest index)."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _prune_by_overlap_bound(
    members: DataFrame, share: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Keep the members that could match a member of their bucket, based on counts alone.

    A set can only overlap another in values that are not unique to it. This gives an upper bound, ``reach``,
    on the size of any matching set. Two sets can only be similar if each one's size is within the other's bound.
    """
    value_groups = members.selectExpr(
        "bucket", "node", "explode(payload) AS value"
    ).groupBy("bucket", "value")
    unique_values = value_groups.agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    ).filter("holders = 1")
    counts = members.selectExpr(
        "bucket", "node", "size(payload) AS size", "size(payload) AS shared"
    )
    counts = counts.union(
        unique_values.selectExpr("bucket", "node", "0", "-1")
    ).groupBy("bucket", "node")
    max_match_size = F.expr(
        f"sum(shared) * {share.denominator} DIV {share.numerator} - sum(size) AS reach"
    )
    member_bounds = scratch.store(
        counts.agg(F.sum("size").alias("size"), max_match_size)
    ).frame

    # Collect one entry per distinct size, regardless of the number of members.
    bucket_bounds = (
        member_bounds.groupBy("bucket", "size")
        .agg(F.max("reach").alias("reach"))
        .groupBy("bucket")
    )
    bucket_bounds = bucket_bounds.agg(
        F.collect_list(F.struct("size", "reach")).alias("partners")
    )
    return member_bounds.join(bucket_bounds, "bucket").filter(
        "exists(partners, other -> other.size <= reach AND size <= other.reach)"
    )


def _build_block_pairs(flagged_members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Hash members into blocks, unmatched (``loose``) ones first, and pair each unmatched block with every block."""
    block_counts = flagged_members.groupBy("bucket").agg(
        F.expr("ceil(sum(IF(loose, load, 0))) AS loose_blocks"),
        F.expr("ceil(sum(IF(loose, 0, load))) AS close_blocks"),
    )
    blocks = flagged_members.join(
        scratch.store(block_counts.filter("loose_blocks > 0")).for_join(), "bucket"
    ).selectExpr(
        "*",
        "IF(loose, pmod(xxhash64(node), loose_blocks), loose_blocks + pmod(xxhash64(node), close_blocks)) AS block",
        "explode(sequence(0, loose_blocks + IF(loose, close_blocks, 0) - 1)) AS partner",
    )
    return blocks.selectExpr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner))",
        "node",
        "payload",
    )


def _links_within(tiles: DataFrame, similarity: SimilarityPredicate) -> DataFrame:
    find_roots = similarity.roots

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _TILE_BATCH_BYTES):
            nodes = batch["node"].to_numpy()
            roots = nodes[
                find_roots(
                    *flatten_list_array(batch["payload"]),
                    find_run_offsets(batch["tile"].to_numpy()),
                )
            ]
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_edges, "node long, root long")
    )


def _jaccard_roots(
    both: int, sizes: int, values: np.ndarray, offsets: np.ndarray, tiles: np.ndarray
) -> np.ndarray:
    pairs = [np.zeros((2, 0), np.int64)]
    for start, end in zip(tiles[:-1].tolist(), tiles[1:].tolist()):
        if end - start > 1:
            set_offsets = offsets[start : end + 1]
            lengths = np.diff(set_offsets)
            is_similar = both * _intersection_sizes(
                values[set_offsets[0] : set_offsets[-1]], set_offsets
            ) >= sizes * (lengths[:, None] + lengths)
            pairs.append(start + np.array(np.nonzero(is_similar)))
    return merge(np.arange(len(offsets) - 1), *np.concatenate(pairs, axis=1))


def _intersection_sizes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes as a product of incidence matrices."""
    _, value_ids, value_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = value_counts > 1
    rows = offsets_to_segment_ids(offsets)[is_shared[value_ids]]
    columns = (np.cumsum(is_shared) - 1)[value_ids[is_shared[value_ids]]]
    num_sets = len(offsets) - 1
    num_columns = int(is_shared.sum())
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    step = max(1, _MATRIX_CELLS // num_sets)
    for start in range(0, num_columns, step):
        in_range = (columns >= start) & (columns < start + step)
        incidence = np.zeros((num_sets, min(step, num_columns - start)), np.float32)
        incidence[rows[in_range], columns[in_range] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
