"""Tests for exact and near-duplicate detection, checked against all-pairs comparison."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import golomb, scratch, similar_sets
from riskloom.llm.arrays import rebatch_by_key
from riskloom.llm.corpus import Corpus
from riskloom.llm.exact_duplicates import (
    find_exact_duplicates,
    find_duplicate_candidates,
)
from riskloom.llm.near_duplicates import find_near_duplicates, match_threshold
from riskloom.llm.words import shingle_sets, split_words
from tests.llm.support import (
    documents,
    replace_words,
    collect_sorted,
    random_text,
    get_shingles,
    connected_component_ids,
    tokenize,
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**56)).map(sorted))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_code_length_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000 * 1000, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < np.log2(1000) + 1.6


@pytest.mark.parametrize("false_suspects", [0.001, 50])
def test_exact_duplicates_are_unaffected_by_fingerprint_collisions(
    spark, false_suspects
):
    texts = [random_text(seed % 150, 6) for seed in range(200)] + ["hot"] * 100
    texts += ["a b", "ab", "a\v\fb", "a\r\nb", "A b", "a\xa0b", "é😀", "é 😀"]
    stripped = [b"".join(text.encode().split()) for text in texts]
    expected = []
    for doc_id, content in enumerate(stripped):
        group = [
            other_id
            for other_id, other_content in enumerate(stripped)
            if other_content == content
        ]
        canonical_id = min(group, key=lambda other_id: -len(texts[other_id]))
        expected.append(
            (
                canonical_id,
                len(group),
                canonical_id == doc_id,
                hashlib.sha256(content).hexdigest(),
            )
        )
    result_df = find_exact_duplicates(
        documents(spark, texts), false_suspects=false_suspects
    )
    assert [row[2:] for row in collect_sorted(result_df)] == expected


def test_candidates_cover_duplicates_with_few_false_positives_and_use_bucketed_join(
    spark,
):
    docs_df = spark.range(0, 20_000, numPartitions=6).selectExpr(
        "id", "string(IF(id % 40 = 0, id % 400, id)) AS text"
    )
    corpus = Corpus.pin(docs_df, digest=F.unhex(F.sha2("text", 256)))
    joined_df = corpus.joined(find_duplicate_candidates(corpus, 0.001))
    candidate_ids = {row.id for row in Corpus.restore(joined_df).collect()}
    assert set(range(0, 20_000, 40)) <= candidate_ids and len(candidate_ids) < 500 + 60
    assert (
        "Bucketed: false"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé \n\v\0", max_size=40), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_words_and_shingle_sets_match_python_reference(texts, width):
    words = split_words(pa.array([text.encode() for text in texts]))
    assert words.spellings().to_pylist() == [
        word.encode() for text in texts for word in tokenize(text)
    ]
    shingles = shingle_sets(
        words.hashes(), words.bounds[:-1], np.diff(words.bounds), width
    )
    hashed = np.split(shingles.values, shingles.offsets[1:-1])
    expected = [get_shingles(text, width) for text in texts]
    assert [len(values) for values in hashed] == list(map(len, expected))
    assert [len(np.intersect1d(*pair)) for pair in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 80))
def test_rebatch_does_not_split_keys_across_batches(keys, batch_rows, target_bytes):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_bytes)
    ]
    assert sum(groups, []) == keys and all(
        prev[-1] < curr[0] for prev, curr in zip(groups, groups[1:])
    )
    assert all(8 * group.index(group[-1]) <= target_bytes for group in groups)


def test_match_threshold_bounds_false_negative_rate():
    match_counts = np.random.default_rng(1).binomial(64, 0.8, 1_000_000)
    min_matches = match_threshold(0.8, 64, 1e-3)
    assert (
        np.mean(match_counts < min_matches)
        <= 1e-3
        < np.mean(match_counts <= min_matches)
    )


def make_near_duplicates():
    rng, base = random.Random(7), random_text(1, 120)
    variants = [
        replace_words(
            base, *rng.sample(range(120), rng.randint(0, 6)), mark=f"m{n % 40}"
        )
        for n in range(150)
    ]
    chain = [
        replace_words(random_text(2, 200), *range(5, 5 + 8 * step, 8))
        for step in range(0, 24, 2)
    ]
    # Sharing 17 of 20 shingles is exactly at the 85% threshold; 16 of 19 is just below it.
    boundary_cases = [
        random_text(3, 22),
        random_text(3, 19),
        random_text(4, 21),
        random_text(4, 18),
    ]
    boilerplate = [
        f"{random_text(5, 60)} {random_text(100 + n, 12)}" for n in range(30)
    ]
    texts = [
        *variants,
        *chain,
        *boundary_cases,
        *boilerplate,
        "One two",
        "one\tTWO",
        "two one",
        "É",
        "é",
        "a a a a",
        "a a a",
        "",
        None,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, percent, block",
    [(3, 85, 256), (5, 80, 8)],
    ids=["whole lists", "tiled lists"],
)
def test_near_duplicate_groups_match_all_pairs_connected_components(
    spark, monkeypatch, width, percent, block
):
    monkeypatch.setattr(similar_sets, "BLOCK_MEMBERS", block)
    if block < 256:
        monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    texts = make_near_duplicates()
    shingles = [get_shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingles), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    roots = connected_component_ids(range(len(texts)), edges)
    result_df = find_near_duplicates(
        documents(spark, texts), width=width, threshold=percent / 100
    )
    assert [row[2:] for row in collect_sorted(result_df)] == [
        (len(shingles[i]), root, i == root) for i, root in enumerate(roots)
    ]


def test_large_bucket_of_near_duplicates_and_near_misses_skips_tiling(
    spark, monkeypatch
):
    # Even nodes replace one of 40 shared values. Odd nodes replace eight, giving about 65% Jaccard similarity.
    mutate_expr = "value -> IF(pmod(value - id, 40) < IF(id % 2 = 0, 1, 8), 100 * (id + 1) + value, value)"
    payload_expr = f"transform(sequence(0L, 39L), {mutate_expr}) AS payload"
    members_df = spark.range(3000).selectExpr(
        "0L AS bucket", "id AS node", payload_expr, "-(id % 2) AS centrality"
    )
    monkeypatch.setattr(
        similar_sets,
        "_links_within",
        lambda tiles_df, similarity: tiles_df.select("node", "tile"),
    )
    with scratch.ScratchDir(spark, "test") as scratch_dir:
        edges = similar_sets.find_spanning_edges(
            members_df, similar_sets.jaccard_at_least(0.8), scratch_dir
        ).collect()
    assert sorted(map(tuple, edges)) == [(node, 2998) for node in range(0, 3000, 2)]
