"""Tests for suffix sorting and for substring and paragraph deduplication."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from riskloom.llm import induced_sorting, queries
from riskloom.llm.repeated_paragraphs import remove_repeated_paragraphs, tune_bands
from riskloom.llm.repeated_substrings import ShardingConfig, remove_repeated_substrings
from riskloom.llm.spill_queue import SpillQueue, temp_spill_dir
from tests.llm.support import (
    documents,
    replace_words,
    collect_sorted,
    random_text,
    sample,
    get_shingles,
)
from tests.support import data_dir


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    parent_dir = tmp_path_factory.mktemp("spill")
    with temp_spill_dir(parent_dir.as_uri()) as spill_fs:
        yield spill_fs
    assert not list(parent_dir.iterdir())


def test_spill_queue_pops_in_priority_order_and_deletes_spill_files(store):
    queue = SpillQueue(1000, 64, store)
    priorities = np.random.default_rng(1).permutation(1000)
    for batch in np.split(priorities, 20):
        queue.push(np.sort(batch), 7 * np.sort(batch))
    assert store.get_file_info(fs.FileSelector(""))
    assert np.concatenate([queue.pop() for _ in range(20)]).tolist() == list(
        range(0, 7000, 7)
    )
    assert not store.get_file_info(fs.FileSelector(""))


def assert_sorted_suffixes(text, max_lcp, page_size, store):
    blocks = induced_sorting.sort_suffixes(
        np.frombuffer(text, np.uint8),
        max_lcp,
        lambda n: SpillQueue(n, page_size, store),
    )
    positions, lcp = map(np.concatenate, zip(*blocks))
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert positions.tolist() == [len(text) - len(suffix) for suffix in suffixes]
    assert lcp.tolist() == [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.text("\0abÿ", min_size=1, max_size=60),
    st.integers(1, 4),
    st.sampled_from([1, 5, 200]),
    st.sampled_from([9, 999]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    store, text, repeats, max_lcp, page_size
):
    assert_sorted_suffixes(text.encode() * repeats, max_lcp, page_size, store)


def test_suffix_sort_handles_deep_recursion_on_text_larger_than_queues(
    store, monkeypatch
):
    monkeypatch.setattr(induced_sorting, "MAX_POP", 4)
    prev_text, text = b"a", b"ab"
    while len(text) < 1500:
        prev_text, text = text, text + prev_text
    assert_sorted_suffixes(text + b"b" * 300, 200, 50, store)


def reference_remove_repeats(texts, length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield len(text), removed_mask.sum(), num_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


@pytest.mark.parametrize(
    "length, sharding",
    [(200, ShardingConfig()), (24, ShardingConfig(4000, 1500, 3))],
    ids=["roomy", "crowded"],
)
def test_removes_exactly_the_bytes_in_repeated_windows(spark, length, sharding):
    rng = random.Random(5)

    def random_string(size):
        return "".join(rng.choices("abcdefgh", k=size))

    at_threshold = random_string(length)
    below_threshold = random_string(length - 1)
    split_text = random_string(length)
    passage = random_string(2 * length)
    intra_doc_repeat = random_string(length)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_text[:9],
        split_text[9:],
        split_text,
        f"{intra_doc_repeat}!{intra_doc_repeat}",
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "xw" * 3000,
        f"é{at_threshold}",
        f"ɩ{at_threshold}",
        at_threshold + passage,
        None,
        "",
    ]
    texts += [
        random_string(length) + passage + random_string(length) for _ in range(40)
    ] + [random_text(1, 300)] * 3
    rows = collect_sorted(
        remove_repeated_substrings(
            documents(spark, texts), length=length, sharding=sharding
        )
    )
    assert [(r.n_bytes, r.n_removed, len(r.spans), r.kept_bytes) for r in rows] == list(
        reference_remove_repeats(texts, length)
    )


def test_repeated_substrings_query_matches_reference_on_sample_documents(spark):
    docs = sample("documents")
    reference_results = reference_remove_repeats([doc["text"] for doc in docs], 200)
    expected = [
        (doc["doc_id"], *counts, hashlib.sha256(kept_bytes).hexdigest())
        for doc, (*counts, kept_bytes) in zip(docs, reference_results)
    ]
    assert list(
        map(
            tuple,
            collect_sorted(queries.repeated_substrings(spark, data_dir("sf0.001"))),
        )
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_bands_meet_target_recall_at_threshold(threshold):
    num_bands, rows_per_band = tune_bands(threshold, 0.999)
    assert 1 - (1 - threshold**rows_per_band) ** num_bands >= 0.999


def test_near_duplicate_paragraphs_are_kept_only_in_first_document(spark):
    original = random_text(1, 50)
    # Changing one word gives a Jaccard similarity of 41/51, just above 80%, with no exact run long enough to match.
    near_duplicate = replace_words(original, 25)
    transitive_match = replace_words(original, 25, 15)
    dissimilar = replace_words(original, 18, 32, mark="y")
    assert len(get_shingles(original, 5) & get_shingles(near_duplicate, 5)) == 41
    paragraphs = [
        original,
        near_duplicate,
        transitive_match,
        dissimilar,
        original.replace("ka", "KA"),
        random_text(2, 20),
        random_text(2, 20),
    ]
    texts = [
        f"{random_text(10 + n, 40)}\n{paragraph}\n{random_text(30 + n, 5)}"
        for n, paragraph in enumerate(paragraphs)
    ]
    texts.append(f"{random_text(3, 60)}\n{random_text(3, 60)}")
    rows = collect_sorted(remove_repeated_paragraphs(documents(spark, texts)))
    assert [row.kept_text for row in rows] == [
        text.replace(paragraphs[n], "") if n in (1, 2, 4) else text
        for n, text in enumerate(texts)
    ]
    assert [row.n_removed for row in rows] == [
        len(row.text.encode()) - len(row.kept_text.encode()) for row in rows
    ]


def test_detects_repeated_fifty_word_passages_at_any_offset(spark):
    passages = [random_text(n, 50) for n in range(40)] * 2 + [
        random_text(0, 50).replace(" ", "\n")
    ] * 300
    parts = [
        (random_text(1000 + n, n % 97), passage, random_text(2000 + n, n % 89))
        for n, passage in enumerate(passages)
    ]
    rows = collect_sorted(
        remove_repeated_paragraphs(
            documents(
                spark,
                [
                    f"{prefix} <{n} {passage} {n}> {suffix}"
                    for n, (prefix, passage, suffix) in enumerate(parts)
                ],
            )
        )
    )
    assert not any(row.n_removed for row in rows[:40])
    for row, (prefix, _, suffix) in zip(rows[40:], parts[40:]):
        assert len(row.text.split()) - len(row.kept_text.split()) >= 36
        assert row.kept_text.startswith(prefix) and row.kept_text.endswith(suffix)


@pytest.mark.parametrize("min_words", [36, 12])
def test_fully_removes_shared_passages_and_exact_duplicates(spark, min_words):
    passages = [random_text(n, 50 + 3 * n) for n in range(20)]
    long_passage = random_text(99, 300).split()
    # The first document containing a run has less of the surrounding passage than later documents share.
    passages += [
        *passages,
        " ".join(long_passage[100:155]),
        *[" ".join(long_passage[95:160])] * 2,
        *[" ".join(long_passage)] * 2,
    ]
    passages.append(" ".join(long_passage[200:264]))
    texts = [
        f"{random_text(1000 + n, 150)} <{n} {passage} {n}> {random_text(2000 + n, 150)}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        "\n".join([random_text(500, 3), random_text(501, 70), random_text(502, 4)])
    ] * 2
    rows, seen_shingles = (
        collect_sorted(
            remove_repeated_paragraphs(documents(spark, texts), min_words=min_words)
        ),
        set(),
    )
    for row in rows:
        words = row.text.split()
        removed_indices = {
            start + n
            for start in range(len(words))
            if tuple(words[start : start + 50]) in seen_shingles
            for n in range(50)
        }
        assert row.kept_text.split() == [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        seen_shingles |= get_shingles(row.text, 50)
    assert rows[-1].kept_text == ""


def test_removes_near_duplicates_spanning_short_lines_and_keeps_adjacent_lines(spark):
    first_line = random_text(1, 30)
    second_line = random_text(2, 30)
    variants = [
        f"{first_line}\n{second_line}",
        f"{replace_words(first_line, 28)}\n{second_line}",
        f"{first_line}\n\n{replace_words(second_line, 2)}",
    ]
    texts = [
        *variants[:2],
        "\n".join(
            [random_text(3, 20), random_text(4, 2), variants[2], random_text(5, 25)]
        ),
    ]
    rows = collect_sorted(remove_repeated_paragraphs(documents(spark, texts)))
    assert [row.kept_text for row in rows] == [
        texts[0],
        "",
        texts[2].replace(variants[2], ""),
    ]
