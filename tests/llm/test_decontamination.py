"""Tests for benchmark n-gram decontamination, checked against a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import decontamination
from riskloom.llm.decontamination import decontaminate, find_contamination
from riskloom.llm.words import NON_ALPHANUMERIC, split_words
from riskloom.operators.frames import create_local_df
from tests.llm.support import documents, collect_sorted, random_text, tokenize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEMS = [
    (2, random_text(1, 30)),
    (10, random_text(1, 12)),
    (3, "What's 2+2?"),
    (4, "Élan"),
    (5, "?!"),
    (6, None),
    (7, random_text(2, 10)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


def reference_contamination(text):
    words = tokenize(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item, WORD_PATTERN)
        width = min(len(item), 10)
        ngrams = [item[i : i + width] for i in range(len(item) - width + 1) if item]
        for i in range(len(words)):
            if words[i : i + width] in ngrams:
                matched_positions.update(range(i, i + width))
                matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "part_bytes", [decontamination.MAX_BENCHMARK_BYTES, 200], ids=["whole", "in parts"]
)
def test_contamination_matches_brute_force_search(spark, part_bytes):
    item_parts = random_text(2, 10).split(" ", 4)
    texts = [
        random_text(1, 9),
        random_text(1, 10),
        random_text(1, 50),
        random_text(1, 20).replace(" ", "_-\n").replace("k", "K"),
        random_text(3, 99),
    ]
    texts += [
        " ".join(item_parts[:4]),
        item_parts[4],
        "so WHAT S 2 2 is",
        "what s 2 22",
        "élan",
        f"Élan, {random_text(2, 10)} x Élan",
    ]
    docs_df = (
        documents(spark, texts)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
        .union(documents(spark, [], 8))
    )
    rows = collect_sorted(
        find_contamination(docs_df, benchmark(spark), max_benchmark_bytes=part_bytes)
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(
        map(reference_contamination, texts)
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda words, width: np.zeros(len(words) - width + 1, np.uint64),
    )
    (ngram_index,) = decontamination._build_ngram_indexes(
        pa.array([b"a b", b"c d"]), 10
    )
    words = split_words(pa.array([b"x c d a", b"b c"]), NON_ALPHANUMERIC)
    doc_indices, starts, ngram_ids = decontamination._find_ngram_matches(
        words, words.hashes(), ngram_index
    )
    assert (
        doc_indices.tolist(),
        starts.tolist(),
        ngram_index.spellings.take(ngram_ids).to_pylist(),
    ) == ([0], [1], [b"c d"])


def test_removes_contaminated_documents_or_spans(spark):
    docs_df = documents(
        spark, [f"über ({random_text(2, 10)}) and Élan.", "clean", None]
    )
    assert [
        row.text
        for row in collect_sorted(decontaminate(docs_df, benchmark(spark), "spans"))
    ] == ["über () and .", "clean", None]
    assert list(
        map(tuple, collect_sorted(decontaminate(docs_df, benchmark(spark))))
    ) == [(1, "clean"), (2, None)]
    assert decontaminate(docs_df, benchmark(spark, [])).count() == 3
