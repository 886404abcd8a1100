"""Tests for sharding and matching batches of postings and runs, using synthetic records."""

from collections import Counter

import numpy as np
import pyarrow as pa

from riskloom.llm import bundles
from riskloom.llm.bundles import build_records
from riskloom.llm.paragraph_matches import (
    POSTING_DTYPE,
    RUN_DTYPE,
    find_colliding_postings,
    shard_postings,
    shard_runs,
    find_duplicate_runs,
)
from riskloom.llm.repeated_paragraphs import remove_repeated_paragraphs
from riskloom.operators.frames import create_local_df
from tests.llm.support import random_text

NUM_SHARDS = 16


def run_partitioner(partitioner, task_inputs):
    return pa.Table.from_batches(
        [
            batch
            for records in task_inputs
            for batch in partitioner([records], NUM_SHARDS)
        ]
    )


def largest_shard_fraction(table):
    shard_sizes = Counter()
    for row in table.to_pylist():
        shard_sizes[row["shard"]] += len(row["records"])
    return max(shard_sizes.values()) / shard_sizes.total()


def test_hot_key_is_spread_across_shards_and_matches_single_posting_from_other_task(
    spark,
):
    keys = np.array([*[7] * 2_000, 8, 9, 7, 8, 10])
    table = run_partitioner(
        shard_postings,
        np.split(
            build_records(POSTING_DTYPE, row=np.arange(len(keys)), key=keys), [2_002]
        ),
    )
    assert (
        len(table) <= 2 * NUM_SHARDS and largest_shard_fraction(table) < 2 / NUM_SHARDS
    )
    collisions = find_colliding_postings(
        spark.createDataFrame(table), NUM_SHARDS
    ).collect()
    bucket_ids = {
        row: np.frombuffer(postings, POSTING_DTYPE)["key"].item()
        for row, postings in collisions
    }
    assert bucket_ids == {
        row: bucket_ids[0 if key == 7 else 2_000]
        for row, key in enumerate(keys)
        if key < 9
    }
    assert bucket_ids[0] != bucket_ids[2_000]


def test_frequent_run_is_spread_across_shards_and_kept_in_earliest_document(spark):
    row_ids = np.arange(2_000)
    runs = build_records(
        RUN_DTYPE, row=row_ids, end=5, turn=abs(row_ids - 1_500), digest=[3, 4]
    )
    runs["digest"][0] = 3, 5
    table = run_partitioner(shard_runs, np.split(runs, 2))
    assert largest_shard_fraction(table) < 2 / NUM_SHARDS
    duplicates = find_duplicate_runs(spark.createDataFrame(table), NUM_SHARDS).collect()
    assert sorted(duplicates) == [
        (row, 0, 5) for row in range(1, 2_000) if row != 1_500
    ]


def test_keeps_passage_in_document_with_lowest_string_id_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "SHARD_RECORDS", 5)
    passage = random_text(1, 60)
    doc_ids = ["b", None, "a", "c"]
    texts = [
        f"{random_text(10 + n, 90)} <{n} {passage} {n}> {random_text(20 + n, 90)}"
        for n in range(len(doc_ids))
    ]
    result_df = remove_repeated_paragraphs(
        create_local_df(spark, list(zip(doc_ids, texts)), "doc_id string, text string")
    )
    expected = {
        doc_id: text if doc_id == "a" else text.replace(passage, "")
        for doc_id, text in zip(doc_ids, texts)
    }
    assert dict(result_df.select("doc_id", "kept_text").collect()) == expected
