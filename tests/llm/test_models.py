"""Tests for the quality classifier and language model, using brute-force references and held-out accuracy."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.llm import hidden_markov, language_model, queries, symbol_tail
from riskloom.llm.language_model import score_language
from riskloom.llm.quality import embed, fit_quality_model, term_frequencies
from riskloom.operators.frames import create_local_df
from riskloom.llm.scratch import ScratchDir
from tests.llm.support import documents, collect_sorted, random_text, sample, tokenize
from tests.support import data_dir


def test_predicts_held_out_quality_without_label_leakage(spark, tmp_path):
    labels = sample("labels", "sf0.1")
    rows = collect_sorted(queries.quality_scores(spark, data_dir("sf0.1")))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for quality in (0, 1):
        class_rows = [
            rows[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            > 0.95
        )

    flipped_labels = [
        label | {"quality": label["quality"] ^ rows[label["doc_id"]].held_out}
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(sample("documents", "sf0.1")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert collect_sorted(queries.quality_scores(spark, str(tmp_path))) == rows


def test_quality_scores_match_exact_weighted_knn(spark):
    texts = [
        random_text(n, 30).upper() if n % 3 == 0 else random_text(n, 5 + n)
        for n in range(300)
    ]
    docs = documents(spark, texts)
    labels = create_local_df(
        spark, [(n, n % 2) for n in range(300)], "doc_id long, quality int"
    )
    model = fit_quality_model(docs, labels, max_voters=50, neighbours=4)
    assert len(model.voters) == 50
    for row in model.score(docs).collect():
        similarities = (
            model.voters.astype(float)
            @ embed(term_frequencies(pa.array([row.text])), model.idf, model.basis)[0]
        )
        nearest_mask = similarities >= sorted(similarities)[-4]
        assert row.score == pytest.approx(
            np.average(model.labels[nearest_mask], weights=similarities[nearest_mask])
        )


def pack_sequences(sequences):
    return pa.array(
        [np.array(sequence, hidden_markov.SYMBOL).tobytes() for sequence in sequences]
    )


def test_likelihoods_and_expected_counts_are_sums_over_all_state_paths():
    rng = np.random.default_rng(1)
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 1, 0, 0, 1]]
    model = hidden_markov.HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    counts = hidden_markov.HiddenMarkovModel(*map(np.zeros_like, model))
    likelihoods = []
    for symbols in sequences:
        paths = [list(path) for path in product(range(3), repeat=len(symbols))]
        path_probs = [
            model.initial[p[0]]
            * model.transition[p[:-1], p[1:]].prod()
            * model.emission[symbols, p].prod()
            for p in paths
        ]
        likelihoods.append(sum(path_probs))
        for path, path_prob in zip(paths, path_probs):
            for count_array, indices in zip(
                counts, (path[0], (path[:-1], path[1:]), (symbols, path))
            ):
                np.add.at(count_array, indices, path_prob / likelihoods[-1])
    assert hidden_markov.log10_likelihoods(
        model, pack_sequences(sequences)
    ) == pytest.approx(np.log10(likelihoods))
    for actual, expected in zip(
        hidden_markov.expected_counts(model, pack_sequences(sequences)), counts
    ):
        assert actual == pytest.approx(expected)


def test_training_across_partitions_increases_likelihood(spark):
    rng = np.random.default_rng(2)
    sequences = pack_sequences(
        [
            np.repeat(rng.integers(0, 2, 9), 7) * 3
            + rng.choice(3, 63, p=[0.6, 0.2, 0.2])
            for _ in range(60)
        ]
    )
    sequences_df = spark.createDataFrame(pa.table({"symbols": sequences}))

    def train_and_score(num_partitions, iterations):
        model = hidden_markov.train(
            sequences_df.repartition(num_partitions), np.full(6, 1 / 6), 2, iterations
        )
        return hidden_markov.log10_likelihoods(model, sequences).sum()

    final_log_likelihood = train_and_score(4, 3)
    assert (
        train_and_score(4, 0)
        < train_and_score(4, 1)
        < final_log_likelihood
        == pytest.approx(train_and_score(1, 3))
    )


def test_unigram_baseline_is_exact_and_model_outperforms_it_on_held_out_docs(spark):
    tokens = {
        doc["doc_id"]: [*tokenize(doc["text"]), None]
        for doc in sample("documents", "sf0.01")
    }
    held_out = {doc_id for doc_id in tokens if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    rows = queries.language_scores(spark, data_dir("sf0.01")).collect()
    total = counts.total()
    assert len(rows) == len(tokens)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts),
            rel=1e-12,
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_joined_and_broadcast_counts_give_the_same_scores(spark):
    docs = documents(
        spark, [*(random_text(n, 200) for n in range(30)), *["w" * 500] * 4]
    )
    scored_dfs = [
        score_language(
            docs,
            F.col("doc_id") % 3 == 0,
            iterations=1,
            symbol_words=8,
            broadcast_words=n,
        )
        for n in (0, 9999)
    ]
    for joined_row, broadcast_row in zip(*map(collect_sorted, scored_dfs)):
        assert joined_row[3:] == pytest.approx(broadcast_row[3:])


def test_non_broadcast_words_have_their_own_emission_probabilities(spark):
    texts = [
        " ".join(f"{n % 2}{word}" for word in random_text(n, 200).split())
        for n in range(30)
    ]
    docs = documents(spark, [*texts, *[f"{'w' * 500} " * 3] * 4, None])
    scored_rows = [
        collect_sorted(
            score_language(
                docs,
                F.col("doc_id") % 3 == 0,
                iterations=2,
                symbol_words=n,
                broadcast_words=n,
            )
        )
        for n in (8, 9999)
    ]
    for joined_row, broadcast_row in zip(*scored_rows):
        assert joined_row[3:] == pytest.approx(broadcast_row[3:])


def test_scores_are_independent_of_block_and_shard_sizes(spark, monkeypatch):
    texts = [
        " ".join(f"{n % 2}{word}" for word in random_text(n, 200).split())
        for n in range(20)
    ]
    docs = documents(spark, [*texts, None, "", texts[1]])
    held_out = F.col("doc_id") % 3 == 0
    broadcast_rows = collect_sorted(score_language(docs, held_out, iterations=1))
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1)
    monkeypatch.setattr(symbol_tail, "SHARD_PLACES", 10)
    sharded_rows = collect_sorted(
        score_language(docs, held_out, iterations=1, symbol_words=0, broadcast_words=0)
    )
    for actual, expected in zip(sharded_rows, broadcast_rows, strict=True):
        assert actual[3:] == pytest.approx(expected[3:])


def test_small_partitions_share_blocks_to_limit_word_replication(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    request_counts = Counter()

    def with_tail_spy(*args):
        sequences, tail = symbol_tail.with_tail(*args)
        request_counts.update(
            symbol
            for row in tail.wanted.collect()
            for symbol in np.frombuffer(row.numbers, np.int64)
        )
        return sequences, tail

    monkeypatch.setattr(language_model, "with_tail", with_tail_spy)
    docs = documents(spark, ["the same words"] * 10 * parallelism).repartition(
        2 * parallelism
    )
    score_language(docs, iterations=0, symbol_words=0)
    assert len(request_counts) == 3 and max(request_counts.values()) <= parallelism


def test_symbol_requests_are_deduplicated_per_block(spark):
    sequences = spark.createDataFrame(
        pa.table({"block": [0], "row": [0], "symbols": pack_sequences([[1] * 900])})
    )
    occurrences = spark.range(900).selectExpr(
        "0L AS block", "0L AS row", "int(id) AS position", "7 + id % 3 AS symbol"
    )
    with ScratchDir(spark, "test") as scratch:
        remapped_df, tail = symbol_tail.with_tail(sequences, occurrences, 2, scratch)
        assert (
            np.frombuffer(remapped_df.first().symbols, symbol_tail.SYMBOL).tolist()
            == [2, 3, 4] * 300
        )
        assert [
            np.frombuffer(row.numbers, np.int64).tolist()
            for row in tail.wanted.collect()
        ] == [[7, 8, 9]]


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    (row,) = score_language(
        documents(spark, ["some words"]), F.lit(True), iterations=1
    ).collect()
    assert row[2:7] == (True, 3, 0, 0, 0) and -10 < row.score < 0


def test_map_blocks_shuffles_tail_data_but_not_sequences(spark):
    sequences = spark.createDataFrame(
        pa.table(
            {"block": [0, 1], "row": [0, 1], "symbols": pack_sequences([[1, 0], [0]])}
        )
    )
    occurrences = spark.range(1).selectExpr(
        "0L AS block", "0L AS row", "0 AS position", "7L AS symbol"
    )
    with ScratchDir(spark, "test") as scratch:
        remapped_df, tail = symbol_tail.with_tail(sequences, occurrences, 2, scratch)
        result_df = symbol_tail.map_blocks(
            remapped_df, tail.wanted, 0, lambda batches, *_: batches, remapped_df.schema
        )
        assert (
            result_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert [
            row.symbols for row in collect_sorted(result_df, "row")
        ] == pack_sequences([[2, 0], [0]]).to_pylist()


@pytest.mark.parametrize("states", [3, 4])
def test_batched_counts_equal_sum_of_per_sequence_counts(monkeypatch, states):
    rng = np.random.default_rng(3)
    model = hidden_markov.HiddenMarkovModel(
        rng.dirichlet([1] * states),
        rng.dirichlet([1] * states, states),
        rng.dirichlet([1] * 9, states).T,
    )
    sequences = [rng.integers(0, 9, length) for length in (1, 40, 7, 7, 90, 2)]
    per_sequence_counts = [
        hidden_markov.expected_counts(model, pack_sequences([sequence]))
        for sequence in sequences
    ]
    monkeypatch.setattr(hidden_markov, "GROUP_BYTES", 200)
    monkeypatch.setattr(hidden_markov, "_STRETCH", 5)
    batched_counts = hidden_markov.expected_counts(model, pack_sequences(sequences))
    for actual, partial_counts in zip(batched_counts, zip(*per_sequence_counts)):
        assert actual == pytest.approx(sum(partial_counts))
    assert batched_counts.emission.sum(axis=1) == pytest.approx(
        np.bincount(np.concatenate(sequences))
    )
