"""Document scoring with a hidden Markov language model trained on the corpus itself."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    chunk_slices,
    flatten_binary_array,
    list_array,
    offsets_to_segment_ids,
    struct_array,
    batched_text_udf,
)
from riskloom.llm.corpus import Corpus
from riskloom.llm.hidden_markov import MAX_SYMBOLS, train, with_likelihood
from riskloom.llm.scratch import ScratchDir, MaterializedTable, keep
from riskloom.llm.symbol_tail import SYMBOL, with_tail
from riskloom.llm.word_counts import (
    MAX_COMMON_WORD_BYTES,
    most_frequent_words,
    count_words,
)
from riskloom.llm.words import split_words

# Reserved symbol ids for end-of-text and for rare words. Ids of frequent words start at FIRST_WORD.
END, RARE, FIRST_WORD = 0, 1, 2
MIN_SYMBOL_COUNT = 3
# Approximate maximum text size of a block. The texts in a block receive their word emissions together.
BLOCK_BYTES = 48 << 20
# Bytes of text whose words share one hash table, for both counting and lookup.
HASHING_BYTES = 32 << 20

_HAS_SYMBOL = f"length(word) > 0 AND count >= {MIN_SYMBOL_COUNT}"
_ENCODED = (
    "symbols binary, n_known long, log_counts double, rare_log_counts double, n_rare long, "
    "others array<struct<position: int, word: binary>>"
)


def score_language(
    docs: DataFrame,
    held_out: Column | None = None,
    text: str = "text",
    states: int = 8,
    iterations: int = 3,
    symbol_words: int = 300_000,
    broadcast_words: int = 300_000,
) -> DataFrame:
    """Add the columns ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    A text is tokenized into words (split on ASCII whitespace, with A-Z lowercased) plus one end-of-text
    token. The model is trained on all rows where ``held_out`` is not true. ``n_known`` counts the tokens
    seen in training, and ``train_tokens`` is the total number of training tokens. ``score`` is the log10
    probability under the hidden Markov model, and ``base_score`` is the same under a unigram baseline
    with add-one smoothing.

    The hidden states directly emit every word with at least ``MIN_SYMBOL_COUNT`` training occurrences,
    regardless of vocabulary size. Rarer words share one symbol, from which the states learn how often to
    expect a new word. Its probability is split among them in proportion to their add-one counts, with a
    count of one for any unseen word. Emissions for up to ``symbol_words`` words and counts for up to
    ``broadcast_words`` words are broadcast and the rest are joined, so these limits affect results only
    through rounding.

    A null text is treated as empty and has only the end-of-text token. Duplicate rows are each counted
    and get the same score. Without training rows every token is unknown. Empty input returns no rows.
    """
    if not 0 <= symbol_words <= MAX_SYMBOLS - FIRST_WORD:
        raise ValueError(
            f"symbol_words must be between 0 and {MAX_SYMBOLS - FIRST_WORD}."
        )
    spark = docs.sparkSession
    corpus = Corpus.pin(
        docs, held_out=F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    )
    with ScratchDir(spark, "language-model") as scratch:
        with ScratchDir(spark, "language-words") as word_scratch:
            train_df = corpus.frame.filter("NOT held_out").select(
                Corpus.bytes(text).alias("text")
            )
            word_counts = word_scratch.store(
                count_words(train_df, _tokenize, HASHING_BYTES)
            )
            unigrams = _compute_unigram_stats(
                word_counts, symbol_words, max(broadcast_words, symbol_words)
            )
            encoded_df = _assign_blocks(
                word_scratch.store(_encode_corpus(corpus, text, unigrams)).frame
            )
            tail_counts_df = scratch.store(
                _join_tail_counts(encoded_df, word_counts, unigrams, word_scratch)
            ).frame
            tail_positions_df = tail_counts_df.filter("symbol IS NOT NULL").drop(
                "count"
            )
            encoded_df, tail = with_tail(
                encoded_df.drop("others"),
                tail_positions_df,
                len(unigrams.weights),
                scratch,
            )

        background = unigrams.weights / unigrams.symbol_weight
        model = train(
            encoded_df.filter("NOT held_out"),
            background,
            states,
            iterations,
            tail,
            unigrams.symbol_weight,
        )
        encoded_df = encoded_df.selectExpr(
            "*", f"length(symbols) DIV {SYMBOL.itemsize} AS n_tokens"
        )
        scores_df = keep(
            _compute_unigram_scores(
                with_likelihood(model, encoded_df), tail_counts_df, unigrams
            ),
            "language-scores",
        ).frame
    return Corpus.restore(
        corpus.joined(scores_df), F.struct("held_out", *scores_df.columns[1:])
    )


class _UnigramStats(NamedTuple):
    """Unigram statistics of bounded size, collected to the driver.

    Attributes:
        tokens: Number of training tokens.
        ends: Number of end-of-text tokens among them.
        total_weight: Sum of all add-one counts.
        words: The most frequent words, in descending order of count.
        log_counts: log10 of the add-one count of each of ``words``.
        weights: Add-one count of each broadcast symbol.
        symbol_weight: Sum of the add-one counts of all symbols.
    """

    tokens: int
    ends: int
    total_weight: int
    words: pa.Array
    log_counts: np.ndarray
    weights: np.ndarray
    symbol_weight: int


def _split(texts: pa.Array) -> tuple[pa.ChunkedArray, tuple[np.ndarray, ...]]:
    """Split texts into words. Return one chunk per slice of texts, and each text's offset within its chunk."""
    slices = (
        split_words(texts[text_slice])
        for text_slice in chunk_slices(flatten_binary_array(texts)[1], SLICE_BYTES)
    )
    word_chunks, offsets = zip(*((words.spellings(), words.bounds) for words in slices))
    return pa.chunked_array(word_chunks), offsets


def _tokenize(texts: pa.Array) -> pa.ChunkedArray:
    # Words are never empty, so the empty string serves as the end-of-text token.
    return pa.chunked_array([*_split(texts)[0].chunks, pa.repeat(b"", len(texts))])


def _compute_unigram_stats(
    word_counts: MaterializedTable, symbol_words: int, max_words: int
) -> _UnigramStats:
    n_tokens, n_end_tokens, word_weight = (
        word_counts.frame.selectExpr(
            "sum(count) AS tokens",
            "sum(IF(length(word) = 0, count, 0)) AS ends",
            f"sum(IF({_HAS_SYMBOL}, count + 1, 0)) AS word_weight",
        )
        .fillna(0)
        .first()
    )
    top_words = (
        most_frequent_words(word_counts.frame, max_words)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    top_counts = top_words["count"].to_numpy()
    total_weight = n_tokens + word_counts.rows + 1
    has_symbol = top_counts > top_counts[symbol_words:].max(
        initial=MIN_SYMBOL_COUNT - 1
    )
    weights = np.concatenate([[n_end_tokens + 1, 0], top_counts[has_symbol] + 1])
    weights[RARE] = max(1, total_weight - weights[END] - word_weight)
    words = top_words["word"].combine_chunks()
    symbol_weight = int(weights[:FIRST_WORD].sum()) + word_weight
    return _UnigramStats(
        n_tokens,
        n_end_tokens,
        total_weight,
        words,
        np.log10(top_counts + 1),
        weights,
        symbol_weight,
    )


def _encode_corpus(corpus: Corpus, text: str, unigrams: _UnigramStats) -> DataFrame:
    """Return ``row``, ``held_out``, ``n_bytes`` and the output fields of ``_encode`` for every text."""
    sc = corpus.frame.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast(
        (unigrams.words, unigrams.log_counts, len(unigrams.weights) - FIRST_WORD)
    )
    encode_udf = batched_text_udf(
        lambda texts: _encode(texts, *broadcast_vocab.value), _ENCODED, HASHING_BYTES
    )
    n_bytes = F.length(Corpus.bytes(text)).alias("n_bytes")
    encoded_df = corpus.frame.select(
        "row", "held_out", n_bytes, encode_udf(Corpus.bytes(text)).alias("encoded")
    )
    return encoded_df.select("row", "held_out", "n_bytes", "encoded.*")


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Replace ``n_bytes`` with a ``block`` id, using the fewest blocks per core that fit the texts.

    Each pass exchanges data for every distinct word in a block, so blocks span input partitions,
    which may be much smaller.
    """
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_bytes = texts.agg(F.sum("n_bytes")).first()[0]
    n_blocks = n_cores * math.ceil((n_bytes or 1) / (n_cores * BLOCK_BYTES))
    return texts.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n_blocks))).drop(
        "n_bytes"
    )


def _join_tail_counts(
    encoded_df: DataFrame,
    word_counts: MaterializedTable,
    unigrams: _UnigramStats,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the position, ``count`` and ``symbol`` (if any) of each known token that ``_encode`` left unresolved."""
    is_long = F.length("word") > MAX_COMMON_WORD_BYTES
    n_head_symbols = len(unigrams.weights)
    tail_words = word_counts.frame.filter(_HAS_SYMBOL)
    if n_head_symbols > FIRST_WORD:
        tail_words = tail_words.filter(
            is_long | (F.col("count") + 1 < int(unigrams.weights[-1]))
        )
    # Continue numbering in the same order as the broadcast symbols, so tie-breaking does not depend on the cutoff.
    tail_words = tail_words.orderBy(is_long, F.desc("count"), "word").withColumn(
        "symbol", F.monotonically_increasing_id() + n_head_symbols
    )
    tail_words = scratch.store(tail_words)
    vocab_df = word_counts.frame.join(
        tail_words.frame.drop("count").hint("shuffle_hash"), "word", "left"
    )
    return (
        encoded_df.selectExpr("block", "row", "inline(others)")
        .join(vocab_df.hint("shuffle_hash"), "word")
        .drop("word")
    )


def _compute_unigram_scores(
    encoded_df: DataFrame, others: DataFrame, unigrams: _UnigramStats
) -> DataFrame:
    """Compute final scores from the partial sums of ``_encode`` and the counts of words that were not broadcast."""
    others = others.groupBy("row").agg(
        F.expr("count(*) AS n_joined"),
        F.expr("count(symbol) AS n_tail"),
        F.expr("sum(log10(count + 1)) AS joined"),
        F.expr("sum(IF(symbol IS NULL, log10(count + 1), 0)) AS rare_joined"),
    )
    partial_scores_df = encoded_df.select(
        "row",
        "n_tokens",
        "n_known",
        "n_rare",
        "log_counts",
        "rare_log_counts",
        "likelihood",
    )
    return (
        partial_scores_df.join(others, "row", "left")
        .fillna(0, ["n_joined", "n_tail", "joined", "rare_joined"])
        .selectExpr(
            "row",
            "n_tokens",
            f"n_known + n_joined + {int(unigrams.ends > 0)} AS n_known",
            f"{unigrams.tokens}L AS train_tokens",
            f"log_counts + joined + log10({unigrams.ends + 1}) - n_tokens * log10({unigrams.total_weight}) base_score",
            f"likelihood + rare_log_counts + rare_joined - (n_rare - n_tail) * log10({unigrams.weights[RARE]}) score",
        )
    )


def _encode(
    texts: pa.Array, vocab: pa.Array, log_counts: np.ndarray, n_word_symbols: int
) -> pa.Array:
    """Encode texts as symbols, with log-count sums for the broadcast words and a list of words left for the join."""
    words, offsets = _split(texts)
    ranks = pc.index_in(words, vocab).fill_null(len(vocab)).to_numpy()
    ranks, log_counts = np.split(
        ranks, np.cumsum([chunk_offsets[-1] for chunk_offsets in offsets])
    ), np.append(log_counts, np.inf)
    chunks = zip(words.chunks, offsets, ranks)
    return pa.concat_arrays(
        [_encode_ranked(*chunk, log_counts, n_word_symbols) for chunk in chunks]
    )


def _encode_ranked(
    words: pa.Array,
    offsets: np.ndarray,
    ranks: np.ndarray,
    log_counts: np.ndarray,
    n_word_symbols: int,
) -> pa.Array:
    text_ids = offsets_to_segment_ids(offsets)
    n_texts = len(offsets) - 1
    token_log_counts = log_counts.take(ranks)
    is_rare = ranks >= n_word_symbols
    # Words that may have a tail symbol are encoded as RARE until the join resolves them.
    unresolved = np.flatnonzero(
        is_rare & (token_log_counts > np.log10(MIN_SYMBOL_COUNT + 0.5))
    )
    token_log_counts[unresolved] = 0
    positions = (unresolved - offsets[text_ids[unresolved]]).astype(np.int32)
    symbols = np.insert(
        np.where(is_rare, RARE, ranks + FIRST_WORD).astype(SYMBOL), offsets[1:], END
    )
    unresolved_offsets = np.searchsorted(unresolved, offsets)
    return struct_array(
        symbols=binary_array(
            symbols.view(np.uint8), (offsets + np.arange(n_texts + 1)) * SYMBOL.itemsize
        ),
        n_known=np.diff(offsets - unresolved_offsets),
        log_counts=np.bincount(text_ids, token_log_counts, n_texts).astype(float),
        rare_log_counts=np.bincount(
            text_ids, token_log_counts * is_rare, n_texts
        ).astype(float),
        n_rare=np.bincount(text_ids[is_rare], minlength=n_texts),
        others=list_array(
            struct_array(position=positions, word=words.take(unresolved)),
            unresolved_offsets,
        ),
    )
