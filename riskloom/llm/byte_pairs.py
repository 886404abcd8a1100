"""Byte-level byte-pair encoding (BPE) and decoding, with merges applied using Spark higher-order functions."""

from __future__ import annotations

import base64
import json
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    list_array,
    lengths_to_offsets,
    struct_array,
    batched_text_udf,
)
from riskloom.llm.corpus import column, text_or_empty, temp_column_name
from riskloom.llm.pre_tokens import split_pre_tokens
from riskloom.llm.scratch import ScratchDir, keep
from riskloom.llm.word_counts import COUNT_BATCH_BYTES, most_frequent_words, count_words
from riskloom.operators.frames import spread
from riskloom.session import apply_defaults

# For words with more tokens than this, it is faster to merge all occurrences of a pair in one step.
_LONG_WORD_PIECES = 32
# Hash multiplier that distributes pairs across the buckets of the rank map. Any odd number works.
_STRIDE = 2003
# Sentinel prepended to a word's token ids once no merges remain.
_DONE = -1
# Spark retains plan strings, and without a limit each one would contain the entire vocabulary.
_PLAN_STRING_CONF = {"spark.sql.maxPlanStringLength": "200k"}


@dataclass(frozen=True)
class BytePairCodec:
    """BPE tokenizer over a vocabulary of byte strings whose ranks are both merge priorities and token ids.

    The vocabulary must come from BPE training: it contains every single byte, and no token ranks
    before the tokens it is merged from.
    """

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([code]) not in self.ranks for code in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> BytePairCodec:
        """Load a file of ``<base64 token> <rank>`` lines from a local directory, by default ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        output_col: str = "token_ids",
        lexicon_words: int = 1_000_000,
    ) -> DataFrame:
        """Add a column with the token ids of each full text. Each ``SPLIT_PATTERN`` match is merged independently.

        Up to ``lexicon_words`` of the most frequent words are encoded once and written to a lookup file in
        the shared directory, which every task reads. All other words are encoded inline with the same merge
        logic, so ``lexicon_words`` does not affect the result and the texts are never shuffled.

        There are no special tokens. Null or empty text produces no
        tokens, invalid UTF-8 is replaced with U+FFFD, duplicate rows get the same ids, and empty
        input produces empty output.
        """
        apply_defaults(docs.sparkSession, _PLAN_STRING_CONF)
        sc = docs.sparkSession.sparkContext
        temp_col = temp_column_name(docs)
        text_bytes = F.make_valid_utf8(text_or_empty(text_col)).cast("binary")
        with ScratchDir(docs.sparkSession, "byte-pairs") as scratch:
            counts_df = count_words(
                spread(docs).select(text_bytes.alias("text")),
                lambda texts: split_pre_tokens(texts)[0],
            )
            # Precomputing a word that occurs only once saves no work.
            frequent_df = most_frequent_words(
                scratch.store(counts_df.filter("count > 1")).frame, lexicon_words
            )
            # Spark rebuilds the plan string after each shuffle, so keep shuffles out of plans that contain the rank map.
            repartitioned_df = scratch.store(
                frequent_df.repartition(sc.defaultParallelism)
            ).frame
            lexicon = scratch.store(
                repartitioned_df.select("word", self.merge(F.col("word")).alias("ids"))
            )
            lexicon_files = keep(
                lexicon.frame.coalesce(1), "lexicon"
            ).frame.inputFiles()

        return_type = "runs array<array<int>>, gaps array<binary>"
        lookup_udf = batched_text_udf(
            _Lexicon(lexicon_files).look_up, return_type, COUNT_BATCH_BYTES
        )
        ids = F.zip_with(
            F.col(temp_col).runs,
            F.col(temp_col).gaps,
            lambda run, gap: F.when(gap.isNull(), run).otherwise(
                F.concat(run, self.merge(gap))
            ),
        )
        return (
            docs.withColumn(temp_col, lookup_udf(text_bytes))
            .withColumn(output_col, F.flatten(ids))
            .drop(temp_col)
        )

    def merge(self, word: Column) -> Column:
        """Encode a binary word as token ids by merging the lowest-rank adjacent pair until no merges remain."""
        byte_ids = _large_literal(
            [self.ranks[bytes([code])] for code in range(256)], "array<int>"
        )
        chars = F.split(F.decode(word, "ISO-8859-1"), "")
        token_ids = F.transform(chars, lambda byte: byte_ids[F.ascii(byte)])
        return _apply_merges(token_ids, self._rank_lookup)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null input returns null; an out-of-vocabulary id raises an error."""
        hex_by_rank = {rank: token.hex() for token, rank in self.ranks.items()}
        hex_tokens = _large_literal(
            [hex_by_rank.get(rank) for rank in range(max(hex_by_rank) + 1)],
            "array<string>",
        )
        unknown_id_error = F.raise_error("A token id is null or not in the vocabulary.")
        ids = column(ids) if isinstance(ids, str) else ids
        return F.unhex(
            F.array_join(
                F.transform(
                    ids,
                    lambda id_: F.coalesce(F.get(hex_tokens, id_), unknown_id_error),
                ),
                "",
            )
        )

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left, right, merged)`` ids for every token that is reachable by merging.

        Whenever a token forms within a word, its bytes merge in the same order as they would in isolation.
        So of all pairs that concatenate to the token, only the final pair in that order can ever be selected.
        """
        for token, rank in self.ranks.items():
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                ranks = [
                    self.ranks.get(left + right, math.inf)
                    for left, right in pairwise(parts)
                ]
                if (min_rank := min(ranks)) == math.inf:
                    break
                i = ranks.index(min_rank)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2:
                yield self.ranks[parts[0]], self.ranks[parts[1]], rank

    @cached_property
    def _rank_lookup(self) -> Callable[[Column, Column], Column]:
        """Function that looks up the merge rank of a token pair in a literal map, returning null if absent.

        Spark map lookups are linear scans, so the map is split into hash buckets. There are at least as many
        buckets as ranks, so the left token alone identifies a pair within a bucket.
        """
        n_buckets = 1 << max(self.ranks.values()).bit_length()
        buckets = [None] * n_buckets
        for left, right, rank in self.merges():
            bucket = (left * _STRIDE + right) % n_buckets
            buckets[bucket] = (buckets[bucket] or {}) | {left: rank}
        ranks = _large_literal(buckets, "array<map<string, int>>")
        return lambda left, right: ranks[
            (left * _STRIDE + right).bitwiseAND(n_buckets - 1)
        ][left.cast("string")]


def _apply_merges(
    token_ids: Column, get_rank: Callable[[Column, Column], Column]
) -> Column:
    """Repeatedly merge the lowest-rank pair, choosing the leftmost on ties."""

    def merge_first(ids: Column, ranks: Column) -> Column:
        return _bind_once(
            F.array_position(ranks, F.array_min(ranks)).cast("int"),
            lambda pos: F.concat(
                F.slice(ids, 1, pos - 1),
                F.slice(ranks, pos, 1),
                F.slice(ids, pos + 2, _LONG_WORD_PIECES),
            ),
        )

    def merge_all(ids: Column, ranks: Column, min_rank: Column) -> Column:
        mask = F.array_join(
            F.transform(
                ranks, lambda rank: F.when(rank == min_rank, "L").otherwise("-")
            ),
            "",
        )
        # Mark the token after each left token as its right token. This resolves overlapping pairs, as in "aaa".
        roles = F.split(F.regexp_replace(mask, "L.", "LR"), "")
        merged = F.zip_with(
            ids,
            roles,
            lambda id_, role: F.when(role == "L", min_rank).when(role == "-", id_),
        )
        return F.filter(merged, lambda id_: id_.isNotNull())

    def merge_step(ids: Column) -> Column:
        return _bind_once(
            F.transform(ids, lambda left, i: get_rank(left, F.get(ids, i + 1))),
            lambda ranks: F.when(
                F.array_min(ranks).isNull(), F.concat(F.array(F.lit(_DONE)), ids)
            )
            .when(F.size(ids) <= _LONG_WORD_PIECES, merge_first(ids, ranks))
            .otherwise(
                _bind_once(
                    F.array_min(ranks), lambda min_rank: merge_all(ids, ranks, min_rank)
                )
            ),
        )

    def merge_unless_done(ids: Column, _: Column) -> Column:
        return F.when(ids[0] == _DONE, ids).otherwise(merge_step(ids))

    # A word of n bytes needs fewer than n merges, so one iteration per byte is always enough.
    return _bind_once(
        token_ids,
        lambda initial: F.aggregate(
            initial, initial, merge_unless_done, lambda ids: F.array_remove(ids, _DONE)
        ),
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large constant that the optimizer folds into one literal; ``lit`` would create a node per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


class _Lexicon:
    """Lookup table from words to token ids. Each task loads it once, so it never passes through the driver."""

    def __init__(self, files: list[str]) -> None:
        self._files, self._table = files, None

    def look_up(self, texts: pa.Array) -> pa.Array:
        if self._table is None:
            self._table = pa.concat_tables(map(_read_parquet, self._files))
        return _lookup_token_ids(texts, self._table)


def _read_parquet(uri: str) -> pa.Table:
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        return pq.ParquetFile(file).read(use_threads=False)


def _lookup_token_ids(texts: pa.Array, lexicon: pa.Table) -> pa.Array:
    """Split each text into ``runs`` of token ids separated by ``gaps``, the words missing from the lexicon."""
    words, text_offsets = split_pre_tokens(texts)
    lexicon_indices = pc.index_in(words, lexicon["word"])
    ids = lexicon["ids"].combine_chunks().take(lexicon_indices)
    gap_indices = np.flatnonzero(
        lexicon_indices.is_null().to_numpy(zero_copy_only=False)
    )
    id_offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    runs = list_array(
        ids.flatten(), id_offsets[np.sort(np.concatenate([text_offsets, gap_indices]))]
    )
    gap_offsets = np.searchsorted(gap_indices, text_offsets)
    return struct_array(
        runs=list_array(runs, gap_offsets + np.arange(len(text_offsets))),
        gaps=list_array(words.take(gap_indices), gap_offsets),
    )
