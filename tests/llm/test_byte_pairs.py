"""Tests that byte-pair encoding matches tiktoken and round-trips exactly."""

import hashlib
import random
import sys
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.byte_pairs import BytePairCodec
from riskloom.llm.pre_tokens import SPLIT_PATTERN, split_pre_tokens
from tests.llm.support import documents, collect_sorted, sample
from tests.support import data_dir


def encoder(codec):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text("  ''\n\xa0\u2003\x1cstrevmldSé1٣!😀", max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_pre_tokens_match_split_pattern(texts):
    pre_tokens, offsets = split_pre_tokens(pa.array(texts, pa.string()))
    actual = [
        [token.decode() for token in pre_tokens[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_pre_tokens_match_split_pattern_around_apostrophes():
    texts = ["".join(chars) for chars in product("'sl \n!", repeat=6)]
    pre_tokens = split_pre_tokens(pa.array(texts))[0].to_pylist()
    assert pre_tokens == [
        token.encode() for text in texts for token in regex.findall(SPLIT_PATTERN, text)
    ]


def edge_case_texts(codec):
    rng = random.Random(1)
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()] + [
        "\u200b",
        "\u180e",
        "\ufeff",
    ]
    pieces = [piece.decode(errors="ignore").strip() for piece in codec.ranks]
    texts = [
        None,
        "",
        "I'll say it's 'S DON'T  ",
        "<|endoftext|>",
        "日本語 ١٢٣ ½ Ⅷ e\u0301 😀👍🏽\0",
        "\n\n\n a \r\n",
    ]
    texts += [
        "a" * 20_001,
        "ab" * 5_000,
        " " * 3_000 + "x",
        "-" * 777,
        "".join(rng.choices("etaoin", k=1_500)),
    ]
    texts += [f"a{space}{space}b {space}1{space}" for space in spaces]
    texts += ["".join(rng.choices("aeo0.- ", k=60)) for _ in range(100)]
    return texts + [
        " ".join("".join(rng.choices(pieces, k=3)) for _ in range(20))
        for _ in range(200)
    ]


@pytest.mark.parametrize(
    "name, lexicon_words",
    [(queries.VOCABULARY, 3_000), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, lexicon_words):
    codec = BytePairCodec.load(name)
    texts = edge_case_texts(codec)
    encode = encoder(codec)
    encoded_df = codec.encode(documents(spark, texts), lexicon_words=lexicon_words)
    for row in collect_sorted(
        encoded_df.withColumn("decoded", codec.decode("token_ids"))
    ):
        assert (row.token_ids, row.decoded) == (
            encode(row.text or ""),
            (row.text or "").encode(),
        )


def test_merges_lists_only_reachable_pairs():
    byte_ranks = {bytes([code]): code for code in range(256)}
    codec = BytePairCodec(
        byte_ranks
        | {b"bc": 256, b"ab": 257, b"abc": 258, b"aa": 259, b"aaa": 260, b"xyz": 261}
    )
    a, b, c = b"abc"
    assert list(codec.merges()) == [
        (b, c, 256),
        (a, b, 257),
        (a, 256, 258),
        (a, a, 259),
        (259, a, 260),
    ]


def test_each_vocabulary_piece_merges_into_its_own_token(spark):
    codec = BytePairCodec.load(queries.VOCABULARY)
    pieces_df = spark.createDataFrame(
        pa.table({"piece": list(codec.ranks), "rank": list(codec.ranks.values())})
    )
    merged = (
        pieces_df.repartition(8)
        .select("rank", codec.merge(F.col("piece")).alias("ids"))
        .toArrow()
    )
    assert merged["ids"].to_pylist() == [[rank] for rank in merged["rank"].to_pylist()]


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark):
    encode = encoder(BytePairCodec.load(queries.VOCABULARY))
    expected = {}
    for doc in sample("documents"):
        ids = encode(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        expected[doc["doc_id"]] = (len(ids), *digests)
    assert {
        row.doc_id: row[1:]
        for row in queries.token_round_trip(spark, data_dir("sf0.001")).collect()
    } == expected


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark):
    codec = BytePairCodec({bytes([code]): code for code in range(256)})
    with pytest.raises(Exception, match="not in the vocabulary"):
        spark.range(256, 257).select(
            codec.decode(F.array(F.col("id").cast("int")))
        ).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
