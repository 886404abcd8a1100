"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Mueller, 2013).

1. Each source partition (``home``) sorts short fingerprints of its texts, splits them by range and
   sends each range, Golomb-coded, to the partition responsible for it (``owner``).
2. Owners reply to each message with a bitmap marking the fingerprints they received more than once.
3. Only these candidates are shuffled, once per source partition, and compared byte for byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, find_run_offsets
from riskloom.llm.corpus import Corpus, text_or_empty
from riskloom.llm.golomb import decode, encode
from riskloom.llm.scratch import ScratchDir, keep
from riskloom.llm.words import WHITE_SPACE

FINGERPRINTS_PER_PARTITION = 2_000_000


def find_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    ignored: str = WHITE_SPACE.decode(),
    false_suspects: float = 0.001,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every document.

    Texts are duplicates if they are identical after removing the ``ignored`` characters;
    ``text_sha256`` is the digest of this normalized text. Each group keeps the text with the most code
    points, breaking ties by smallest id, nulls last. Exactly one row per group is ``kept``, even among
    identical rows. Null texts are treated as empty, and empty input returns no rows.

    ``false_suspects`` is the target false positive rate: the fraction of unique texts that may be
    shuffled unnecessarily. It sets the fingerprint length and never affects the result.
    """
    grouped_df = _group_exact_duplicates(docs, doc_id, text, ignored, false_suspects)
    result = F.struct(
        F.when(F.col("best").isNull(), Corpus.input(doc_id))
        .otherwise(F.col("best.id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    return Corpus.restore(grouped_df, result)


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    ignored: str = WHITE_SPACE.decode(),
    false_suspects: float = 0.001,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with their original columns."""
    return Corpus.restore(
        _group_exact_duplicates(docs, doc_id, text, ignored, false_suspects).filter(
            "kept"
        )
    )


def _group_exact_duplicates(
    docs: DataFrame, doc_id: str, text: str, ignored: str, false_suspects: float
) -> DataFrame:
    corpus = Corpus.pin(
        docs,
        digest=F.unhex(F.sha2(_remove_characters(text_or_empty(text), ignored), 256)),
    )
    raw_text = Corpus.bytes(text).cast("string")
    sort_key = F.struct(
        (-F.length(raw_text)).alias("shortness"), Corpus.rank(doc_id).alias("rank")
    )
    with ScratchDir(docs.sparkSession, "exact-duplicates") as scratch:
        # Pre-aggregate by source partition, so even a very common text is shuffled only once per partition.
        local_groups_df = scratch.store(
            corpus.joined(find_duplicate_candidates(corpus, false_suspects))
            .groupBy(
                "home", "digest", _remove_characters(raw_text, ignored).alias("content")
            )
            .agg(
                F.collect_list("row").alias("rows"), F.min(sort_key).alias("local_best")
            )
        ).frame
        groups_df = scratch.store(
            local_groups_df.groupBy("digest", "content")
            .agg(
                F.sum(F.size("rows")).alias("group_size"),
                F.min("local_best").rank.alias("best"),
            )
            .filter("group_size > 1")
        ).frame
        members_df = local_groups_df.join(groups_df, ["digest", "content"]).select(
            F.explode("rows").alias("row"), "group_size", "best"
        )
        members_df = keep(members_df, "copies").frame
    return corpus.joined(members_df, "left").withColumn(
        "kept", F.expr("best IS NULL OR best.row = row")
    )


def find_duplicate_candidates(corpus: Corpus, false_suspects: float) -> DataFrame:
    """Return every ``row`` with a duplicate ``digest``, plus false positives at a rate of about ``false_suspects``."""
    n_rows = corpus.frame.count()
    n_partitions = max(
        corpus.frame.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / FINGERPRINTS_PER_PARTITION),
    )
    range_size = max(
        1, min(math.ceil(n_rows / false_suspects), 1 << 56) // n_partitions
    )
    fingerprint = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long") % (
        range_size * n_partitions
    )

    def group_by_source_partition():
        return corpus.frame.select(
            "home", "row", fingerprint.alias("fingerprint")
        ).groupBy("home")

    def encode_fingerprints(rows: pa.Table) -> pa.Table:
        owner_ids, values = np.divmod(
            np.unique(rows["fingerprint"].to_numpy()), range_size
        )
        offsets = find_run_offsets(owner_ids)
        payloads = [encode(chunk) for chunk in np.split(values, offsets[1:-1])]
        return pa.table(
            {
                "owner": owner_ids[offsets[:-1]],
                "sender": pa.repeat(rows["home"][0], len(payloads)),
                "code": payloads,
            }
        )

    messages_df = group_by_source_partition().applyInArrow(
        encode_fingerprints, "owner long, sender long, code binary"
    )
    replies = messages_df.repartition(n_partitions, "owner").groupBy("owner")
    replies = replies.applyInArrow(
        _build_collision_bitmaps, "owner long, sender long, bits long, bitmap binary"
    )
    return (
        group_by_source_partition()
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(_filter_candidate_rows, "row long")
    )


def _build_collision_bitmaps(messages: pa.Table) -> pa.Table:
    fingerprints = [decode(payload) for payload in messages["code"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    sizes = [len(values) for values in fingerprints]
    bitmaps = [
        np.packbits(bits).tobytes()
        for bits in np.split(
            sender_counts[inverse] > 1, lengths_to_offsets(sizes)[1:-1]
        )
    ]
    return pa.table(
        {
            "owner": messages["owner"],
            "sender": messages["sender"],
            "bits": sizes,
            "bitmap": bitmaps,
        }
    )


def _filter_candidate_rows(rows: pa.Table, answers: pa.Table) -> pa.Table:
    _, inverse, local_counts = np.unique(
        rows["fingerprint"].to_numpy(), return_inverse=True, return_counts=True
    )
    answers = answers.sort_by("owner")
    bitmaps = zip(answers["bitmap"].to_pylist(), answers["bits"].to_pylist())
    remote_collisions = np.concatenate(
        [
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n_bits)
            for bitmap, n_bits in bitmaps
        ]
    )
    return rows.select(["row"]).filter(
        ((local_counts > 1) | (remote_collisions > 0))[inverse]
    )


def _remove_characters(text: Column, characters: str) -> Column:
    # One byte-wise replace per character is several times faster than a regex or translate().
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text
