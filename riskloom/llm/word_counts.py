"""Count word frequencies in a corpus and select a bounded number of the most frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import split_batches

# Batch size for counting and looking up words.
COUNT_BATCH_BYTES = 4 << 20
MAX_COMMON_WORD_BYTES = 64


def count_words(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], pa.Array],
    batch_bytes: int = COUNT_BATCH_BYTES,
) -> DataFrame:
    """Return ``(word, count)`` for the binary column ``text``, pre-aggregating each batch before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", batch_bytes):
            yield pa.record_batch(
                pc.value_counts(tokenize(batch["text"])).flatten(), ["word", "count"]
            )

    return (
        texts.mapInArrow(count_partition, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent words of up to ``MAX_COMMON_WORD_BYTES`` from materialized counts.

    Tied words are all kept or all dropped. The cutoff comes from a histogram of the counts, which has
    fewer than ``sqrt(2 * total words)`` rows; a top-k would send k words from every partition to one task.
    """
    candidates = counts.filter(f"length(word) BETWEEN 1 AND {MAX_COMMON_WORD_BYTES}")
    histogram = (
        candidates.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    return candidates.filter(f"count > {excluded_counts.max(initial=0)}")
