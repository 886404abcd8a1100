"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import create_local_df
from tests.support import data_dir

SYLLABLES = "ka lo mi ne su ta vo ri pé zü".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of synthetic words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 5
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, hash-partitioned by ``doc_id``."""
    return create_local_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(n_partitions, "doc_id")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def sample(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def tokenize(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def connected_component_ids(nodes: Sequence[Hashable], edges: Iterable[tuple]) -> list:
    """Return, for each node, the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return [min(components[node]) for node in nodes]
