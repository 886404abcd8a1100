"""A k-nearest-neighbour (k-NN) text quality classifier over latent semantic analysis (LSA) embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    binary_array,
    flatten_binary_array,
    offsets_to_segment_ids,
    batched_text_udf,
)
from riskloom.llm.corpus import utf8_bytes, column
from riskloom.llm.words import WHITE_SPACE, mix64, split_words, window_hashes
from riskloom.operators.frames import spread

# Feature family sizes: hashed words, character-class trigrams, and bucketed distances between repeated bigrams.
WORD_TERMS, SHAPE_TERMS, ECHO_TERMS = 512, 512, 16
N_TERMS = WORD_TERMS + SHAPE_TERMS + ECHO_TERMS
FAMILY_WEIGHTS = (0.5, 1.0, 1.0)

# Embeddings are scaled to this L2 norm and rounded to integers. Their dot products are then exact in float32,
# so a score does not depend on which other documents are in the same block.
EMBEDDING_NORM = 2048
BLOCK_ROWS = 128

# Any byte not listed here falls into a final "other symbols" class.
_CHARACTER_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    WHITE_SPACE,
    b".,",
    b"!?;:",
    b"\"'()-",
)
_BYTE_TO_CLASS = bytes(
    next((i for i, chars in enumerate(_CHARACTER_CLASSES) if code in chars), 7)
    for code in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: IDF weights, the LSA projection, and labelled training embeddings (``voters``)."""

    idf: np.ndarray
    basis: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add a score column: the mean label of each full text's nearest neighbours, weighted by cosine similarity.

        Every document is compared with every training example, in blocks and without a shuffle. All ties
        for the k-th neighbour are included. A text with no similar example, such as a null or empty one, gets
        the mean of all labels, or 0.5 if there are no labels. Identical texts get identical scores.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(self))
        score_udf = batched_text_udf(
            lambda texts: pa.array(QualityModel(*broadcast_model.value).vote(texts)),
            "double",
        )
        return spread(docs).withColumn(output, score_udf(utf8_bytes(text)))

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the k-NN score of each UTF-8 text."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        blocks = (
            texts[start : start + BLOCK_ROWS]
            for start in range(0, len(texts), BLOCK_ROWS)
        )
        return np.concatenate(
            [
                self._vote(embed(term_frequencies(block), self.idf, self.basis))
                for block in blocks
            ]
        )

    def _vote(self, embeddings: np.ndarray) -> np.ndarray:
        similarities = embeddings @ self.voters.T
        kth = max(0, len(self.labels) - self.neighbours)
        text_idx, neighbour_idx = np.nonzero(
            similarities >= np.maximum(np.partition(similarities, kth)[:, kth, None], 1)
        )
        weights = similarities[text_idx, neighbour_idx].astype(np.float64)
        weight_sum, label_sum = (
            np.bincount(text_idx, w, len(embeddings))
            for w in (weights, weights * self.labels[neighbour_idx])
        )
        return np.divide(
            label_sum,
            weight_sum,
            out=np.full(len(embeddings), self.labels.mean()),
            where=weight_sum > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_voters: int = 12_000,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityModel:
    """Fit the LSA projection on labelled documents and store them as the k-NN training examples.

    At most ``max_voters`` documents are sampled by id hash, which bounds both the collect and the
    broadcast. Ids serve only as the join key between labels and texts. Labels other than 0 and 1, null ids and
    texts without words are ignored. Multiple labels for one id are averaged, and duplicate rows count once.
    """
    texts = docs.select(column(doc_id).alias("id"), utf8_bytes(text).alias("text"))
    labelled = labels.filter(column(label).isin(0, 1)).groupBy(
        column(doc_id).alias("id")
    )
    labelled = labelled.agg(F.avg(column(label)).alias("label")).join(
        texts.select("id"), "id", "left_semi"
    )
    # Only the lowest hashes can be sampled, so filter out the rest before the single task that applies the limit.
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    sampled_labels = (
        labelled.filter(sample_key * labelled.count() <= 2 * max_voters + 100)
        .orderBy(sample_key, "id")
        .limit(max_voters)
    )
    features = spread(texts).join(F.broadcast(sampled_labels), "id")
    features = features.select(
        "id",
        "label",
        batched_text_udf(_pack_term_frequencies, "binary")("text").alias("terms"),
    )
    sample = (
        features.distinct()
        .orderBy(F.xxhash64("id", "terms"), "label")
        .limit(max_voters)
        .toArrow()
    )
    return _fit_from_sample(sample, dimensions, neighbours)


def _fit_from_sample(
    sample: pa.Table, dimensions: int, neighbours: int
) -> QualityModel:
    """Fit the model on the collected sample, in small blocks to avoid holding a second copy in memory."""

    def iter_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield np.zeros((0, N_TERMS), np.float16), np.zeros(0)
        for batch in sample.to_batches(BLOCK_ROWS):
            frequencies = (
                flatten_binary_array(batch["terms"])[0]
                .view(np.float16)
                .reshape(-1, N_TERMS)
            )
            has_words = frequencies.any(axis=1)
            yield frequencies[has_words], batch["label"].to_numpy()[has_words]

    labels = np.concatenate([block_labels for _, block_labels in iter_blocks()])
    idf = 1 + np.log(
        (1 + len(labels))
        / (1 + sum(np.count_nonzero(block, axis=0) for block, _ in iter_blocks()))
    )
    gram = np.zeros((N_TERMS, N_TERMS), np.float32)
    for block, _ in iter_blocks():
        tfidf = _apply_tfidf_weights(block, idf).astype(np.float32)
        gram += tfidf.T @ tfidf

    used_terms = np.flatnonzero(gram.diagonal())
    basis = np.zeros((N_TERMS, min(dimensions, len(labels), len(used_terms))))
    basis[used_terms] = np.linalg.eigh(
        gram[np.ix_(used_terms, used_terms)]
    ).eigenvectors[:, ::-1][:, : basis.shape[1]]
    embeddings = np.concatenate(
        [embed(block, idf, basis) for block, _ in iter_blocks()]
    )
    return QualityModel(idf, basis, embeddings, labels, neighbours)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row of square-root-scaled term frequencies per text, all zeros for a text without words."""
    words, (data, text_offsets) = split_words(texts), flatten_binary_array(texts)
    hashes = words.hashes()
    word_text_idx = offsets_to_segment_ids(words.bounds)

    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8).astype(
        np.uint16
    )
    trigrams = classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:]
    trigrams_by_text = (
        trigrams[start : max(start, end - 2)]
        for start, end in zip(text_offsets, text_offsets[1:])
    )
    trigram_counts = [
        np.bincount(text_trigrams, minlength=SHAPE_TERMS)
        for text_trigrams in trigrams_by_text
    ]

    def count_terms(
        text_idx: np.ndarray, terms: np.ndarray, n_terms: int
    ) -> np.ndarray:
        return np.bincount(
            text_idx * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)

    word_counts = count_terms(
        word_text_idx, (hashes % WORD_TERMS).view(np.int64), WORD_TERMS
    )
    repeat_counts = count_terms(
        word_text_idx, _bigram_repeat_distances(hashes, word_text_idx), ECHO_TERMS
    )
    frequencies = (
        np.hstack([word_counts, trigram_counts, repeat_counts])
        / np.maximum(np.diff(words.bounds), 1)[:, None]
    )
    return (np.sqrt(frequencies) * (np.diff(words.bounds) > 0)[:, None]).astype(
        np.float16
    )


def _bigram_repeat_distances(
    hashes: np.ndarray, word_text_idx: np.ndarray
) -> np.ndarray:
    """Return, per word, the bit length of the distance from the bigram it ends to that bigram's previous occurrence.

    The value is 0 if the bigram has not occurred earlier in the same text.
    """
    bigram_ends = np.flatnonzero(word_text_idx[1:] == word_text_idx[:-1]) + 1
    sort_keys = mix64(
        window_hashes(hashes, 2)[bigram_ends - 1]
    ) >> 32 << 32 | bigram_ends.view(np.uint64)
    sort_keys.sort()
    word_idx = (sort_keys & 0xFFFFFFFF).view(np.int64)
    repeats = np.flatnonzero(
        (np.diff(sort_keys >> 32) == 0) & (np.diff(word_text_idx[word_idx]) == 0)
    )
    buckets = np.zeros(len(hashes), np.int64)
    buckets[word_idx[repeats + 1]] = np.minimum(
        np.frexp(word_idx[repeats + 1] - word_idx[repeats])[1], ECHO_TERMS - 1
    )
    return buckets


def embed(frequencies: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project term frequencies to LSA embeddings, scaled to ``EMBEDDING_NORM`` and rounded to integers."""
    return np.rint(
        EMBEDDING_NORM * _l2_normalize(_apply_tfidf_weights(frequencies, idf) @ basis)
    ).astype(np.float32)


def _apply_tfidf_weights(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    families = np.split(
        frequencies * idf, [WORD_TERMS, WORD_TERMS + SHAPE_TERMS], axis=1
    )
    return np.hstack(
        [
            weight * _l2_normalize(family)
            for weight, family in zip(FAMILY_WEIGHTS, families)
        ]
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _pack_term_frequencies(texts: pa.Array) -> pa.Array:
    blocks = [
        term_frequencies(texts[start : start + BLOCK_ROWS])
        for start in range(0, len(texts), BLOCK_ROWS)
    ]
    return binary_array(
        np.concatenate(blocks).tobytes(), 2 * N_TERMS * np.arange(len(texts) + 1)
    )
