"""Vectorized tokenization, word n-gram hashing and MinHash signatures for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    binary_array,
    flatten_binary_array,
    list_array,
    lengths_to_offsets,
    ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd multipliers, each of which permutes the 64-bit values."""
    return mix64(np.arange(count, dtype=np.uint64)) | 1


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, ASCII-lowercased. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``letters`` holds the concatenated word bytes, delimited by ``offsets``. ``starts`` holds each word's
    byte offset in the concatenated texts.
    """

    letters: bytes
    offsets: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def ends(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the end offsets of the given words in the concatenated texts."""
        return (
            self.starts[word_indices]
            + self.offsets[word_indices + 1]
            - self.offsets[word_indices]
        )

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(self.letters, self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.letters), "<u8", self.letters + bytes(8), strides=1
        )
        word_offsets = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        hashes = (
            mix64(uint64_view[word_offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _MIX_A
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[word_offsets[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        )
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Tokenize UTF-8 texts into maximal runs of bytes other than the ASCII ``separators``."""
    data, offsets = flatten_binary_array(texts)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(code not in separators for code in range(256))), bool
    )
    is_continuation = np.zeros(len(raw_bytes) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word > is_continuation[:-1])
    inclusive_ends = np.flatnonzero(in_word > is_continuation[1:])
    word_bytes = raw_bytes.translate(_LOWERCASE_TABLE, separators)
    return TokenizedTexts(
        word_bytes,
        lengths_to_offsets(inclusive_ends + 1 - starts),
        starts,
        np.searchsorted(starts, offsets),
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words, including windows that cross text boundaries."""
    n_windows = max(0, len(hashes) - width + 1)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= _GOLDEN
        windows += hashes[offset : offset + n_windows]
    return windows


class HashedSets(NamedTuple):
    """Sorted sets of 64-bit values. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def as_lists(self) -> pa.Array:
        """Return the sets as an Arrow array of int64 lists."""
        return list_array(self.values.view(np.int64), self.offsets)

    def digests(self) -> pa.Array:
        """Compute a 128-bit digest of each set."""
        non_empty = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros((len(self.offsets) - 1, 2), np.uint64)
        for half, values in enumerate((self.values, mix64(self.values))):
            sums[non_empty, half] = np.add.reduceat(values, self.offsets[non_empty])
        return binary_array(sums.tobytes(), 16 * np.arange(len(self.offsets)))

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Compute one MinHash signature per set. Each position matches with probability equal to the Jaccard similarity."""
        non_empty = np.flatnonzero(np.diff(self.offsets))
        starts = self.offsets[non_empty]
        permuted = np.empty_like(self.values)
        min_hashes = np.zeros((len(self.offsets) - 1, n_hashes), np.uint64)
        for hash_idx, multiplier in enumerate(hash_multipliers(n_hashes)):
            min_hashes[non_empty, hash_idx] = np.minimum.reduceat(
                np.multiply(self.values, multiplier, permuted), starts
            )
        return min_hashes


def shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> HashedSets:
    """Return the distinct ``width``-word shingles of each span. A shorter span yields one shingle, an empty span none."""
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    offsets = lengths_to_offsets(counts)
    padded_hashes = np.concatenate([hashes, np.zeros(width, np.uint64)])
    shingles = window_hashes(padded_hashes, width)[ranges(starts, counts)]

    short_spans = np.flatnonzero((lengths > 0) & (lengths < width))
    positions = np.arange(width)
    padded_spans = padded_hashes[starts[short_spans, None] + positions] * (
        positions < lengths[short_spans, None]
    )
    shingles[offsets[short_spans]] = window_hashes(padded_spans.ravel(), width)[::width]

    shingles = mix64(shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return HashedSets(
        shingles[is_first[:-1]],
        offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
    )
