"""Vectorized pre-tokenization: split batches of text into the units that byte-pair encoding merges independently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from riskloom.llm.arrays import binary_array, flatten_binary_array

# Pre-tokenization regex of the published 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
_WHITESPACE_CLASS = 1


def split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts into the matches of ``SPLIT_PATTERN``.

    Return ``(pre_tokens, bounds)``, where text ``i`` has ``pre_tokens[bounds[i]:bounds[i + 1]]``.

    The matches cover a text without gaps, and whether one starts at a byte depends only on nearby bytes.
    Checking that with array operations is ten times faster than running the regex.
    """
    data, text_offsets = flatten_binary_array(texts)
    char_classes = _classify_bytes(data)
    is_space = char_classes == _WHITESPACE_CLASS
    # Pad both masks so the contraction lookahead can index past the end of the data.
    continues_text = np.ones(len(data) + 3, bool)
    is_start = np.zeros(len(data) + 3, bool)
    continues_text[text_offsets] = continues_text[len(data) :] = False

    # A pre-token is a run of one character class, with an optional leading space.
    is_start[1 : len(data)] = (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )
    is_start[text_offsets] = True
    # When whitespace is followed by non-whitespace, its last character starts a new pre-token.
    (last_spaces,) = (
        (is_space[:-1] > is_space[1:]) & continues_text[1 : len(data)]
    ).nonzero()
    while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    (apostrophes,) = ((data == ord("'")) & is_start[: len(data)]).nonzero()
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[continues_text[matches + step]]
            matches = matches[data[matches + step] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    (token_offsets,) = is_start.nonzero()
    return binary_array(data, token_offsets), np.searchsorted(
        token_offsets, text_offsets
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the index of the ``_CHAR_CLASS_PATTERN`` group that matches its character."""
    ascii_classes = bytes(
        match.lastindex
        for match in regex.finditer(_CHAR_CLASS_PATTERN, bytes(range(128)).decode())
    )
    char_classes = np.frombuffer(
        bytearray(data).translate(ascii_classes + bytes(128)), np.uint8
    )
    (non_ascii,) = (data >= 128).nonzero()
    utf32_bytes = data[non_ascii].tobytes().decode().encode("utf-32-le")
    code_points, inverse = np.unique(
        np.frombuffer(utf32_bytes, "<u4"), return_inverse=True
    )
    code_point_classes = np.array(
        [
            match.lastindex
            for match in regex.finditer(
                _CHAR_CLASS_PATTERN, code_points.tobytes().decode("utf-32-le")
            )
        ]
    )
    char_classes[non_ascii] = code_point_classes[inverse][
        np.cumsum(data[non_ascii] >= 0b11000000) - 1
    ]
    return char_classes
