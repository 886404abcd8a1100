"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor)."""

from __future__ import annotations

import struct

import numpy as np

# Header fields: number of values, remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode ascending non-negative integers in about ``log2(mean gap) + 1.5`` bits each.

    The remainders of all gaps are stored first, followed by their unary quotients, so that both
    encoding and decoding can be vectorized.
    """
    if not len(values):
        return struct.pack(_HEADER_FORMAT, 0, 0)
    gaps = np.diff(values, prepend=0)
    remainder_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    remainders = (gaps[:, None] >> np.arange(remainder_bits) & 1).astype(np.uint8)
    stop_positions = np.cumsum((gaps >> remainder_bits) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(_HEADER_FORMAT, len(values), remainder_bits)
        + np.packbits(bits).tobytes()
    )


def decode(payload: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original integers."""
    count, remainder_bits = struct.unpack_from(_HEADER_FORMAT, payload)
    bits = np.unpackbits(
        np.frombuffer(payload, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * remainder_bits].reshape(count, remainder_bits) @ (
        1 << np.arange(remainder_bits)
    )
    quotients = np.diff(np.flatnonzero(bits[count * remainder_bits :]), prepend=-1) - 1
    return np.cumsum((quotients << remainder_bits) + remainders)
