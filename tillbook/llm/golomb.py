"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

The gaps between sorted random numbers are geometrically distributed, so this code is near-optimal.
All remainders are stored first, followed by the unary-coded quotients, which allows a whole
message to be encoded with a few vectorised operations.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative integers. Duplicates are allowed."""
    gaps = np.diff(sorted_values, prepend=0)
    width = max(int(gaps.mean()).bit_length() - 1, 0)
    remainders = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    ends = np.cumsum((gaps >> width) + 1)
    quotients = np.zeros(ends[-1], np.uint8)
    quotients[ends - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return _HEADER.pack(len(gaps), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` into the original sorted integers."""
    count, width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
