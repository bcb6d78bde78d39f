"""Hashed character n-grams of text blocks, one vectorised pass per order."""

from __future__ import annotations

import numpy as np

_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263, 374761393], np.uint32)


def byte_codes(kept: bytes | None = None) -> np.ndarray:
    """Codes of the bytes: A-Z folded, 0 for what separates words.

    Without ``kept`` only white space and other control characters separate; otherwise
    only the given bytes and those beyond ASCII stay."""
    codes = np.arange(256, dtype=np.uint32)
    codes[65:91] += 32
    if kept is None:
        codes[:33] = 0
    else:
        drop = np.ones(256, bool)
        drop[np.frombuffer(kept, np.uint8)] = False
        drop[128:] = False
        codes[drop] = 0
    return codes


def gram_ids(codes: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each position; ``2**bits`` where there is none.

    An n-gram may begin or end with a separator, which marks the edge of a word, but not
    hold one inside. The last ``order - 1`` positions have none."""
    n = len(codes) - order + 1
    out = np.full(len(codes), 1 << bits, np.int32)
    if n <= 0:
        return out
    total = np.full(n, order, np.uint32)
    whole = np.ones(n, bool)
    for j in range(order):
        part = codes[j:n + j]
        total = (total ^ (part + np.uint32(1))) * _FACTORS[j]
        total ^= total >> np.uint32(15)
        if 0 < j < order - 1:
            whole &= part > 0
    out[:n] = np.where(whole, (total >> np.uint32(32 - bits)).astype(np.int32), 1 << bits)
    return out
