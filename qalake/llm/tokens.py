"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Texts are lower-cased in A-Z only and cut into words at a given set of separator bytes.
Every operator on word shingles shares these hashes, so equal word sequences hash alike
in any task, run or machine. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Separators of plain words: space and the five ASCII control characters from tab on.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different seeds act as independent hash functions."""
    h = h + np.uint64((seed * 0xA0761D6478BD642F + 0x2545F4914F6CDD1D) & _MASK)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, extended as longer input appears."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def _fold_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    return table + np.uint64(1)


_FOLD = _fold_case()


@dataclass
class Words:
    """Words of consecutive texts: hash and byte range of each, and each text's first
    word (``first`` has one entry more than there are texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> Words:
    """Words of the texts that ``offsets`` cut out of the UTF-8 bytes ``data``."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens = word.copy()
    opens[1:] &= ~word[:-1] | edge[1:-1]
    closes = word.copy()
    closes[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLD[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence if it is shorter."""
    n = len(words)
    size = min(size, n)
    if not n:
        return words
    total = np.zeros(n - size + 1, np.uint64)
    for j in range(size):
        total = total * np.uint64(_STEP) + words[j:n - size + 1 + j]
    return mix(total, size)


def text_blocks(column: pa.Array, block_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``block_bytes`` bytes.

    Yields the number of the first text, the bytes, and the offsets of the texts in them.
    A null text counts as empty. Bounds the memory of vectorised work on a batch."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield at, data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at]
        at = upto


def text_words(column: pa.Array, separators: bytes = WHITE_SPACE) -> Iterator[np.ndarray]:
    """The word hashes of each text of a column, in order."""
    for _, data, offsets in text_blocks(column):
        words = find_words(data, offsets, separators)
        for i in range(len(offsets) - 1):
            yield words.hashes[words.first[i]:words.first[i + 1]]
