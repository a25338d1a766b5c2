"""Words and word shingles of whole batches of texts as 64-bit hashes.

Texts are taken as UTF-8 bytes. A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return; A-Z count as a-z. All work is done by
array operations over blocks of texts, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20  # texts are worked on in blocks of about this size

_rng = np.random.default_rng(20240102)
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = _rng.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = 1 << 12


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOW, _HIGH = _powers(_BASE, _STEP), _powers(pow(_BASE, _STEP, 2**64), 1 << 16)
_INVERSE = pow(_BASE, -1, 2**64)
_LOW_INV, _HIGH_INV = _powers(_INVERSE, _STEP), _powers(pow(_INVERSE, _STEP, 2**64), 1 << 16)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some consecutive texts of a batch.

    ``data`` holds their bytes, ``rows`` the offsets of the texts in it. ``starts`` and
    ``ends`` are the offsets of the words, ``first[i]`` is the number of words before
    text i (one more entry than texts).
    """

    at: int
    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def __len__(self) -> int:
        return len(self.rows) - 1

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """A hash for each word, or for the part of each word that stops at ``ends``."""
        value = self.sums[self.ends if ends is None else ends] - self.sums[self.starts]
        return mix(value * _LOW_INV[self.starts % _STEP] * _HIGH_INV[self.starts // _STEP])

    def row_of_word(self) -> np.ndarray:
        """The number, within this block, of the text that each word is in."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def blocks(texts: pa.Array) -> Iterator[Block]:
    """Cut a text column into blocks. A text is never divided, however long it is."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield _block(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


def _block(at: int, data: np.ndarray, rows: np.ndarray) -> Block:
    n = len(data)
    word = ~_IS_SPACE[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[rows[rows < n]] = False  # a word ends with its text
    after[rows[rows > 0] - 1] = False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    for i in range(0, n, _STEP):
        part = _BYTE[data[i:i + _STEP]] * _LOW[:min(_STEP, n - i)]
        np.cumsum(part * _HIGH[i // _STEP], out=sums[i + 1:i + 1 + len(part)])
        sums[i + 1:i + 1 + len(part)] += sums[i]
    return Block(at, data, rows, starts, ends, np.searchsorted(starts, rows), sums)


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    x = np.sort(x)
    new = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=new[1:])
    return x[new]


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``size`` words.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    for block in blocks(texts):
        words = block.hashes()
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size if len(runs) else 0):
            runs += words[i:i + len(runs)] * _PLACE[i]
        runs = mix(runs)
        for a, b in zip(block.first[:-1].tolist(), block.first[1:].tolist(), strict=True):
            if b - a >= size:
                yield distinct(runs[a:b - size + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * _PLACE[:b - a], keepdims=True, dtype=np.uint64)
                          + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
