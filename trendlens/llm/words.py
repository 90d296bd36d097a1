"""Word boundaries and hashes of whole Arrow text columns, in numpy.

Separators are ASCII, so words can be found on the UTF-8 bytes: no separator
byte ever occurs inside a longer character.  A column is handled in slices of
about a megabyte of text, which bounds memory whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# True for the bytes that separate words: space, and tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Maps A-Z to a-z and leaves every other byte.
LOWER_ASCII = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = values ^ np.uint64(seed * 0xD1342543DE82EF95 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse, self.size = base, pow(base, -1, 2**64), 0
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            self.size = max(n, 2 * self.size, 4096)
            self.up, self.down = (self._table(b) for b in (self.base, self.inverse))
        return self.up, self.down

    def _table(self, base: int) -> np.ndarray:
        table = np.full(self.size, base, dtype=np.uint64)
        table[0] = 1
        return np.multiply.accumulate(table)


_POWERS = _Powers(_BASE)
_PHRASE_POWERS = [_Powers(0xC2B2AE3D27D4EB4F), _Powers(0xD6E8FEB86659FD93)]


@dataclass
class Slice:
    """Consecutive rows of a text column: their bytes and, per word, where it lies."""

    first: int            # row number of the first text in the column
    data: np.ndarray      # UTF-8 bytes
    offsets: np.ndarray   # byte offsets of the texts, one more than texts
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # one past the last byte of each word

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def word_offsets(self) -> np.ndarray:
        """Index of each text's first word, one more than texts."""
        return np.searchsorted(self.starts, self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.word_offsets()))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False,
           max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column into slices of whole texts, each with its words located.

    ``separators`` flags the bytes between words; ``lower`` maps A-Z to a-z first.
    A text longer than ``max_bytes`` gets a slice of its own.
    """
    data, offsets = text_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        part = data[offsets[row]:offsets[last]]
        if lower:
            part = np.frombuffer(part.tobytes().translate(LOWER_ASCII), dtype=np.uint8)
        at = offsets[row:last + 1] - offsets[row]
        inside = ~separators[part]
        # a text ends the word before it, so its edges count as separators
        new = inside.copy()
        new[1:] &= ~inside[:-1]
        end = inside.copy()
        end[:-1] &= ~inside[1:]
        edges = at[1:-1]
        edges = edges[(edges > 0) & (edges < len(part))]
        new[edges] = inside[edges]
        end[edges - 1] = inside[edges - 1]
        yield Slice(row, part, at, np.flatnonzero(new), np.flatnonzero(end) + 1)
        row = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes hash alike wherever they lie."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _POWERS.upto(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def phrase_hashes(symbols: np.ndarray, n: int, which: int = 0) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring symbols; ``which`` picks one of two functions."""
    if len(symbols) < n:
        return np.empty(0, dtype=np.uint64)
    up, down = _PHRASE_POWERS[which].upto(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * up[:len(symbols)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[:len(sums) - n], which + 1)


def whole_phrases(owner: np.ndarray, n: int) -> np.ndarray:
    """Indices of the phrases of ``n`` symbols that lie within one text."""
    if len(owner) < n:
        return np.empty(0, dtype=np.int64)
    return np.flatnonzero(owner[n - 1:] == owner[:len(owner) - n + 1])


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Flags the positions below ``size`` inside any run of ``n`` that begins at ``starts``."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + n, size), -1)
    return np.cumsum(steps[:-1]) > 0
