"""Words of whole texts as numpy arrays of 64-bit hashes.

Every word rule used here is a set of single bytes (all bytes of non-ASCII
characters count as word bytes), so words can be cut from the UTF-8 buffer of an
Arrow column without decoding it. Work goes block by block; memory is a small
multiple of the longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Words end at ASCII white space only.
SPACED = ~byte_set(WHITE_SPACE)
#: Words are runs of digits, ASCII letters and non-ASCII characters.
ALPHANUMERIC = byte_set(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B))
                         + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
#: Lower-cases A to Z and leaves every other byte.
FOLD = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, BLOCK_BYTES + 1)
        with np.errstate(over="ignore"):
            _powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, _BASE)])
            _inverses = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, _BASE_INVERSE)])
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


#: Spans longer than this are hashed byte by byte: sums modulo a power of two repeat for some regular long ones.
LONG_SPAN = 256


class SpanHasher:
    """Hashes of byte spans inside one block, each in constant time unless it is very long."""

    def __init__(self, data: np.ndarray):
        self._data = data
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])
        for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
            hashes[i] = int.from_bytes(hashlib.blake2b(self._data[starts[i]:ends[i]], digest_size=8).digest(), "little")
        return hashes


@dataclass
class Texts:
    """Consecutive texts of a batch: their bytes and the n + 1 offsets between them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts(column: pa.Array | pa.ChunkedArray, block: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about `block` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block, "right")) - 1)
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """Words in text order: byte starts and ends, text number, hash; `offsets` delimits each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def spans(data: np.ndarray, cuts: np.ndarray, is_member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of member bytes; no run crosses a cut."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_member[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops = inside[:-1] & ~inside[1:]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    begins[inner] = inside[inner]
    stops[inner - 1] = inside[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words(run: Texts, is_word: np.ndarray, fold: bool = False, extra=None) -> Words:
    """Find and hash the words of some texts.

    `extra(hasher, starts, ends)` may return more columns from the block's span
    hasher; they are concatenated into the attribute `extra`.
    """
    data, size = (FOLD[run.data] if fold else run.data), len(run.data)
    starts, ends = spans(data, run.offsets, is_word)
    hashes, more, at = np.empty(len(starts), np.uint64), [], 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        hasher = SpanHasher(data[low:ends[to - 1]])
        hashes[at:to] = hasher(starts[at:to] - low, ends[at:to] - low)
        if extra:
            more.append(extra(hasher, starts[at:to] - low, ends[at:to] - low))
        at = to
    offsets = np.searchsorted(starts, run.offsets)
    offsets[-1] = len(starts) if size else 0
    text = np.repeat(np.arange(len(run)), np.diff(offsets))
    found = Words(starts, ends, text, hashes, offsets)
    if extra:
        found.extra = np.concatenate(more) if more else None
    return found


_STEP = np.uint64(0xD6E8FEB86659FD93)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the `size` words from each word on, and whether they lie in one text."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    h = found.hash[:n].copy()
    for k in range(1, size):
        h *= _STEP
        h += found.hash[k:k + n]
    return mix(h), found.text[:n] == found.text[size - 1:size - 1 + n]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive offsets."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class HashIndex:
    """A fixed set of hashes to look many others up in; most misses cost one small table read."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self._marks = np.zeros(1 << 20, bool)
        self._marks[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in `hashes` members stand, and each one's place in the sorted set."""
        at = np.flatnonzero(self._marks[hashes >> np.uint64(44)])
        place = np.searchsorted(self.hashes, hashes[at])
        place[place == len(self.hashes)] = 0
        hit = self.hashes[place] == hashes[at] if len(self.hashes) else np.zeros(0, bool)
        return at[hit], place[hit]
