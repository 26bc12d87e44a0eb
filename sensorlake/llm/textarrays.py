"""Words and hashes of a text column, as flat numpy arrays.

A block of texts is one run of UTF-8 bytes.  Word boundaries come from a
256-entry class table, and every hash is a Karp-Rabin hash read off prefix
sums: the hash of any byte or word range costs one subtraction and one
multiplication, however long the range is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

# Hashes are polynomials modulo this prime; modulo a power of two, some long texts would always collide.
_PRIME = (1 << 61) - 1
_BASE = 0x1E3779B97F4A7C15
_LOW = np.uint64((1 << 31) - 1)
# Values hashed at a time, so that all steps of the arithmetic stay in the processor's cache.
_STEP = 1 << 13
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _reduced(x: np.ndarray) -> np.ndarray:
    """64-bit values modulo the prime."""
    x = (x & np.uint64(_PRIME)) + (x >> np.uint64(61))
    # Below the prime the difference wraps around to a greater value.
    return np.minimum(x, x - np.uint64(_PRIME), out=x)


def _shifted(x: np.ndarray) -> np.ndarray:
    """A value below 2^62 that equals x times 2^31 modulo the prime."""
    high = x >> np.uint64(30)
    low = x & (_LOW >> np.uint64(1))
    low <<= np.uint64(31)
    low += high
    return low


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime of values below it, from halves of 31 bits."""
    a1, a0, b1, b0 = a >> np.uint64(31), a & _LOW, b >> np.uint64(31), b & _LOW
    middle = a1 * b0
    middle += a0 * b1
    a1 *= b1
    a0 *= b0
    a0 += a1
    a0 += a1
    a0 += _shifted(middle)
    return _reduced(a0)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo the prime, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        pair = []
        for base in (_BASE, pow(_BASE, -1, _PRIME)):
            steps = np.ones(1, np.uint64)
            while len(steps) < size:
                steps = np.r_[steps, _times(steps, np.uint64(pow(base, len(steps), _PRIME)))]
            pair.append(steps[:size])
        _powers = (pair[0], pair[1])
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def within(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes that only agree for equal values of the same text."""
    return mix(hashes + (texts.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


class RangeHash:
    """Karp-Rabin hashes of ranges of a sequence of integers."""

    def __init__(self, values: np.ndarray):
        up, _ = powers(len(values) + 1)
        up = up[: len(values)]
        self.sums = np.zeros((2, len(values) + 1), np.uint64)
        small = values.dtype == np.uint8 and len(values) < 1 << 24
        # The halves of the terms are summed apart, so that no sum passes 64 bits.
        for at in range(0, len(values), _STEP):
            some = slice(at, at + _STEP)
            power = up[some]
            if small:
                factor = np.add(values[some], 1, dtype=np.uint64)
            else:
                power, factor = _times(_reduced(_reduced(values[some].astype(np.uint64)) + np.uint64(1)), power), np.uint64(1)
            for sums, part in zip(self.sums, (power >> np.uint64(31), power & _LOW)):
                part *= factor
                part[0] += sums[at]
                np.cumsum(part, out=sums[at + 1 : at + 1 + len(part)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, down = powers(self.sums.shape[1])
        hashes = np.empty(len(starts), np.uint64)
        for at in range(0, len(starts), _STEP):
            first, last = starts[at : at + _STEP], ends[at : at + _STEP]
            high, low = (sums[last] - sums[first] for sums in self.sums)
            total = _shifted(high)
            total += low & np.uint64(_PRIME)
            total += low >> np.uint64(61)
            hashes[at : at + _STEP] = mix(_times(_reduced(total), down[first]))
        return hashes


def _classes(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower()
# Words are runs of anything but a space, tab, line feed, vertical tab, form feed or carriage return.
SPACED = _classes(bytes([32, *range(9, 14)]))
# Words are runs of digits, letters and characters beyond ASCII; upper case A-Z is folded first.
ALNUM = _classes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


@dataclass
class Texts:
    """A block of texts: their bytes end to end, and where each begins."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Null texts count as empty."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the number of its bytes that are flagged."""
        return per_text(flags, self.offsets)


@dataclass
class Words:
    """Words of a block of texts; those of text i are ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text within the block."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


# Code points of scripts written without spaces between words: Thai, Lao, Tibetan and Burmese, Khmer, kana, Han.
_UNSPACED = np.array([0xE00, 0x10A0, 0x1780, 0x1800, 0x3005, 0x3008, 0x3040, 0x3100, 0x31F0, 0x3200, 0x3400, 0x4DC0, 0x4E00, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000])
# Punctuation of these scripts, and the wide forms of ASCII punctuation.
_WIDE_MARKS = np.array([0x3000, 0x3005, 0x3008, 0x3040, 0xFF00, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66])


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, lengths and code points of the characters of three or four bytes."""
    at = np.flatnonzero(data >= 0xE0)
    long = data[at] >= 0xF0
    point = data[at].astype(np.int64) & np.where(long, 7, 15)
    for step in (1, 2):
        point = point << 6 | data[at + step] & 63
    point[long] = point[long] << 6 | data[at[long] + 3] & 63
    return at, 3 + long, point


def words(texts: Texts, word_bytes: np.ndarray = SPACED, lower: bool = False, split: bool = False) -> Words:
    """Find and hash the words of every text.

    With ``split``, each character of a script without spaces is a word, and
    the punctuation of such scripts separates words.
    """
    data = LOWER[texts.data] if lower else texts.data
    inside = word_bytes[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[texts.offsets] = True
    if split:
        at, size, point = _wide_characters(data)
        alone = np.searchsorted(_UNSPACED, point, side="right") % 2 == 1
        begins[at[alone]] = begins[(at + size)[alone]] = True
        mark = at[np.searchsorted(_WIDE_MARKS, point, side="right") % 2 == 1]
        for step in range(3):
            inside[mark + step] = False
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & ~(before & ~begins[:-1]))
    ends = np.flatnonzero(inside & ~(after & ~begins[1:])) + 1
    return Words(RangeHash(data).of(starts, ends), starts, ends, np.searchsorted(starts, texts.offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, and the words they start at."""
    room = np.repeat(found.offsets[1:], found.counts) - np.arange(len(found.hashes))
    starts = np.flatnonzero(room >= size)
    return RangeHash(found.hashes).of(starts, starts + size), starts


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one range; the union of the ranges."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
