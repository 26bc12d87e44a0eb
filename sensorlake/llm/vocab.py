"""Token ids of whole text columns, encoding each distinct piece of text once.

The tokenizers used here first split a text into pieces (words with their
leading space, runs of punctuation, white space) and merge bytes only within a
piece.  Cutting a text at places where a piece always ends therefore leaves
its ids unchanged, and since pieces recur, a bounded cache of their ids does
most of the encoding.  A text that contains one of the tokenizer's special
strings is encoded whole, as such a string may span pieces.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from sensorlake.llm import textarrays as ta

# Pieces kept per Python worker; beyond that the cache starts afresh.
CACHE_PIECES = 1 << 20

_SPACE = ~ta.SPACED
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def _may_end_space(data: np.ndarray) -> np.ndarray:
    """Bytes that end a character which may be white space beyond ASCII."""
    before = np.r_[np.uint8(0), data[:-1]]
    return (data >= 0x80) & (
        ((before == 0xC2) & ((data == 0x85) | (data == 0xA0)))
        | ((before == 0x9A) & (data == 0x80))
        | ((before == 0x80) & ((data <= 0x8A) | (data == 0xA8) | (data == 0xA9) | (data == 0xAF)))
        | ((before == 0x81) & (data == 0x9F))
    )


def cuts(texts: ta.Texts) -> np.ndarray:
    """Starts of the stretches that can be encoded on their own, text starts included.

    A piece ends before white space that follows something else, between an
    ASCII letter and a punctuation mark (an apostrophe may belong to what
    follows it, never to what precedes it), and after a lone line break.
    """
    data = texts.data
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    space, letter, mark = _SPACE[data], _LETTER[data], _MARK[data]
    solid = ~space & ~_may_end_space(data)
    first = np.zeros(n + 1, bool)
    first[texts.offsets] = True
    first = first[:n]
    cut = first.copy()
    cut[1:] |= space[1:] & solid[:-1]
    cut[1:] |= letter[:-1] & mark[1:]
    cut[1:] |= mark[:-1] & (data[:-1] != 39) & letter[1:]
    lone = space & (data != 32)
    lone[1:] &= solid[:-1] | first[1:]
    plain = (data < 0x80) | ((data >= 0xC3) & (data <= 0xDF))
    cut[1:] |= lone[:-1] & ~space[1:] & plain[1:]
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes blocks of texts with one tokenizer file."""

    _open: dict[str, PieceEncoder] = {}

    @classmethod
    def open(cls, path: str) -> PieceEncoder:
        """The encoder of ``path``, kept for the life of the Python worker."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.longest = max(map(len, self.tokenizer.get_vocab()))
        self._clear()

    def _clear(self) -> None:
        # An open-addressing table: a piece's slot holds its hash and where its ids lie.
        self.keys = np.zeros(4 * CACHE_PIECES, np.uint64)
        self.low = np.zeros(len(self.keys), np.int64)
        self.lengths = np.zeros(len(self.keys), np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = self.held = 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _slots(self, hashes: np.ndarray, insert: bool = False) -> np.ndarray:
        """Each hash's slot in the table; -1 for those it lacks, unless they are to be inserted."""
        mask = len(self.keys) - 1
        slots = (hashes & np.uint64(mask)).astype(np.int64)
        todo = np.arange(len(hashes))
        while len(todo):
            at = slots[todo]
            if insert:
                free = self.keys[at] == 0
                self.keys[at[free]] = hashes[todo[free]]
            held = self.keys[at]
            if not insert:
                slots[todo[held == 0]] = -1
            todo = todo[(held != hashes[todo]) & (held != 0)]
            slots[todo] = (slots[todo] + 1) & mask
        return slots

    def _add(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids = self._ids(texts)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum())
        if self.used + len(flat) > len(self.ids):
            self.ids = np.r_[self.ids, np.zeros(max(len(self.ids), len(flat)), np.uint32)]
        self.ids[self.used : self.used + len(flat)] = flat
        slots = self._slots(hashes, insert=True)
        self.low[slots] = self.used + np.cumsum(lengths) - lengths
        self.lengths[slots] = lengths
        self.used += len(flat)
        self.held += len(ids)

    def pieces(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the pieces, their slots in the cache, and piece offsets per text."""
        starts = cuts(texts)
        ends = np.r_[starts[1:], len(texts.data)].astype(np.int64)
        hashes = np.maximum(ta.RangeHash(texts.data).of(starts, ends), np.uint64(1))
        slots = self._slots(hashes)
        missing = np.flatnonzero(slots < 0)
        new, sample = np.unique(hashes[missing], return_index=True)
        if self.held + len(new) > CACHE_PIECES:
            self._clear()
            missing = np.arange(len(hashes))
            new, sample = np.unique(hashes, return_index=True)
            while len(new) > len(self.keys) // 2:
                self.keys, self.low, self.lengths = (np.zeros(2 * len(a), a.dtype) for a in (self.keys, self.low, self.lengths))
        if len(new):
            at = missing[sample]
            raw = texts.data.tobytes()
            self._add(new, [raw[s:e].decode() for s, e in zip(starts[at].tolist(), ends[at].tolist())])
            slots[missing] = self._slots(hashes[missing])
        return starts, slots, np.searchsorted(starts, texts.offsets)

    def _special_texts(self, texts: ta.Texts) -> list[int]:
        raw = texts.data.tobytes()
        found = set()
        for special in self.special:
            at = raw.find(special)
            while at >= 0:
                text = int(np.searchsorted(texts.offsets, at, side="right")) - 1
                found.add(text)
                at = raw.find(special, max(at + 1, int(texts.offsets[text + 1])))
        return sorted(found)

    def _whole(self, texts: ta.Texts, i: int) -> np.ndarray:
        text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
        return np.array(self._ids([text])[0], np.uint32)

    def prefix_counts(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exact token counts of prefixes, by one pass of additions.

        Returns the byte each prefix ends at, its tokens, and the offsets of
        each text's prefixes.  The count of a prefix is that of the one before
        it plus the tokens of the piece between them.  A text holding a
        special string has its whole self as its only prefix.
        """
        starts, places, offsets = self.pieces(texts)
        ends = np.r_[starts[1:], len(texts.data)].astype(np.int64)
        sums = np.r_[0, np.cumsum(self.lengths[places])]
        counts = sums[1:] - np.repeat(sums[offsets[:-1]], np.diff(offsets))
        keep = np.ones(len(ends), bool)
        for i in self._special_texts(texts):
            keep[offsets[i] : offsets[i + 1] - 1] = False
            counts[offsets[i + 1] - 1] = len(self._whole(texts, i))
        ends = ends - np.repeat(texts.offsets[:-1], np.diff(offsets))
        return ends[keep], counts[keep], np.r_[0, np.cumsum(keep)][offsets]

    def longest_prefix(self, text: str, limit: int) -> int:
        """Characters of the longest prefix with at most ``limit`` tokens, inside pieces too.

        A longer prefix can have fewer tokens, as its last characters merge.
        But without its last token it is a prefix with one token less, so the
        search ends where all prefixes within a token's length are too long.
        """
        # A prefix that fits has no more characters than this, so the rest need not be encoded.
        text = text[: (limit + 1) * self.longest]
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        if len(offsets) <= limit:
            return len(text)
        best, token = 0, limit
        while not best and token > 0:
            token = max(0, token - 8)
            at = best = offsets[token][0]
            if best and len(self._ids([text[:best]])[0]) > limit:
                best = 0
        at = best
        while at < len(text) and at <= best + 2 * self.longest:
            ends = range(at + 1, min(at + 32, len(text)) + 1)
            best = max([best, *(end for end, ids in zip(ends, self._ids([text[:end] for end in ends])) if len(ids) <= limit)])
            at = ends[-1]
        return best

    def encode(self, texts: ta.Texts, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ``end`` after each if given, and each text's offset."""
        _, places, offsets = self.pieces(texts)
        low, lengths = self.low[places], self.lengths[places]
        sums = np.r_[0, np.cumsum(lengths)]
        ids = self.ids[np.arange(sums[-1]) + np.repeat(low - sums[:-1], lengths)]
        bounds = sums[offsets]
        special = self._special_texts(texts)
        if special:
            parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            for i in special:
                parts[i] = self._whole(texts, i)
            ids = np.concatenate(parts)
            bounds = np.r_[0, np.cumsum([len(p) for p in parts])]
        if end is not None:
            ids = np.insert(ids, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
