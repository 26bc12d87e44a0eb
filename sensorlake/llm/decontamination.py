"""Benchmark items found in documents by greedy string tiling.

Words shared in runs of ``seed`` are found by Karp-Rabin hashes.  For each
document and item that share a run, the longest match is marked as a tile, then
the longest among the words still unmarked, and so on, so tiles never overlap
and may stand in any order.  The share of an item's words under tiles therefore
also catches passages whose parts were moved around.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm import textarrays as ta

# Items are compared in blocks of about this much text, each sent to the tasks once.
ITEM_BYTES = 4 << 20
_FILTER = 1 << 22
_log = logging.getLogger(__name__)
_COLUMNS = ["doc_id", "item_id", "item_words", "tiled_words", "n_tiles", "longest_tile"]


class _Free:
    """Words of a text or an item that no tile has taken yet."""

    def __init__(self, words: np.ndarray, places: np.ndarray):
        self.hashes, self.places = ta.RangeHash(words), places
        self.free = np.ones(len(words), bool)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where ``size`` free words stand together, and their Karp-Rabin hashes."""
        taken = np.r_[0, np.cumsum(~self.free)]
        together = self.places[size - 1 :] - self.places[: len(self.places) - size + 1] == size - 1
        starts = np.flatnonzero(together & (taken[size:] == taken[:-size]))
        return starts, self.hashes.of(starts, starts + size)

    def take(self, start: int, size: int) -> int:
        self.free[start : start + size] = False
        return int(self.places[start])


def tile(text: np.ndarray, places: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles of two word sequences as (place in text, place in item, length), longest first.

    ``places`` are those of the given words in their text; only words with
    consecutive places stand together.  A run that both sides have contains
    shorter ones that both have, so the longest length is found by halving.
    Of equally long matches, the first in the text wins.
    """
    own, wanted = _Free(text, places), _Free(item, np.arange(len(item)))

    def shared(size: int) -> tuple[int, int] | None:
        (starts, hashes), (places, known) = own.runs(size), wanted.runs(size)
        found = np.isin(hashes, known)
        if not found.any():
            return None
        first = int(found.argmax())
        return int(starts[first]), int(places[(known == hashes[first]).argmax()])

    tiles = []
    longest = min(len(text), len(item))
    while longest >= least:
        low = least - 1
        while low < longest:
            size = (low + longest + 1) // 2
            low, longest = (size, longest) if shared(size) else (low, size - 1)
        while longest >= least and (match := shared(longest)):
            tiles.append((own.take(match[0], longest), wanted.take(match[1], longest), longest))
        longest -= 1
    return tiles


class _Runs:
    """Runs of ``size`` words of the items, to be looked up by hash; only those that are whole items if ``whole``."""

    def __init__(self, wanted: ta.Words, size: int, whole: bool):
        self.size = size
        hashes, starts = ta.windows(wanted, size)
        owner = wanted.text_of()[starts]
        if whole:
            short = wanted.counts[owner] == size
            hashes, starts, owner = hashes[short], starts[short], owner[short]
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        # An item that repeats a run has it once.
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        self.hashes, self.owner = hashes[new], owner[new]
        self.rough = np.zeros(_FILTER, bool)
        self.rough[hashes & np.uint64(_FILTER - 1)] = True

    def find(self, found: ta.Words) -> tuple[np.ndarray, np.ndarray]:
        """Words of the texts where a run stands, once for each item that has it, and these items."""
        own, at = ta.windows(found, self.size)
        maybe = self.rough[own & np.uint64(_FILTER - 1)]
        own, at = own[maybe], at[maybe]
        low, high = np.searchsorted(self.hashes, own, "left"), np.searchsorted(self.hashes, own, "right")
        uses = high - low
        place = np.arange(uses.sum()) + np.repeat(low - (np.cumsum(uses) - uses), uses)
        return np.repeat(at, uses), self.owner[place]


def _search(items: pa.RecordBatch, seed: int, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = ta.words(ta.Texts.of(items.column("text")), ta.ALNUM, lower=True, split=True)
        runs = _Runs(wanted, seed, whole=False)
        short = [_Runs(wanted, size, whole=True) for size in np.unique(wanted.counts).tolist() if 0 < size < seed]
        for block in ta.blocks(batches):
            found = ta.words(ta.Texts.of(block.column("text")), ta.ALNUM, lower=True, split=True)
            text_of = found.text_of()
            rows = []
            for r in short:
                at, item = r.find(found)
                rows += [(doc, item, r.size, r.size, 1, r.size) for doc, item in np.unique(np.stack([text_of[at], item], axis=1), axis=0).tolist()]
            at, item = runs.find(found)
            order = np.lexsort((at, item, text_of[at]))
            at, item = at[order], item[order]
            edges = np.flatnonzero((np.diff(text_of[at]) != 0) | (np.diff(item) != 0)) + 1
            for starts, i in zip(np.split(at, edges), item[np.r_[0, edges]].tolist() if len(at) else []):
                # Tiles lie within the runs that text and item share.
                first, last = int(starts[0]), int(starts[-1]) + seed
                places = first + np.flatnonzero(ta.covered(starts - first, starts - first + seed, last - first))
                item_words = wanted.hashes[wanted.offsets[i] : wanted.offsets[i + 1]]
                if len(places) < coverage * len(item_words):
                    continue
                lengths = [k for _, _, k in tile(found.hashes[places], places, item_words, seed)]
                rows.append((int(text_of[first]), i, len(item_words), sum(lengths), len(lengths), max(lengths)))
            columns = np.array(rows, np.int64).reshape(-1, 6)
            ids = [source.column(name).cast(pa.int64()).take(pa.array(columns[:, i])) for i, (source, name) in enumerate([(block, "doc_id"), (items, "item_id")])]
            yield pa.RecordBatch.from_arrays([*ids, *(pa.array(columns[:, i]) for i in range(2, 6))], _COLUMNS)

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, seed: int = 5, least: int = 1) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``coverage``.

    Words are runs of letters and digits, with A-Z in lower case; in scripts
    without spaces, such as Chinese, Japanese and Thai, each character counts
    as a word.  Rows have doc_id, item_id, item_words, tiled_words, n_tiles,
    longest_tile and coverage, the tiled share of the item's words.  Tiles have
    at least ``seed`` words.  An item with fewer is found where all its words
    stand together, so a one-word item is found in every document with that
    word.  Items with fewer than ``least`` words are not searched for; a
    warning is logged with their number.

    The benchmark is a fixed set of queries: it is read in blocks of bounded
    size, and all documents are searched for each block.  Null and empty texts
    match nothing; repeated rows on either side each give their pairs; an
    empty benchmark gives none.  Other columns are ignored.
    """
    schema = ", ".join(f"{c} long" for c in _COLUMNS)
    texts = docs.select("doc_id", "text")
    pairs = None
    rows, size = [], 0

    def search() -> DataFrame:
        block = pa.RecordBatch.from_pylist(rows, pa.schema([("item_id", pa.int64()), ("text", pa.string())]))
        short = ta.words(ta.Texts.of(block.column("text")), ta.ALNUM, lower=True, split=True).counts < least
        if least > 1 and short.any():
            _log.warning("%d benchmark items have fewer than %d words and are not searched for", short.sum(), least)
            block = block.filter(pa.array(~short))
        found = texts.mapInArrow(_search(block, seed, coverage), schema)
        return found if pairs is None else pairs.union(found)

    for row in benchmark.select("item_id", "text").toLocalIterator():
        rows.append(row.asDict())
        size += len(row["text"] or "")
        if size > ITEM_BYTES:
            pairs = search()
            rows, size = [], 0
    if rows or pairs is None:
        pairs = search()
    return pairs.selectExpr("*", "tiled_words / item_words as coverage").where(f"coverage >= {coverage}")
