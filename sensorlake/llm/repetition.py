"""Quality rules on text statistics and repeated passages.

The repetition rule builds one suffix array per block of texts over word
sequences.  Words of different texts count as different symbols, so each
text's suffixes only match each other.  Neighbours in suffix order give the
longest-common-prefix intervals: the deepest interval that holds a suffix says
how many words from there on occur again in the same text, which is where a
maximal repeated substring starts.  The union of these spans is the repeated
part of a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm import textarrays as ta

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long"
)
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def repeat_lengths(found: ta.Words) -> np.ndarray:
    """For each word, the length of the longest passage from there on that occurs again in its text."""
    n = len(found.hashes)
    best = np.zeros(n, np.int64)
    if not n:
        return best
    end = np.repeat(found.offsets[1:], found.counts)
    symbols = ta.within(found.hashes, found.text_of())
    order = np.argsort(symbols)
    new = np.r_[True, np.diff(symbols[order]) != 0]
    first = np.flatnonzero(new)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, np.diff(np.r_[first, n]))
    # Prefix doubling: ranks[j] orders suffixes by their first 2^j words; only ties are sorted again.
    ranks = [rank]
    tied = order[~(new & np.r_[new[1:], True])]
    repeated = tied
    width = 1
    while len(tied):
        follow = tied + width
        second = np.where(follow < end[tied], rank[np.minimum(follow, n - 1)] + 1, 0)
        by = np.lexsort((second, rank[tied]))
        tied, second = tied[by], second[by]
        old = rank[tied]
        group = np.r_[True, np.diff(old) != 0]
        new = group | np.r_[True, np.diff(second) != 0]
        place = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(group, place, 0))
        new_start = np.maximum.accumulate(np.where(new, place, 0))
        rank = rank.copy()
        rank[tied] = old + new_start - group_start
        ranks.append(rank)
        tied = tied[~(new & np.r_[new[1:], True])]
        width *= 2
    suffixes = repeated[np.argsort(rank[repeated])]
    one, two = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(len(one), np.int64)
    last_one, last_two = end[one], end[two]
    for level in range(len(ranks) - 1, -1, -1):
        a, b = one + common, two + common
        same = (a < last_one) & (b < last_two)
        same &= ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)]
        common[same] += 1 << level
    best[one] = common
    best[two] = np.maximum(best[two], common)
    return best


def _repeated_lines(texts: ta.Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.r_[texts.offsets[:-1], breaks + 1])
    # A text's first line also starts where the text before it ended.
    ends = np.sort(np.r_[texts.offsets[1:], breaks])
    text = np.searchsorted(texts.offsets[:-1], starts, side="right") - 1
    inside = np.r_[0, np.cumsum(ta.SPACED[texts.data])]
    spoken = inside[ends] > inside[starts]
    starts, ends, text = starts[spoken], ends[spoken], text[spoken]
    keys = ta.within(ta.RangeHash(texts.data).of(starts, ends), text)
    again = pd.Series(keys).duplicated().to_numpy()
    return np.bincount(text[again], minlength=len(texts))


def _measure(min_repeat: int, carried: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            texts = ta.Texts.of(block.column("text"))
            found = ta.words(texts)
            lengths = repeat_lengths(found)
            at = np.arange(len(lengths))

            def union(least: int) -> np.ndarray:
                long = lengths >= least
                return ta.per_text(ta.covered(at[long], (at + lengths)[long], len(at)), found.offsets)

            longest = np.zeros(len(texts), np.int64)
            np.maximum.at(longest, found.text_of(), lengths)
            columns = [
                found.counts,
                texts.sums(ta.SPACED[texts.data] & ((texts.data & 0xC0) != 0x80)),
                texts.sums(_SYMBOLS[texts.data]),
                _repeated_lines(texts),
                union(3),
                union(min_repeat),
                longest,
            ]
            names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]
            measured = [block.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns)]
            yield pa.RecordBatch.from_arrays([*measured, *(block.column(n) for n in carried)], [*names, *carried])

    return run


def judge_quality(
    docs: DataFrame,
    min_repeat: int = 8,
    max_covered: float = 0.3,
    max_longest: float = 0.2,
    max_symbols: float = 0.1,
    min_words: int = 50,
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per document with its statistics, ``base_failed`` and ``kept``.

    ``covered_words`` counts the words in passages of at least ``min_repeat``
    words that occur again in the document, and ``longest_repeat`` is the
    longest repeated passage.  A document fails the base rules with fewer than
    ``min_words`` words or more than half its words in repeated three-word
    passages.  Otherwise it is kept unless repeats cover more than
    ``max_covered`` of its words, the longest takes more than ``max_longest``
    of them, or it has more than ``max_symbols`` symbols per word character.

    A null text counts as empty and fails.  Repeated rows and rows without a
    doc_id are each judged.  Columns named in ``carried`` are added to the
    result as they are; others are ignored.
    """
    carried = [name for name in carried if name != "doc_id"]
    schema = T.StructType([*T.StructType.fromDDL(SCHEMA), *(T.StructField(name, docs.schema[name].dataType) for name in carried)])
    measured = docs.select("doc_id", "text", *(name for name in carried if name != "text")).mapInArrow(_measure(min_repeat, carried), schema)
    n = F.col("n_words")
    failed = (n < min_words) | (100 * F.col("n_repeat_words") > 50 * n)
    fine = (
        (F.col("covered_words") <= max_covered * n)
        & (F.col("longest_repeat") <= max_longest * n)
        & (F.col("n_symbols") <= max_symbols * F.col("word_chars"))
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)
