"""Phrases whose words stand together more often than chance would have it.

Texts are read as walks through a weighted de Bruijn graph.  An edge is a run
of up to ``longest`` words, weighted by how often it occurs; its nodes are the
runs one word shorter at either end.  Only the longest run from each word on
is counted.  The count of a shorter run is then the flow out of its node, the
sum over the edges that begin with it, plus the pieces of text that end there.

Where all of a node's flow goes through one edge, the path there is unary and
compacts into the longer phrase, so only phrases that occur on their own are
left.

A phrase can be no more frequent than any word pair in it.  Pairs are counted
first, and walks are cut at rare ones; this leaves every count of a frequent
phrase as it is, but far fewer distinct edges.  Frequent pairs are noted in a
bitmap of fixed size, where chance hits only cost work.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sensorlake.llm import textarrays as ta
from sensorlake.session import checkpoint_root

# Bits in the bitmap of frequent word pairs: 8 MB, sent to every task.
PAIR_BITS = 1 << 26
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\v\f\r")] = True
_WORD = ~_ENDS
_WORD[[9, 32]] = False


def _walks(block: pa.RecordBatch) -> tuple[ta.Texts, ta.Words, np.ndarray, np.ndarray]:
    """Words of a block, whether the next one is in the same piece of text, and a hash of each word's language."""
    texts = ta.Texts.of(block.column("text"))
    found = ta.words(texts, _WORD, lower=True)
    ends = np.r_[0, np.cumsum(_ENDS[texts.data])]
    text = found.text_of()
    joined = np.zeros(len(text), bool)
    joined[:-1] = (text[1:] == text[:-1]) & (ends[found.starts[1:]] == ends[found.ends[:-1]])
    langs = pd.util.hash_array(np.array(block.column("lang").to_pylist(), object)) if len(text) else np.zeros(len(texts), np.uint64)
    return texts, found, joined, langs[text]


def _pairs(found: ta.Words, joined: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """Hashes of the word pairs that begin where ``joined`` is true."""
    first = np.flatnonzero(joined)
    return ta.mix(ta.mix(found.hashes[first] ^ langs[first]) + found.hashes[first + 1])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in ta.blocks(batches):
        _, found, joined, langs = _walks(block)
        pairs, counts = np.unique(_pairs(found, joined, langs), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])


def _held(pairs: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which pairs have both their bits set in the bitmap."""
    held = np.ones(len(pairs), bool)
    for shift in (0, 32):
        place = ((pairs >> np.uint64(shift)) & np.uint64(PAIR_BITS - 1)).astype(np.int64)
        held &= (bitmap[place >> 6] >> (place & 63)) & 1 == 1
    return held


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """Bitmap that holds every word pair found ``least`` times or more in texts of one language."""
    counts = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    mask = F.lit(PAIR_BITS - 1)
    places = F.array(F.col("pair").bitwiseAND(mask), F.shiftrightunsigned("pair", 32).bitwiseAND(mask))
    one = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = counts.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(PAIR_BITS // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bitmap


def _spelled(texts: ta.Texts, found: ta.Words, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of ``sizes`` words from ``first`` on, in lower case and joined by single spaces."""
    lengths = found.ends - found.starts + 1
    at = np.r_[0, np.cumsum(lengths)]
    source = np.arange(at[-1]) + np.repeat(found.starts - at[:-1], lengths)
    data = ta.LOWER[texts.data[np.minimum(source, len(texts.data) - 1)]] if len(source) else np.zeros(0, np.uint8)
    data[at[1:] - 1] = 32
    lengths = at[first + sizes] - 1 - at[first]
    offsets = np.r_[0, np.cumsum(lengths)]
    data = data[np.arange(offsets[-1]) + np.repeat(at[first] - offsets[:-1], lengths)]
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _edges(longest: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            texts, found, joined, langs = _walks(block)
            joined[joined] = _held(_pairs(found, joined, langs), frequent)
            n = len(joined)
            stops = np.flatnonzero(~joined)
            first = np.arange(n)
            sizes = np.minimum(longest, stops[np.searchsorted(stops, first)] - first + 1) if n else first
            keys = ta.mix(ta.RangeHash(found.hashes).of(first, first + sizes) ^ langs)
            _, sample, counts = np.unique(keys, return_index=True, return_counts=True)
            columns = [
                block.column("lang").take(pa.array(found.text_of()[sample])),
                _spelled(texts, found, sample, sizes[sample]),
                pa.array(sizes[sample], pa.int32()),
                pa.array(counts, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    return run


def _first_words(count: Column | int) -> Column:
    return F.substring_index("phrase", " ", count) if isinstance(count, int) else F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words found ``least`` times or more, and words per language.

    The first table has lang, phrase, size (words) and n; the second lang and
    total.  Nulls are treated as in ``find_collocations``.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}"
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    edges = texts.mapInArrow(_edges(longest, frequent_pairs(texts, least)), "lang string, phrase string, size int, n long")
    edges.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    nodes = [edges.where(F.col("size") == longest)]
    for size in range(longest - 1, 0, -1):
        flow = nodes[-1].select("lang", _first_words(size).alias("phrase"), F.lit(size).alias("size"), "n")
        ends = edges.where(F.col("size") == size)
        nodes.append(flow.unionByName(ends).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")))
    reduce(DataFrame.unionByName, nodes).where(F.col("n") >= least).write.parquet(f"{folder}/counts")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("total"))
    return spark.read.parquet(f"{folder}/counts"), totals


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language: lang, rank, phrase, a, l, r, n and score.

    Texts (A-Z in lower case) are cut into pieces at ``.,;:!?`` and line ends,
    and pieces into words at spaces and tabs.  ``a`` counts the phrase, ``n``
    all words of the language, ``l`` and ``r`` the parts before and after the
    cut with the lowest score floor(1000 * a * n / (l * r)), the earliest of
    several.  Phrases found fewer than ``least`` times, and those found only
    within one longer phrase, are left out.  Ties in score go to the more
    frequent phrase, then to the first in byte order.

    Null texts count as empty, a null lang as ``und``.  Repeated rows count each
    time; other columns are ignored.
    """
    counts, totals = count_phrases(docs, least, longest)
    # A run one word longer that is just as frequent takes in the phrase.
    longer = counts.where("size > 2")
    ends = F.array(_first_words(F.col("size") - 1), _first_words(1 - F.col("size")))
    compacted = longer.select("lang", F.explode(ends).alias("phrase"), "n").distinct()
    free = counts.where("size > 1").join(compacted, ["lang", "phrase", "n"], "left_anti")
    cuts = free.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": _first_words(F.col("cut")), "right": _first_words(F.col("cut") - F.col("size"))})
    sides = [counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right")]
    scored = cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).join(totals, "lang")
    score = F.expr("(1000 * cast(n as decimal(38,0)) * total) div (cast(l as decimal(38,0)) * r)")
    lowest = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"), F.first("n").alias("a"), F.first("total").alias("n")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
