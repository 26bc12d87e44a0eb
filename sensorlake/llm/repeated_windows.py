"""Removal of passages that an earlier document already has.

Every run of ``size`` consecutive words is a window with a Karp-Rabin hash, and
Spark counts in which documents each occurs.  A window's anchor is the smallest
hash of the half-length runs inside it: equal windows have equal anchors.  So
anchors, about one for every thirteen windows, are counted first, and only
windows whose anchor occurs in several documents take part in the full count.
Repeated windows that overlap merge into the longest intervals to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm import textarrays as ta

ADDED = ["n_words", "n_removed", "kept_text"]


def _anchored(found: ta.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window hashes, the words they start at, and their anchors."""
    hashes, starts = ta.windows(found, size)
    half = max(1, size // 2)
    smallest = np.full(len(found.hashes) + size, np.iinfo(np.uint64).max, np.uint64)
    runs, at = ta.windows(found, half)
    smallest[at] = runs
    # Minimum over the runs of a window, from minima over twice as many runs each time.
    span, wanted = 1, size - half + 1
    while 2 * span <= wanted:
        smallest[:-span] = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    return hashes, starts, np.minimum(smallest[starts], smallest[starts + wanted - span])


def _in_lists(values: np.ndarray, texts: np.ndarray, lists: pa.Array) -> np.ndarray:
    """For each value, whether the list of its text has it."""
    lengths = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    owner = np.repeat(np.arange(len(lists)), lengths)
    held = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.isin(ta.within(values, texts), ta.within(held, owner))


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            found = ta.words(ta.Texts.of(block.column("text")))
            _, starts, anchors = _anchored(found, size)
            text = found.text_of()[starts]
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            doc_ids = block.column("doc_id").cast(pa.int64()).take(pa.array(text[new]))
            yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), doc_ids], ["anchor", "doc_id"])

    return run


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(b.filter(b.column("anchors").is_valid()) for b in batches):
            found = ta.words(ta.Texts.of(block.column("text")))
            hashes, starts, anchors = _anchored(found, size)
            text = found.text_of()[starts]
            shared = _in_lists(anchors, text, block.column("anchors"))
            doc_ids = block.column("doc_id").cast(pa.int64()).take(pa.array(text[shared]))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[shared].view(np.int64)), doc_ids], ["window", "doc_id"])

    return run


def _remove(size: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            found = ta.words(ta.Texts.of(block.column("text")))
            hashes, starts = ta.windows(found, size)
            repeated = starts[_in_lists(hashes, found.text_of()[starts], block.column("repeated windows"))]
            gone = ta.covered(repeated, repeated + size, len(found.hashes))
            removed = ta.per_text(gone, found.offsets)
            kept = []
            for i, text in enumerate(block.column("text").to_pylist()):
                words = (text or "").encode().split()
                if removed[i]:
                    words = compress(words, (~gone[found.offsets[i] : found.offsets[i + 1]]).tolist())
                kept.append(b" ".join(words))
            added = [pa.array(found.counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in names), *added], [*names, *ADDED])

    return run


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Documents with n_words, n_removed and kept_text added.

    A word is removed if a window of ``size`` words covers it whose words also
    stand in a document with a smaller doc_id.  Windows are judged on the
    input, not on what is left of it.  ``kept_text`` has the remaining words
    joined by single spaces.

    Null and empty texts have no words.  Rows with equal doc_ids never remove
    each other's words, and rows without a doc_id neither lose words nor make
    others lose them.  Columns of the input named like an added one are
    replaced; all others are carried along.
    """
    docs = docs.drop(*ADDED)
    texts = docs.select("doc_id", "text")
    anchors = texts.mapInArrow(_anchors(size), "anchor long, doc_id long").where("doc_id is not null")
    # All of this is one query, so Spark deals the texts out by doc_id once and reuses them for each join.
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    by_doc = anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = texts.join(by_doc, "doc_id", "left").select("text", "doc_id", "anchors").mapInArrow(_windows(size), "window long, doc_id long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = windows.join(first, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("window").alias("repeated windows"))
    joined = docs.join(repeated, "doc_id", "left")
    schema = T.StructType([*docs.schema, *T.StructType.fromDDL("n_words long, n_removed long, kept_text string")])
    return joined.select(*(docs[name] for name in docs.columns), "repeated windows").mapInArrow(_remove(size, docs.columns), schema)
