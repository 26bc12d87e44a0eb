"""Packing documents into fixed-length training sequences with little padding.

This is the cutting-stock problem: sequences are the stock, documents the
orders.  Spark counts the pieces to place in each of a fixed number of length
classes.  A linear program over patterns (how many pieces of each class share
a sequence) is solved by column generation on that histogram alone: the
program's prices go to a knapsack, which returns the pattern most worth
adding, until none helps.  The rounded pattern counts are then dealt out to
the pieces, which Spark has ranked within their classes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm import textarrays as ta
from sensorlake.llm.vocab import PieceEncoder
from sensorlake.session import checkpoint_root

CLASSES = 128
# The linear program ends within this share of its optimum.
GAP = 1e-3
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, class int, task int, place long"


def knapsack(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[np.ndarray, float]:
    """The most valuable multiset of ``sizes`` that fits in ``room``, by dynamic programming."""
    best = np.zeros(room + 1)
    taken = np.full(room + 1, -1)
    for space in range(1, room + 1):
        best[space] = best[space - 1]
        fits = sizes <= space
        if fits.any():
            value = np.where(fits, best[space - np.minimum(sizes, space)] + prices, -1.0)
            if value.max() > best[space] + 1e-12:
                taken[space] = int(value.argmax())
                best[space] = value.max()
    pattern = np.zeros(len(sizes), np.int64)
    space = room
    while space > 0:
        if taken[space] < 0:
            space -= 1
        else:
            pattern[taken[space]] += 1
            space -= int(sizes[taken[space]])
    return pattern, float(best[room])


def plan_patterns(counts: dict[int, int], room: int = CLASSES) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often to use each, so that every piece of the histogram has a slot.

    ``counts`` gives the number of pieces of each size from 1 to ``room``.
    """
    sizes = np.array(sorted(c for c, n in counts.items() if n), np.int64)
    if not len(sizes):
        return []
    need = np.array([counts[int(c)] for c in sizes], float)
    columns = np.diag(room // sizes).astype(float)
    cost = np.ones(len(sizes))
    # Slightly unequal demands keep the simplex method from cycling between equal bases.
    demand = need * (1 + 1e-7 * np.arange(1, len(sizes) + 1)) + 1e-6 * np.arange(1, len(sizes) + 1)
    inverse = np.diag(1 / np.diag(columns))
    # Any basis is a complete plan, so the search may end early.
    for _ in range(10 * room):
        used = inverse @ demand
        prices = cost @ inverse
        if prices.min() < -1e-6:
            # A class is oversupplied at no gain: let its surplus enter at no cost.
            column, price = np.zeros(len(sizes)), 0.0
            column[int(prices.argmin())] = -1.0
        else:
            pattern, value = knapsack(prices, sizes, room)
            if value <= 1 + GAP:
                break
            column, price = pattern.astype(float), 1.0
        change = inverse @ column
        ratio = np.full(len(sizes), np.inf)
        np.divide(np.maximum(used, 0), change, out=ratio, where=change > 1e-9)
        leaves = int(ratio.argmin())
        columns[:, leaves], cost[leaves] = column, price
        entering = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, entering)
        inverse[leaves] = entering
    times = np.where(cost > 0, np.floor(inverse @ need + 1e-6), 0).clip(0).astype(np.int64)
    plan = [(columns[:, i].astype(np.int64), int(n)) for i, n in enumerate(times) if n]
    left = np.maximum(need.astype(np.int64) - sum((p * n for p, n in plan), np.zeros(len(sizes), np.int64)), 0)
    while left.any():
        # What rounding left over: at most a few pieces per class, placed largest first.
        pattern, space = np.zeros(len(sizes), np.int64), room
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], space // sizes[i])
            space -= pattern[i] * sizes[i]
        times_left = int(min(left[i] // pattern[i] for i in np.flatnonzero(pattern)))
        plan.append((pattern, times_left))
        left = left - pattern * times_left
    return [({int(c): int(k) for c, k in zip(sizes, p) if k}, n) for p, n in plan]


def _cut(tokenizer: str, end_id: int, length: int):
    grid = length // CLASSES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.open(tokenizer)
        task = TaskContext.get().partitionId()
        seen = np.zeros(CLASSES + 1, np.int64)
        for block in ta.blocks(batches):
            ids, bounds = encoder.encode(ta.Texts.of(block.column("text")), end_id)
            tokens = np.diff(bounds)
            pieces = -(-tokens // length)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = length * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            size = np.minimum(length, tokens[doc] - start)
            kind = -(-size // grid)
            # A piece's place is how many of its class this task has met before it.
            order = np.argsort(kind, kind="stable")
            counts = np.bincount(kind, minlength=CLASSES + 1)
            place = np.empty(len(kind), np.int64)
            place[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts) + seen[kind[order]]
            seen += counts
            view = memoryview(ids.astype("<u4")).cast("B")
            first = 4 * (bounds[doc] + start)
            crcs = [zlib.crc32(view[a:b]) for a, b in zip(first.tolist(), (first + 4 * size).tolist())]
            values = [start, size, crcs, tokens[doc]]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()).take(pa.array(doc)), *(pa.array(v, pa.int64()) for v in values)]
                + [pa.array(kind, pa.int32()), pa.array(np.full(len(kind), task), pa.int32()), pa.array(place)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "task", "place"],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Where every token of every document goes, one row per piece.

    A document is its text's ids and ``end_id``; one longer than ``length`` is
    cut into full sequences and a rest.  Rows have doc_id, start (the
    document's ids before the piece), length, ids_crc32, doc_tokens,
    sequence_id and offset within the sequence.  ``length`` is a multiple of
    128, the number of length classes.

    Null and empty texts are ``end_id`` alone.  Repeated rows are each placed.
    An empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    # Rows are numbered as tasks meet them, so they are written down once.
    pieces = docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, end_id, length), _PIECE).checkpoint()
    by_task = pieces.groupBy("class", "task").agg(F.count("*").alias("n"))
    histogram = {r["class"]: r["n"] for r in by_task.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    slots, sequence, given = [], 0, dict.fromkeys(histogram, 0)
    for pattern, times in plan_patterns(histogram):
        for kind, each in pattern.items():
            slots.append((kind, given[kind], given[kind] + each * times, each, sequence))
            given[kind] += each * times
        sequence += times
    # At most a few hundred rows: patterns times the classes in each.
    table = F.broadcast(spark.createDataFrame(slots, "class int, low long, high long, each int, first long"))
    earlier = Window.partitionBy("class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("class", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place")
    ranked = pieces.join(before, ["class", "task"]).withColumn("rank", rank)
    placed = ranked.join(table, (ranked["class"] == table["class"]) & (ranked["rank"] >= table["low"]) & (ranked["rank"] < table["high"]))
    placed = placed.withColumn("sequence_id", F.expr("first + (rank - low) div each"))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset")
    )
