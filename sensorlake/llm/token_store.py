"""Token ids in binary segments, with document boundaries in near-minimal space.

A store is a folder of Parquet files whose rows are segments: the ids of many
documents end to end as little-endian integers, and two Elias-Fano sequences,
one for the documents' boundaries and one for their doc_ids.  Segments are
bounded in size and numbered by shard (the task that wrote them) in doc_id
order.  Spark commits the files, so lost tasks leave nothing behind and any
storage Spark can write to will do.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm import textarrays as ta
from sensorlake.llm.vocab import PieceEncoder

SELECT_STEP = 256


@dataclass
class EliasFano:
    """A non-decreasing sequence of integers from 0 on.

    Each value is cut into ``width`` low bits, stored as they are, and a high
    part, stored in unary: value i sets bit ``high + i``.  ``samples`` has the
    place of every 256th set bit, so one value is found by a short scan.
    """

    count: int
    width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
        packed = [np.packbits(bits, bitorder="little").tobytes() for bits in (low.reshape(-1), high)]
        return cls(n, width, *packed, places[::SELECT_STEP].astype("<i8").tobytes())

    def _join(self, high: np.ndarray, first: int, count: int) -> np.ndarray:
        begin = first * self.width
        data = np.frombuffer(self.low, np.uint8)[begin // 8 : (begin + count * self.width + 7) // 8]
        bits = np.unpackbits(data, bitorder="little")[begin % 8 :][: count * self.width].reshape(count, self.width)
        low = (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.width)) + low

    def values(self) -> np.ndarray:
        """The whole sequence."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return self._join(places - np.arange(self.count), 0, self.count).astype(np.int64)

    def select(self, i: int) -> int:
        """Value ``i``, reading only the bits between two samples."""
        samples = np.frombuffer(self.samples, "<i8")
        block = i // SELECT_STEP
        begin = int(samples[block])
        end = int(samples[block + 1]) + 1 if block + 1 < len(samples) else 8 * len(self.high)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[begin // 8 : (end + 7) // 8], bitorder="little")[begin % 8 :]
        place = begin + int(np.flatnonzero(bits)[i % SELECT_STEP])
        return int(self._join(np.array([place - i]), i, 1)[0])


_PARTS = [f"{name}_{part}" for name in ("bounds", "docs") for part in ("width", "low", "high", "samples")]
_SEGMENT = (
    "shard int, segment int, n_docs int, n_null int, n_ids long, first_doc long, id_bytes int, ids binary, "
    + ", ".join(f"{p} {'int' if p.endswith('width') else 'binary'}" for p in _PARTS)
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, put ``end_id`` after it, and write the ids to ``path`` in doc_id order.

    Null and empty texts become ``end_id`` alone.  Rows that repeat a doc_id
    are all written, next to each other; rows without one come first.  An
    empty table gives an empty store.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.open(tokenizer)
        wide = max(encoder.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        shard = TaskContext.get().partitionId()
        for segment, block in enumerate(ta.blocks(batches, size=2 * ta.BLOCK_BYTES)):
            ids, bounds = encoder.encode(ta.Texts.of(block.column("text")), end_id)
            doc_ids = block.column("doc_id").cast(pa.int64())
            known = doc_ids.drop_null().to_numpy()
            first = int(known[0]) if len(known) else 0
            row = [shard, segment, block.num_rows, doc_ids.null_count, len(ids), first, 4 if wide else 2]
            row.append(ids.astype("<u4" if wide else "<u2").tobytes())
            for sequence in (EliasFano.of(bounds[1:]), EliasFano.of(known - first)):
                row += [sequence.width, sequence.low, sequence.high, sequence.samples]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)

    schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _SEGMENT.split(", "))])
    names = schema.names
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _SEGMENT).write.parquet(path)


def _sequences(row: dict) -> tuple[EliasFano, EliasFano]:
    """Boundaries and doc_ids of a segment."""
    counts = {"bounds": row["n_docs"], "docs": row["n_docs"] - row["n_null"]}
    bounds, known = (EliasFano(n, *(row[f"{name}_{part}"] for part in ("width", "low", "high", "samples"))) for name, n in counts.items())
    return bounds, known


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            bounds, known = _sequences(row)
            ends = bounds.values()
            starts = np.r_[0, ends[:-1]]
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            view = memoryview(ids).cast("B")
            crcs = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            doc_ids = pa.concat_arrays([pa.nulls(row["n_null"], pa.int64()), pa.array(known.values() + row["first_doc"], pa.int64())])
            n = row["n_docs"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()), doc_ids]
                + [pa.array(x, pa.int64()) for x in (starts, ends - starts, crcs)],
                ["shard", "segment", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before this one in the store.
    """
    store = spark.read.schema(_SEGMENT).parquet(path)
    sizes = store.select("shard", "segment", "n_ids")
    # Running totals run within a shard; only one number per shard is added up across them.
    earlier = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(across), F.lit(0)).alias("shard_start"))
    segments = sizes.select("shard", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("segment_start")).join(shards, "shard")
    documents = store.mapInArrow(_documents, "shard int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long")
    start = F.col("shard_start") + F.col("segment_start") + F.col("start")
    return documents.join(segments, ["shard", "segment"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def fetch_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """Token ids of the given documents: doc_id and ids, without decoding the others' boundaries.

    Rows that repeat a doc_id are all returned; documents that the store lacks are not.
    """
    wanted = sorted(set(doc_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds, known = _sequences(row)
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                found = []
                last = row["first_doc"] + known.select(known.count - 1) if known.count else row["first_doc"] - 1
                for doc_id in wanted[bisect_left(wanted, row["first_doc"]) : bisect_right(wanted, last)]:
                    place = bisect_left(range(known.count), doc_id - row["first_doc"], key=known.select)
                    while place < known.count and known.select(place) == doc_id - row["first_doc"]:
                        at = row["n_null"] + place
                        found.append((doc_id, ids[bounds.select(at - 1) if at else 0 : bounds.select(at)].astype(np.int64)))
                        place += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in found], pa.int64()), pa.array([x for _, x in found], pa.list_(pa.int64()))], ["doc_id", "ids"]
                )

    store = spark.read.schema(_SEGMENT).parquet(path).where(F.col("first_doc") <= max(wanted, default=0))
    return store.mapInArrow(run, "doc_id long, ids array<long>")
