"""Near-duplicate documents by an inverted join on MinHash coordinates.

A document's signature has ``COORDINATES`` minima over its set of word
shingles; two documents agree in each coordinate with a chance equal to their
Jaccard similarity.  Documents are posted under every coordinate-value pair.
Pairs that agree in at least ``MATCHES`` coordinates must share one of their
rarest ``COORDINATES - MATCHES + 1`` postings, so only those are merged
(prefix), and the agreement in all the others is read off the signatures
without merging their postings (skip).

Within a posting, documents gather around leaders instead of being paired.
Signature distance obeys the triangle inequality: if the documents of a leader
are within some radius of it, each partner of theirs is within that radius plus
``COORDINATES - MATCHES``.  Every pair above the match threshold therefore meets in some
leader's group, where similarity is computed exactly on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import textarrays as ta
from sensorlake.llm.components import connected_components
from sensorlake.session import checkpoint_root

# At similarity 0.8, fewer than 15 of 32 coordinates agree once in 100,000 pairs.
COORDINATES = 32
MATCHES = 15
NEAR = 15
# Larger groups are compared in blocks of so many documents, each pair of blocks in a group of its own.
GROUP = 4096

_SALTS = ta.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and their offsets.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    found = ta.words(ta.Texts.of(column), lower=True)
    hashes, starts = ta.windows(found, size)
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    whole = ta.RangeHash(found.hashes).of(found.offsets[short], found.offsets[short + 1])
    text = np.r_[found.text_of()[starts], short]
    hashes = np.r_[hashes, whole]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            hashes, offsets = shingles(block.column("text"), size)
            counts = np.diff(offsets)
            full = np.flatnonzero(counts)
            keys = np.zeros((len(counts), COORDINATES), np.uint64)
            ids = np.zeros((len(counts), 2), np.uint64)
            if len(full):
                for i, salt in enumerate(_SALTS):
                    turned = hashes * salt
                    keys[full, i] = ta.mix(np.minimum.reduceat(turned ^ (turned >> np.uint64(32)), offsets[full]) + salt)
                ids[full, 0] = np.add.reduceat(ta.mix(hashes), offsets[full])
                ids[full, 1] = np.add.reduceat(ta.mix(hashes ^ _SALTS[0]), offsets[full])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * COORDINATES, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))
            arrays = [block.column("doc_id").cast(pa.int64()), pa.array(counts), *(pa.array(ids[:, i].copy().view(np.int64)) for i in (0, 1)), lists]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "set_a", "set_b", "postings"])

    return run


class _Posting:
    """Leaders met so far among the documents of one posting."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.signatures: list[np.ndarray] = []
        # How far the documents that belong to each leader are from it, at most.
        self.radius = np.zeros(0, np.int64)

    def join(self, ids: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place documents, in order, and return whom they join as (leader, document).

        A document belongs to the first leader within ``NEAR``, or becomes one.
        Of two matching documents with different leaders, one joins the other's
        group: the one with the later leader or, if they come in different
        calls, the later document.
        """
        free = np.ones(len(ids), bool)
        own = np.zeros(len(ids), np.int64)
        apart = []
        number = 0
        while number < len(self.ids) or free.any():
            if number == len(self.ids):
                first = int(free.argmax())
                self.ids.append(int(ids[first]))
                self.signatures.append(signatures[first].copy())
            apart.append((signatures != self.signatures[number]).sum(axis=1).astype(np.int8))
            near = free & (apart[-1] <= NEAR)
            own[near] = number
            free &= ~near
            number += 1
        distances = np.array(apart)
        # New leaders have no documents from earlier calls to meet.
        before = np.r_[self.radius, np.full(number - len(self.radius), -COORDINATES)]
        self.radius = np.maximum(before, 0)
        np.maximum.at(self.radius, own, distances[own, np.arange(len(ids))])
        within = COORDINATES - MATCHES
        later = np.arange(number)[:, None] <= own
        joined = (distances <= (before + within)[:, None]) | (later & (distances <= (self.radius + within)[:, None]))
        leader, member = np.nonzero(joined)
        leader, member = np.array(self.ids)[leader], ids[member]
        return leader[leader != member], member[leader != member]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaders and their groups, from rows sorted by posting; memory holds one batch and one posting's leaders."""
    current, posting = None, _Posting()
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("posting").to_numpy()
        ids = batch.column("node").to_numpy()
        signatures = batch.column("postings").flatten().to_numpy().reshape(-1, COORDINATES).astype(np.uint32)
        bounds = np.r_[0, np.flatnonzero(np.diff(key)) + 1, len(key)]
        found = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if key[low] != current:
                current, posting = key[low], _Posting()
            found.append(posting.join(ids[low:high], signatures[low:high]))
        leaders, members = (np.concatenate(x).astype(np.int64) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(leaders), pa.array(members)], ["leader", "node"])


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            hashes, offsets = shingles(block.column("text"), size)
            raw = hashes.tobytes()
            sets = [raw[8 * a : 8 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([block.column("groups"), block.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())], ["groups", "node", "shingles"])

    return run


def _link(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Join documents of one group that are similar enough; one link per document that joins others."""
        ids = table.column("node").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = uses > 1
        column = (np.cumsum(shared) - 1)[codes]
        owner, column = owner[shared[codes]], column[shared[codes]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        root = np.arange(len(sets))
        width = max(1, (1 << 24) // len(sets))
        for low in range(0, len(sets), 512):
            rows = np.arange(low, min(low + 512, len(sets)))
            common = np.zeros((len(rows), len(sets)), np.float32)
            for first in range(0, int(shared.sum()), width):
                a, b = np.searchsorted(column, (first, first + width))
                held = np.zeros((len(sets), min(width, int(shared.sum()) - first)), np.float32)
                held[owner[a:b], column[a:b] - first] = 1
                common += held[rows] @ held.T
            alike = 100 * common >= percent * (sizes[rows, None] + sizes - common)
            alike[rows - low, rows] = True
            for row in alike:
                roots = np.unique(root[row])
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
        first = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(first, root, ids)
        return pa.table({"a": ids, "b": first[root]})

    return run


def find_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of ``size``-word shingles, with A-Z in
    lower case, have at least ``percent`` hundredths of their union in common.
    ``component_id`` is the smallest doc_id reachable over links, and ``kept``
    marks that document.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Repeated rows get equal results.  Rows without a doc_id are their own
    component, which is null, and are kept.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    signed = texts.mapInArrow(_sign(size), "doc_id long, n_shingles long, set_a long, set_b long, postings array<long>").checkpoint()
    # Documents with equal sets share one node, named by their smallest doc_id.
    same = ["set_a", "set_b", "n_shingles"]
    nodes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"))
    signatures = signed.join(nodes.select("node"), F.col("doc_id") == F.col("node"), "left_semi").select(F.col("doc_id").alias("node"), "postings").distinct()
    posted = signatures.select("node", F.explode("postings").alias("posting"))
    frequent = posted.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    ranked = posted.join(frequent, "posting").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("ranked"))
    # Postings of one document are the rarest and need no merging.
    prefix = ranked.where(F.size("ranked") >= MATCHES).selectExpr(
        "node", "aggregate(ranked.n, 0L, (a, n) -> a + n) as weight", f"explode(slice(ranked.posting, 1, size(ranked) - {MATCHES - 1})) as posting"
    )
    # Documents whose postings are the longest stand in the middle of their group, so they come first and lead it.
    merged = prefix.join(signatures, "node").repartition("posting").sortWithinPartitions("posting", F.desc("weight"), "node")
    pairs = merged.select("posting", "node", "postings").mapInArrow(_gather, "leader long, node long").distinct().checkpoint()
    members = pairs.union(pairs.select("leader", F.col("leader").alias("node")).distinct())
    sizes = pairs.groupBy("leader").agg(F.ceil((F.count("*") + 1) / GROUP).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = members.join(sizes, "leader").withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    group = F.struct("leader", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    groups = blocks.groupBy(F.col("node").alias("doc_id")).agg(F.collect_list(group).alias("groups"))
    kind = "array<struct<leader: long, one: long, two: long>>"
    sets = texts.join(groups, "doc_id").select("text", "doc_id", F.col("groups").cast(kind)).mapInArrow(_sets(size), f"groups {kind}, node long, shingles binary")
    gathered = sets.select(F.explode("groups").alias("group"), "node", "shingles").select("group.*", "node", "shingles")
    links = gathered.groupBy("leader", "one", "two").applyInArrow(_link(percent), "a long, b long")
    components = connected_components(links)
    classes = nodes.join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("class"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
    return signed.join(classes, same, "left").select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
