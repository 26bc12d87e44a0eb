"""Fingerprints of texts that do not depend on the order of their paragraphs.

A text is a multiset of passages: its lines, cut further after punctuation.
Each passage hashes to a wide vector of zeros and ones, and a fingerprint is
the number of passages followed by the sum of their vectors modulo 2^20.  So
texts with the same passages in any order have equal fingerprints, and a
passage is inserted or deleted by adding or subtracting its own fingerprint.

The same sums estimate how much two texts share: read as +1 and -1, the
vectors of different passages are nearly orthogonal.

Three sums share one long, 21 bits apart; the bit above each takes its carry.
Everything here is Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

PASSAGE_ENDS = r"\n|(?<=[.,;:!?])"
_SHIFTS = (0, 21, 42)
_ONES = sum(1 << s for s in _SHIFTS)
_CARRIES = _ONES << 20
_SUMS = sum(((1 << 20) - 1) << s for s in _SHIFTS)
_COUNT = (1 << 60) - 1
_SEEDS = (1, 2)


def with_fingerprint(texts: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add ``name``, an ARRAY<BIGINT> of 43 items, for the texts of column ``text``.

    A null text counts as empty; an empty text has no passages and a
    fingerprint of zeros.
    """
    passages = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), PASSAGE_ENDS, -1), lambda p: p != "")
    hashes = [f"_{name}_{seed}" for seed in _SEEDS]
    hashed = texts.withColumn(f"_{name}", passages)
    hashed = hashed.withColumns({h: F.transform(f"_{name}", lambda p: F.xxhash64(F.lit(seed), p)) for h, seed in zip(hashes, _SEEDS)})
    zero = F.lit(0).cast("long")

    def total(hashes: str, bit: int) -> Column:
        def add(sums: Column, value: Column) -> Column:
            return (sums + F.shiftrightunsigned(value, bit).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_SUMS))

        return F.aggregate(hashes, zero, add)

    sums = [total(h, bit) for h in hashes for bit in range(21)]
    return hashed.withColumn(name, F.array(F.size(f"_{name}").cast("long"), *sums)).drop(f"_{name}", *hashes)


def _combined(one: Column, two: Column, count: Column, sums) -> Column:
    rest = F.zip_with(F.slice(one, 2, 42), F.slice(two, 2, 42), lambda a, b: sums(a, b).bitwiseAND(F.lit(_SUMS)))
    return F.concat(F.array(count.bitwiseAND(F.lit(_COUNT))), rest)


def inserted(whole: Column, part: Column) -> Column:
    """The fingerprint of ``whole`` with the passages of ``part`` added."""
    return _combined(whole, part, F.get(whole, 0) + F.get(part, 0), lambda a, b: a + b)


def deleted(whole: Column, part: Column) -> Column:
    """The fingerprint of ``whole`` without the passages of ``part``, which it must hold."""
    return _combined(whole, part, F.get(whole, 0) - F.get(part, 0), lambda a, b: a.bitwiseOR(F.lit(_CARRIES)) - b)


def likeness(one: Column, two: Column) -> Column:
    """How much two texts share, from 0 (nothing) to 1 (the same passages), judged by their fingerprints.

    This estimates the cosine of the passage counts, with a standard error of
    about 0.09.  Two empty texts are alike; beyond 2^20 passages sums wrap and
    only equality can be told.
    """

    def product(a: Column, b: Column) -> Column:
        def signed(sums: Column, shift: int, count: Column) -> Column:
            value = F.shiftrightunsigned(sums, shift).bitwiseAND(F.lit((1 << 20) - 1))
            return value.cast("double") * 2 - count.cast("double")

        both = F.zip_with(
            F.slice(a, 2, 42),
            F.slice(b, 2, 42),
            lambda x, y: reduce(Column.__add__, (signed(x, s, F.get(a, 0)) * signed(y, s, F.get(b, 0)) for s in _SHIFTS)),
        )
        return F.aggregate(both, F.lit(0.0), lambda total, x: total + x)

    size = F.sqrt(product(one, one)) * F.sqrt(product(two, two))
    share = F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(one, two) / size))).otherwise(F.lit(0.0))
    return F.when(one == two, F.lit(1.0)).otherwise(share)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string of hexadecimal digits, 16 for each item."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def next_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per distinct doc_id, the next one in descending order (``next_id``); after the last comes the first.

    Ids are sorted over all partitions and numbered.  A number's successor is
    the next number, or the first one of the next partition; only these
    partition bounds pass through the driver.
    """
    checkpoint_root(spark)
    order = F.col("doc_id").desc()
    ids = docs.where("doc_id is not null").select("doc_id").distinct().repartitionByRange(order).sortWithinPartitions(order)
    ids = ids.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    bounds = ids.groupBy(F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.max("at").alias("last")).orderBy("part").collect()
    jumps = [(b.last, after.first) for b, after in zip(bounds, [*bounds[1:], *bounds[:1]])]
    jumps = spark.createDataFrame(jumps, "at long, jump long")
    placed = ids.join(F.broadcast(jumps), "at", "left").select("doc_id", F.coalesce("jump", F.col("at") + 1).alias("at"))
    return placed.join(ids.select("at", F.col("doc_id").alias("next_id")), "at").select("doc_id", "next_id")


def compare_edits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are.

    The edited text has the last half of the characters replaced by as many
    from the start of the next document in descending doc_id order (all of it
    if it is shorter).  ``near_edited`` and ``near_next`` compare the
    document's fingerprint with those of the edited text and of the next
    document.

    One row per input row.  Null texts count as empty.  Rows with equal
    doc_ids share their next document; where that id is repeated itself, its
    text that comes first in byte order is taken.  Rows without a doc_id are
    outside the order and followed by themselves.  Other columns are ignored.
    """
    texts = with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    after = next_ids(spark, docs)
    # How much of the next document is needed depends on the longest text that it follows.
    wanted = docs.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 2)).cast("int").alias("wanted"))
    asked = after.join(wanted, "doc_id").select(F.col("doc_id").alias("asker"), F.col("next_id").alias("doc_id"), F.coalesce("wanted", F.lit(0)).alias("wanted"))
    # Both joins read the same texts with an id, so Spark deals these out once.
    known = texts.where("doc_id is not null")
    lead = F.struct(F.left("text", F.col("wanted")).alias("text"), "fingerprint")
    leads = known.join(asked, "doc_id").select(F.col("asker").alias("doc_id"), lead.alias("next")).groupBy("doc_id").agg(F.min("next").alias("next"))
    alone = texts.where("doc_id is null").withColumn("next", F.struct("text", "fingerprint"))
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next.text", half))
    compared = with_fingerprint(known.join(leads, "doc_id").unionByName(alone).withColumn("edited", edited), "edited", "edited_fingerprint")
    return compared.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"),
    )
