"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept and wrote.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import decontamination, near_duplicates, packing, queries, repeated_windows, repetition
from sensorlake.llm.vocab import tokenizer_path
from sensorlake.session import checkpoint_root

# Shorter benchmark items are everyday phrases, which clean documents hold too.
ITEM_WORDS = 5


def packed_columns(docs: DataFrame) -> DataFrame:
    """doc_id, text and one struct ``document`` with all other columns, so that none clashes with what an operator adds."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("document"))


def unpacked_columns(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns that ``packed_columns`` took together, in their order."""
    return packed.select([F.col(name) if name in ("doc_id", "text") else F.col("document").getField(name).alias(name) for name in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Null, empty and short texts are rejected.  Rows without a doc_id and
    repeated rows are each judged, all columns keep their values, and an empty
    table stays empty.
    """
    judged = repetition.judge_quality(packed_columns(docs), carried=["text", "document"])
    return unpacked_columns(judged.where("kept"), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, repeated rows included: the one with the smallest doc_id.

    Rows without a doc_id come after all others.  Null and wordless texts are
    near copies of nothing and stay.  All columns keep their values.
    """
    # Rows are numbered, as doc_ids may be missing or repeated, and written, as a second reading may number them otherwise.
    path = f"{checkpoint_root(spark)}/numbered-{uuid.uuid4().hex}"
    packed_columns(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.find_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return unpacked_columns(rows.join(kept, "row", "left_semi"), docs.columns)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents left empty.

    Earlier means a smaller doc_id: rows with equal doc_ids, or without one,
    take no words from each other.  Texts that had no words before stay as they
    are.  ``n_chars`` follows the text, if there is such a column; all others
    keep their values.
    """
    kept = repeated_windows.remove_repeats(packed_columns(docs)).where("n_removed < n_words or n_words = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = unpacked_columns(kept.withColumn("text", text), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items of at least ``ITEM_WORDS`` words.

    Null and empty texts hold none.  Rows are judged by their text alone, with
    or without a doc_id; all columns keep their values.
    """
    # Whether a document leaks depends on its text alone, and doc_ids may be missing or repeated.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontamination.find_leaks(texts, queries.table(spark, sf_dir, "benchmark"), least=ITEM_WORDS)
    leaks = leaks.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out the remaining documents in training sequences.

    A null or empty text still has its end token.  Repeated rows are each
    packed; columns other than doc_id and text are ignored.
    """
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), queries.END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("substring dedup", substring_dedup),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written to the shared folder.

    Every stage takes odd rows as its docstring says; an empty table gives an
    empty result.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
