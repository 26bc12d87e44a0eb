"""The operators applied to the tables of a source folder.

Each function takes (spark, source_dir) and returns one row per document, pair,
piece or conversation.  Vocabulary files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import near_duplicates as near_duplicate_groups
from sensorlake.llm import chat, collocations, decontamination, fingerprints, licences, packing, repetition, rule_ensemble, token_counts, token_store, whitening
from sensorlake.llm import repeated_windows as windows
from sensorlake.llm.vocab import tokenizer_path
from sensorlake.session import checkpoint_root

END_ID = 2


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Text statistics and the quality rules' verdict per document."""
    return repetition.judge_quality(table(spark, source, "documents"))


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Exact byte-level BPE token count per document, and whether it exceeds 1,024."""
    return token_counts.count_tokens(table(spark, source, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, source, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID)


def stored_documents(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents' token ids to a new store in the shared folder and read it back."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    token_store.write_tokens(table(spark, source, "documents"), path, tokenizer_path("byte_bpe_50k.json"), END_ID)
    return token_store.read_documents(spark, path)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Each document's group of near copies: four-word shingles, Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups.find_duplicates(table(spark, source, "documents"), size=4, percent=80)


def repeated_windows(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without the 50-word passages an earlier one has."""
    kept = windows.remove_repeats(table(spark, source, "documents").select("doc_id", "text"), size=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order of its parts."""
    return decontamination.find_leaks(table(spark, source, "documents"), table(spark, source, "benchmark"))


def licence_scan(spark: SparkSession, source: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licences.scan_licences(table(spark, source, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training tokens and digest what reads back from them."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    return chat.digest(chat.read_turns(chat.format_turns(turns, tokenizer), tokenizer))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of each document; a quarter of the doc_ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return rule_ensemble.score_quality(table(spark, source, "documents"), table(spark, source, "labels"), held_out)


def edited_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of each document and of a half-replaced copy, with their likeness."""
    compared = fingerprints.compare_edits(spark, table(spark, source, "documents"))
    text = {name: fingerprints.as_text(F.col(name)) for name in ("fingerprint", "edited_fingerprint")}
    return compared.withColumns(text).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The first 32 whitened principal components of every usable embedding."""
    checkpoint_root(spark)
    vectors = table(spark, source, "embeddings").select("vec_id", whitening.fixed_point("embedding").alias("vector"))
    return whitening.whiten(vectors, components=32).withColumn("deviation", F.col("deviation").cast("long"))


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.find_collocations(table(spark, source, "documents"))
