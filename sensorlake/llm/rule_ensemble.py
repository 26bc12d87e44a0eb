"""A quality classifier made of few readable rules.

Trees fitted on text statistics are taken apart: every path from a root to a
node is a rule, a conjunction of comparisons.  A logistic regression with an L1
penalty weighs the rules and drops most of them.  What remains is compiled into
one Spark column expression over the statistics, so scoring needs no model
object and no Python beyond the statistics themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import textarrays as ta
from sensorlake.session import checkpoint_root

# Shares of a text's characters or words, and mean lengths.
STATISTICS = ["log_words", "word_length", "symbols", "marks", "upper", "digits", "spaces", "line_words", "distinct", "stutter", "short"]
Rule = tuple[tuple[int, bool, float], ...]


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS, _MARKS = _table(b"#*$%&|<>@^~=_{}[]\\/+"), _table(b"!?.,;:'\"()-")
_UPPER, _DIGITS = _table(bytes(range(65, 91))), _table(bytes(range(48, 58)))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in ta.blocks(batches):
        texts = ta.Texts.of(block.column("text"))
        found = ta.words(texts)
        text = found.text_of()
        n = np.maximum(found.counts, 1)
        size = np.maximum(np.diff(texts.offsets), 1)
        first = ~pd.Series(ta.within(found.hashes, text)).duplicated().to_numpy()
        again = np.zeros(len(text), bool)
        again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
        lengths = found.ends - found.starts
        columns = [
            np.log1p(found.counts),
            np.bincount(text, lengths, len(texts)) / n,
            *(texts.sums(kind[texts.data]) / size for kind in (_SYMBOLS, _MARKS, _UPPER, _DIGITS)),
            texts.sums(~ta.SPACED[texts.data]) / size,
            found.counts / (1 + texts.sums(texts.data == 10)),
            ta.per_text(first, found.offsets) / n,
            ta.per_text(again, found.offsets) / n,
            ta.per_text(lengths <= 2, found.offsets) / n,
        ]
        yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.float64()) for c in columns)], ["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``STATISTICS`` of each document; null texts count as empty."""
    return docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


def tree_rules(description: str) -> set[Rule]:
    """Every path of a tree, or of a forest, from Spark's printed form of it."""
    rules, path = set(), []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        if test := re.search(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(test[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (int(test[2]), test[3] == "<=", float(test[4])))]
            rules.add(tuple(sorted({c for _, c in path})))
    return rules


def rule_column(rule: Rule) -> Column:
    """1.0 where all comparisons of the rule hold, else 0.0."""
    tests = [F.col(STATISTICS[i]) <= x if below else F.col(STATISTICS[i]) > x for i, below, x in rule]
    return reduce(lambda a, b: a & b, tests).cast("double")


def fit_rules(labelled: DataFrame, max_rows: int = 20000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> Column:
    """The score, from 0 to 1, as an expression over ``STATISTICS``.

    ``labelled`` has the statistics, ``doc_id`` and a 0/1 column ``label``.  At
    most ``max_rows`` of its rows are used, those whose doc_ids hash lowest.
    With no rows the score is 0.5, and with labels of one kind it is that label.
    """
    rows = labelled.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = rows.select("label", *STATISTICS).repartition(4).checkpoint()
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return F.lit(0.5 if low is None else float(low))
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=10, featureSubsetStrategy="0.5", seed=7)
    rules = sorted(tree_rules(forest.setLabelCol("label").fit(features.transform(rows)).toDebugString))
    if not rules:
        return F.lit(float(rows.agg(F.avg("label")).first()[0]))
    hits = rows.select("label", F.array(*map(rule_column, rules)).alias("hits"))
    from pyspark.ml.functions import array_to_vector

    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60)
    model = lasso.fit(hits.select("label", array_to_vector("hits").alias("features")))
    weighed = [rule_column(r) * float(w) for r, w in zip(rules, model.coefficients) if w]
    total = reduce(lambda a, b: a + b, weighed, F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7, max_rows: int = 20000) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    The rules are learnt from the ``quality`` labels of documents that are not
    held out, on at most ``max_rows`` of them.  ``held_out`` is a condition on
    doc_id.  Null labels are ignored.  Null and empty texts are scored on the
    statistics of an empty text, and repeated rows each get their score.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label"))
    # Only the rows to learn from are joined with their texts.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id"))
    score = fit_rules(sample.join(chosen, "doc_id"), max_rows)
    scored = text_statistics(docs).withColumn("score", score)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *STATISTICS)
