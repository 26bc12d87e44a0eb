"""Exact token counts of texts and of their prefixes.

Counts grow by addition: the tokens of a prefix are those of the prefix one
piece shorter plus that piece's own.  One pass over a text therefore gives the
count at every piece boundary, and truncation or budget questions are answered
from these numbers; only the piece in which a limit is passed is encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm import textarrays as ta
from sensorlake.llm.vocab import PieceEncoder


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit and fit_bytes.

    ``tokenizer`` is the path of a tokenizers JSON file present on every node.
    ``fit_bytes`` is the length in UTF-8 bytes of the longest prefix of whole
    characters with at most ``limit`` tokens: all of the text when it fits.

    Null and empty texts have no tokens.  Repeated rows are each counted, and
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.open(tokenizer)
        for block in ta.blocks(batches):
            texts = ta.Texts.of(block.column("text"))
            ends, counts, offsets = encoder.prefix_counts(texts)
            total = np.r_[0, counts][np.where(np.diff(offsets) > 0, offsets[1:], 0)]
            # Counts never fall along a text, so the prefixes that fit come first.
            fitting = ta.per_text(counts <= limit, offsets)
            last = np.where(fitting > 0, offsets[:-1] + fitting, 0)
            fit, used = np.r_[0, ends][last], np.r_[0, counts][last]
            for i in np.flatnonzero(total > limit).tolist():
                low, high = texts.offsets[i] + fit[i], texts.offsets[i] + ends[offsets[i] + fitting[i]]
                piece = texts.data[low:high].tobytes().decode()
                fit[i] += len(piece[: encoder.longest_prefix(piece, limit - int(used[i]))].encode())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(np.diff(texts.offsets)), pa.array(total), pa.array(total > limit), pa.array(fit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_bytes"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_bytes long")


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document, the bytes its prefixes end at and the exact token count of each.

    Nulls and repeated rows are treated as in ``count_tokens``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.open(tokenizer)
        for block in ta.blocks(batches):
            ends, counts, offsets = encoder.prefix_counts(ta.Texts.of(block.column("text")))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int64())) for x in (ends, counts)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), *lists], ["doc_id", "ends", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ends array<long>, counts array<long>")
