"""Treat repeated deliveries of one message as one.

A broker may redeliver a message under a new log offset, and a relay may
replay whole log rows.  Both are copies of one message: equal routing key and
equal body text.  The first copy, by log offset, is the one that counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ("routing_key", "body")


def first_copies(df: DataFrame, key: Sequence[str] = MESSAGE_KEY, order: str = "log_offset") -> DataFrame:
    """One row per message: the smallest ``order`` and the other columns of that copy.

    Uses ``min_by`` so the reduction is a hash aggregation with a map-side
    combine; a message copied many times is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in key and c != order]
    aggs = [F.min(order).alias(order)] + [F.min_by(c, F.col(order)).alias(c) for c in others]
    return df.groupBy(*key).agg(*aggs).select(*df.columns)
