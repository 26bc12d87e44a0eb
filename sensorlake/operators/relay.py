"""Turn raw broker deliveries into clean text lines for the decoders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import config


# Well-formed UTF-8 characters, and runs of ASCII, with each byte read as one character.
_CHARACTERS = (
    r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
# All characters up to the next byte that belongs to none.
_TO_INVALID_BYTE = rf"\G((?:{_CHARACTERS})*+)[\x80-\xFF]"
# U+FFFD in UTF-8, with each byte read as one character.
_REPLACEMENT = "\u00ef\u00bf\u00bd"


def payload_line(payload: Column) -> Column:
    """Payload bytes as one text line.

    Decoded as UTF-8 with each invalid byte replaced by U+FFFD; a leading byte
    order mark and trailing CR and LF characters are removed.  Quotes are left
    exactly as they are, so apostrophes inside strings survive.
    """
    text = payload.cast("string")
    mended = F.regexp_replace(F.decode(payload, "ISO-8859-1"), _TO_INVALID_BYTE, f"$1{_REPLACEMENT}")
    text = F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))
    text = F.regexp_replace(text, "^\ufeff", "")
    return F.regexp_replace(text, r"[\r\n]+\z", "")


def relay_lines(frames: DataFrame) -> DataFrame:
    """One clean line per delivered frame, redeliveries included."""
    return frames.select("frame_id", "queue", "redelivered", "delivered_at", payload_line(F.col("payload")).alias("line"))


def queued_messages(frames: DataFrame, queues: Mapping[str, str], exchange: str = config.SENSOR_EXCHANGE) -> DataFrame:
    """Frames of the named queues as wire messages for the decoder.

    ``queues`` gives each queue's routing key, which lines do not carry.
    Frames of other queues are left out.  The frame's number stands for the
    log offset and its queue for the feed.
    """
    keys = F.create_map(*(F.lit(x) for pair in queues.items() for x in pair))
    return frames.where(F.col("queue").isin(list(queues))).select(
        F.col("frame_id").alias("log_offset"),
        F.col("queue").alias("feed"),
        F.lit(exchange).alias("exchange"),
        keys[F.col("queue")].alias("routing_key"),
        payload_line(F.col("payload")).alias("body"),
        F.col("delivered_at").alias("received_at"),
    )
