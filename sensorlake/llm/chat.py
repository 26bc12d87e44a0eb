"""Chat turns as token ids with a loss mask.

Every role and text is encoded on its own, and ids beyond the tokenizer's
vocabulary are put between them as markers, so no text can produce a marker or
merge with one.  In the readable form the markers are strings; where a text has
such a string, a backslash after its first character keeps it apart, and
reading back removes that backslash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import textarrays as ta
from sensorlake.llm.vocab import PieceEncoder

# The readable forms of the markers before a role, before a text and after it.
MARKERS = ["<|turn|>", "<|says|>", "<|end|>"]
# Strings of this and other templates that texts may not contain as they are.
CONTROLS = [*MARKERS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

_PLAIN = re.compile("|".join(f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def format_turns(turns: DataFrame, tokenizer: str, learn: str = "assistant") -> DataFrame:
    """One row per turn: conv_id, place in its conversation, ids and loss mask.

    A conversation's sequence is its rows' ids in order of ``place``.  The mask
    is true for the text of turns whose role is ``learn``, markers excluded.

    Turns are ordered by ``turn``, then role and text, nulls first.  Null roles
    and texts count as empty, repeated rows are repeated turns, rows without a
    conv_id form one conversation, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.open(tokenizer)
        marks = encoder.tokenizer.get_vocab_size() + np.arange(3)
        current, place = object(), 0
        for block in ta.blocks(batches):
            roles, texts = ([x or "" for x in block.column(c).to_pylist()] for c in ("role", "text"))
            parts = [encoder.encode(ta.Texts.of(pa.array([escape(x) for x in part], pa.string()))) for part in (roles, texts)]
            (role_ids, role_at), (text_ids, text_at) = parts
            # Segment lengths of every turn: marker, role, marker, text, marker.  Their running sum places all segments.
            sizes = np.ones((len(texts), 5), np.int64)
            sizes[:, 1], sizes[:, 3] = np.diff(role_at), np.diff(text_at)
            bounds = np.r_[0, np.cumsum(sizes.reshape(-1))]
            starts = bounds[:-1].reshape(-1, 5)
            ids = np.empty(bounds[-1], np.int32)
            ids[starts[:, 0::2]] = marks
            for column, own, at in ((1, role_ids, role_at), (3, text_ids, text_at)):
                ids[np.arange(len(own)) + np.repeat(starts[:, column] - at[:-1], np.diff(at))] = own
            learned = np.array([r == learn for r in roles])
            loss = ta.covered(starts[learned, 3], starts[learned, 4], len(ids))
            places = []
            for conversation in block.column("conv_id").to_pylist():
                place = place + 1 if conversation == current else 0
                current = conversation
                places.append(place)
            turn_at = pa.array(np.r_[starts[:, 0], len(ids)], pa.int32())
            lists = [pa.ListArray.from_arrays(turn_at, pa.array(x)) for x in (ids, loss)]
            yield pa.RecordBatch.from_arrays([block.column("conv_id").cast(pa.int64()), pa.array(places, pa.int64()), *lists], ["conv_id", "place", "ids", "loss"])

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, place long, ids array<int>, loss array<boolean>")


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Turns recovered from ids alone: conv_id, place, role, text, loss_text and the readable form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceEncoder.open(tokenizer).tokenizer
        first = decoder.get_vocab_size()

        def decode(ids: np.ndarray) -> str:
            return decoder.decode(ids.tolist(), skip_special_tokens=False)

        for batch in batches:
            rows = []
            for ids, loss in zip(batch.column("ids"), batch.column("loss")):
                ids, loss = ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                _, middle, end = np.flatnonzero(ids >= first)
                role, text = decode(ids[1:middle]), decode(ids[middle + 1 : end])
                rows.append((unescape(role), unescape(text), unescape(decode(ids[loss])), f"{MARKERS[0]}{role}{MARKERS[1]}{text}{MARKERS[2]}"))
            columns = [pa.array(c, pa.string()) for c in zip(*rows)] if rows else [pa.array([], pa.string())] * 4
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("place"), *columns], ["conv_id", "place", "role", "text", "loss_text", "readable"])

    return formatted.mapInArrow(run, "conv_id long, place long, role string, text string, loss_text string, readable string")


def digest(turns: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of its text under the loss mask.

    Turns arrive in order and are hashed one by one, so a conversation of any
    length takes little memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state = None, None

        def result() -> pa.RecordBatch:
            n, all_turns, chars, loss, formatted = state
            row = [current, n, all_turns.hexdigest(), chars, loss.hexdigest(), formatted]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in row], names)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state is not None:
                        done.append(result())
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{row['role']}\n{row['text']}\n".encode())
                state[2] += len(row["loss_text"])
                state[3].update(row["loss_text"].encode())
                state[4] += len(row["readable"])
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state is not None:
            yield result()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("place")).mapInArrow(run, schema)
