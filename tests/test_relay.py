"""Relay payloads to lines, and wall clocks to UTC, against the rules applied in Python."""

import codecs
import random

import pytest

from sensorlake.operators.relay import payload_line
from sensorlake.plans import readings, relay
from tests import brute


codecs.register_error("each", lambda e: ("\ufffd" * (e.end - e.start), e.end))


def _line(payload: bytes) -> str:
    text = payload.decode("utf-8", errors="each")
    if text.startswith("\ufeff"):
        text = text[1:]
    return text.rstrip("\r\n")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_relay_lines(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.frame_id: r for r in relay.relay_job(spark, path).collect()}
    frames = brute.table(path, "relay_frames")
    assert len(got) == len(frames)
    for f in frames:
        r = got[f["frame_id"]]
        assert r.line == _line(f["payload"])
        assert (r.queue, r.redelivered) == (f["queue"], f["redelivered"])


def test_lines_of_broken_bytes(spark):
    draw = random.Random(1)
    parts = [b"\xe2\x82", b"\xe2\x82\xac", b"\n", b"\r", "\u2028".encode(), b"abc", b"\xff", b"\xc0\x80", b"\xed\xa0\x80", b"\xf0\x9f\x98\x80", b"\xf4\x90\x80\x80", b"\xef\xbb\xbf", "é".encode()]
    payloads = [b"", b"abc\n\xe2\x80\xa8", b"\xe2\x82", *(b"".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(500)), "é日 ".encode() * 20000 + b"\xff"]
    frames = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "id long, payload binary")
    got = {r.id: r.line for r in frames.select("id", payload_line(frames.payload).alias("line")).collect()}
    assert got == {i: _line(p) for i, p in enumerate(payloads)}


def test_relay_queue_filter(spark, small):
    queues = {f["queue"] for f in brute.table(small, "relay_frames")}
    one = sorted(queues)[0]
    out = relay.relay_job(spark, small, queues=[one])
    assert {r.queue for r in out.collect()} == {one}


def test_normalize_utc(spark, small):
    zones = {}
    for c in brute.table(small, "feed_config"):
        if c["area"] is not None:
            zones.setdefault(c["area"], []).append(c["source_zone"])
    got = {r.log_offset: r for r in readings.normalize_utc(spark, small).collect()}
    for m in brute.table(small, "wire_messages"):
        obj = brute.load_object(m["body"])
        if obj is None:
            assert m["log_offset"] not in got
            continue
        area = obj.get("area")
        names = [z for z in zones.get(area, []) if z] if isinstance(area, str) else []
        zone = min(names) if names else "UTC"
        want = brute.to_utc(brute.wall(obj.get("created_timestamp")), zone)
        assert got[m["log_offset"]].created_utc == want


def test_one_queue_run_leaves_the_others(spark, small):
    from sensorlake.session import store_dir

    def stored(part):
        return sorted(map(tuple, spark.read.parquet(store_dir(spark, small, "relay", part)).collect()), key=repr)

    relay.relay_job(spark, small)
    lines, acks = stored("lines"), stored("acks")
    relay.relay_job(spark, small, queues=[relay.relay_job(spark, small).first().queue])
    assert (stored("lines"), stored("acks")) == (lines, acks)
