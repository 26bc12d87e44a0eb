"""Corrected hourly statistics of relayed lines, however they are ordered and batched."""

import datetime as dt
import random

import pytest

from sensorlake import config, schemas
from sensorlake.operators import relay
from sensorlake.sources import store, tables
from sensorlake.streaming import ontime, relayed
from tests import brute
from tests.test_relay import _line


def by_hand(path, queues=config.ONTIME_QUEUES):
    """Points and rejected frames of a folder's relayed frames, one frame at a time."""
    zones, groups, rejected = brute.zones(path), {}, {}
    for f in brute.table(path, "relay_frames"):
        if f["queue"] not in queues:
            continue
        row = {"log_offset": f["frame_id"], "routing_key": queues[f["queue"]], "body": _line(f["payload"])}
        r = brute.judge(row, zones)
        if r["reject_reason"]:
            rejected[f["frame_id"]] = r["reject_reason"]
        else:
            groups.setdefault((r["sender_no"], r["sensor_type"], brute.hour(r["created_timestamp"])), []).append(r["value"])
    points = {}
    for (sender, kind, hour), v in groups.items():
        for stat, value in {"Max": max(v), "Min": min(v), "Sum": sum(v), "Avg": sum(v) / len(v)}.items():
            points[kind + stat, sender, kind, hour + dt.timedelta(hours=1)] = pytest.approx(value)
    return points, rejected


def as_dict(points):
    rows = points.collect()
    found = {(r.collection, r.metadata.sender_no, r.metadata.type, r.timestamp): r.value for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_relayed_hours(spark, request, folder):
    path = request.getfixturevalue(folder)
    points, rejected = by_hand(path)
    assert as_dict(relayed.relayed_hourly_job(spark, path)) == points
    stored = relayed.rejected_lines(spark, relayed.runner.job_dir(spark, path, "relayed")).collect()
    assert {r.log_offset: r.reject_reason for r in stored} == rejected and len(stored) == len(rejected)
    assert as_dict(relayed.relayed_hourly_job(spark, path)) == points


def test_order_batches_and_replays_do_not_matter(spark, small, tmp_path):
    frames = tables.relay_frames(spark, small)
    ids = [r.frame_id for r in frames.select("frame_id").collect()]
    random.Random(3).shuffle(ids)
    batches = [frames.where(frames.frame_id.isin(ids[i::3])) for i in range(3)]
    cfg = tables.feed_config(spark, small)
    for number in (0, 1, 1, 2, 0):
        relayed.store_batch(relay.queued_messages(batches[number], config.ONTIME_QUEUES), cfg, str(tmp_path), number)
    assert as_dict(store.read(spark, f"{tmp_path}/points", ontime.POINTS).drop("date")) == by_hand(small)[0]


def test_late_lines_correct_stored_points(spark, small, tmp_path):
    """Two runs over a growing folder, the second with a line for an hour already stored."""
    # Made-up readings of one hour.
    body = '{{"sender_no":1,"area":"A","value":{},"created_timestamp":[2025,2,3,10,5,0,0,34,0],"event_timestamp":[2025,2,3,10,5,0,0,34,0]}}'
    tables.feed_config(spark, small).write.parquet(f"{tmp_path}/feed_config.parquet")

    def deliver(frame_id, value):
        at = dt.datetime(2025, 2, 3 + frame_id, 12, tzinfo=dt.timezone.utc)
        row = (frame_id, "ontime_temperature", frame_id, False, bytearray(body.format(value).encode()), at)
        spark.createDataFrame([row], schemas.RELAY_FRAMES).write.mode("append").parquet(f"{tmp_path}/relay_frames.parquet")
        return {k[0]: v for k, v in as_dict(relayed.relayed_hourly_job(spark, str(tmp_path))).items()}

    assert deliver(1, 20.0) == {"tempMax": 20, "tempMin": 20, "tempSum": 20, "tempAvg": 20}
    assert deliver(2, 30.0) == {"tempMax": 30, "tempMin": 20, "tempSum": 50, "tempAvg": 25}
