"""Streaming jobs equal their batch forms, and a restart adds nothing."""

import collections
import math
import shutil

from pyspark.sql import functions as F

from sensorlake.plans import feeds, jobs, stats
from sensorlake.streaming import capture, last_value, ontime
from sensorlake.streaming import feeds as stream_feeds
from tests import brute


def _points_map(df):
    return {(r.collection, r.metadata.sender_no, r.metadata.type, r.timestamp): r.value for r in df.collect()}


def test_ontime_job_equals_batch_and_restarts(spark, small):
    streamed = _points_map(ontime.ontime_hourly_replay(spark, small))
    batch = _points_map(stats.to_points(spark, small))
    assert streamed.keys() == batch.keys()
    assert all(math.isclose(streamed[k], batch[k], rel_tol=1e-9, abs_tol=1e-12) for k in batch)
    again = ontime.ontime_hourly_replay(spark, small)
    assert again.count() == len(batch)


def test_late_capture(spark, small):
    late = [r for r in brute.valid_readings(small) if r["lane"] == "late"]
    out = capture.late_capture_job(spark, small)
    rows = out.collect()
    assert len(rows) == len(late)
    want = collections.Counter((r["log_offset"], "late" + r["sensor_type"].capitalize(), r["created_timestamp"], r["event_timestamp"]) for r in late)
    assert collections.Counter((r.log_offset, r.collection, r.created_timestamp, r.event_timestamp) for r in rows) == want
    assert capture.late_capture_job(spark, small).count() == len(late)


def test_raw_archive_and_alerts(spark, small):
    valid = brute.valid_readings(small)
    raw = capture.raw_archive_job(spark, small)
    assert raw.count() == len(valid)
    assert raw.where(F.col("collection") != "rawPoints").count() == 0
    ranges = {"temp": (18.3, 29.4), "hum": (0.37, 0.62), "ups": (0.82, 1.0), "aqi": (0, 115)}
    outside = [r for r in valid if not ranges[r["sensor_type"]][0] <= r["value"] <= ranges[r["sensor_type"]][1]]
    alerts = capture.stream_range_alerts(spark, small).collect()
    assert len(alerts) == len(outside)
    for a in alerts:
        lo, hi = ranges[a.sensor_type]
        assert (a.direction == "low") == (a.value < lo) and (a.direction == "high") == (a.value > hi)


def test_lines_and_queue_equal_batch(spark, small):
    lines = stream_feeds.read_lines(spark, small)
    log = brute.table(small, "wire_messages")
    assert lines.count() == sum(m["feed"] == "relay-a" for m in log)
    queue = stream_feeds.read_queue(spark, small)
    batch = feeds.route_topic(spark, small).where(F.col("queue") == "ontime_temperature")
    assert sorted(r.log_offset for r in queue.collect()) == sorted(r.log_offset for r in batch.collect())
    assert stream_feeds.read_queue(spark, small).count() == batch.count()


def test_dedup_keeps_first_copy(spark, small):
    log = brute.table(small, "wire_messages")
    first = {}
    for m in sorted(log, key=lambda m: m["log_offset"]):
        first.setdefault((m["routing_key"], m["body"]), m["log_offset"])
    out = stream_feeds.stream_dedup_redeliveries(spark, small)
    assert sorted(r.log_offset for r in out.collect()) == sorted(first.values())


def test_last_value_merge_keeps_newer(spark):
    import datetime as dt

    cols = "area string, sender_no int, sensor_type string, value double, created_timestamp timestamp, lane string, log_offset long, n_seen long"
    # Made-up stored row and an older late reading of the same sensor.
    current = spark.createDataFrame([("A", 0, "temp", 1.0, dt.datetime(2025, 1, 1, 10), "ontime", 5, 3)], cols)
    older_late = spark.createDataFrame([("A", 0, "temp", 9.0, dt.datetime(2025, 1, 1, 9), "late", 7, 1)], cols)
    merged = last_value.merge(current, older_late).first()
    assert (merged.value, merged.log_offset, merged.n_seen) == (1.0, 5, 4)


def test_per_trigger_stats_equal_arrival_batches(spark, small):
    from sensorlake.streaming import arrival

    streamed = arrival.stream_batch_stats(spark, small)
    batch = stats.arrival_batch_job(spark, small)
    key = ["batch_end", "sender_no", "sensor_type"]
    assert streamed.select(*key, "n", "max_value").exceptAll(batch.select(*key, "n", "max_value")).count() == 0
    assert streamed.count() == batch.count()


def _write_log_file(spark, folder, name, rows, mtime):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("log_offset", pa.int64()), ("feed", pa.string()), ("exchange", pa.string()),
                        ("routing_key", pa.string()), ("body", pa.string()), ("received_at", pa.timestamp("us", tz="UTC"))])
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (mtime, mtime))


def test_watermark_drops_a_row_behind_it(spark, small):
    import datetime as dt
    import os
    import shutil
    import tempfile

    from sensorlake.streaming import runner

    root = tempfile.mkdtemp(prefix="wm-")
    shutil.copy(os.path.join(small, "feed_config.parquet"), root)
    log = os.path.join(root, "wire_messages.parquet")
    os.makedirs(log)
    # Made-up readings of one sensor, one file per trigger, measured at these times.
    times = [(0, 10), (5, 10), (6, 10), (0, 20)]
    for i, (h, m) in enumerate(times):
        t = [2025, 2, 3, h, m, 0, 0, 34, 0]
        body = '{"sender_no":1,"area":"A","value":%d.0,"created_timestamp":%s,"event_timestamp":%s}' % (i, t, t)
        row = {"log_offset": i, "feed": "relay-a", "exchange": "all_sensors", "routing_key": "ontime.temp",
               "body": body.replace(" ", ""), "received_at": dt.datetime(2025, 2, 3, 7, i, tzinfo=dt.timezone.utc)}
        _write_log_file(spark, log, f"part-{i}.parquet", [row], 1_700_000_000 + 10 * i)
    out = ontime.ontime_hourly_job(spark, root, delay="1 hour", flush=False, max_files_per_trigger=1)
    points = {(r.collection, r.timestamp): r.value for r in out.collect()}
    assert points == {("tempMax", dt.datetime(2025, 2, 3, 1)): 0.0, ("tempMin", dt.datetime(2025, 2, 3, 1)): 0.0,
                      ("tempSum", dt.datetime(2025, 2, 3, 1)): 0.0, ("tempAvg", dt.datetime(2025, 2, 3, 1)): 0.0}
    assert ontime.ontime_hourly_job(spark, root, delay="1 hour", flush=True).count() == 12
    report = spark.read.parquet(runner.job_dir(spark, root, "ontime", "report"))
    assert [r.readings_dropped for r in report.collect()] == [1]
    # The backfill counts the dropped reading in the same store.
    jobs.series_backfill_job(spark, root)
    repaired = _points_map(ontime.ontime_hourly_job(spark, root, delay="1 hour"))
    assert repaired == _points_map(stats.to_points(spark, root)) and len(repaired) == 12
    assert repaired["tempMax", 1, "temp", dt.datetime(2025, 2, 3, 1)] == 3.0


def test_restart_resumes_after_new_files(spark, small):
    import os
    import shutil
    import tempfile

    import pyarrow.parquet as pq

    from sensorlake.streaming import feeds as sf

    root = tempfile.mkdtemp(prefix="restart-")
    shutil.copy(os.path.join(small, "feed_config.parquet"), root)
    log = os.path.join(root, "wire_messages.parquet")
    os.makedirs(log)
    rows = pq.read_table(os.path.join(small, "wire_messages.parquet")).to_pylist()
    half = len(rows) // 2
    _write_log_file(spark, log, "part-0.parquet", rows[:half], 1_700_000_000)
    first = sf.read_lines(spark, root).count()
    _write_log_file(spark, log, "part-1.parquet", rows[half:], 1_700_000_100)
    second = sf.read_lines(spark, root).count()
    assert first == sum(r["feed"] == "relay-a" for r in rows[:half])
    assert second == sum(r["feed"] == "relay-a" for r in rows)


def test_flush_after_an_open_run(spark, small):
    import os
    import shutil
    import tempfile

    root = tempfile.mkdtemp(prefix="flush-")
    for name in ("wire_messages.parquet", "feed_config.parquet"):
        shutil.copy(os.path.join(small, name), root)
    batch = stats.to_points(spark, small).count()
    assert ontime.ontime_hourly_job(spark, root, flush=False).count() < batch
    assert ontime.ontime_hourly_job(spark, root, flush=True).count() == batch
    assert ontime.ontime_hourly_job(spark, root, flush=True).count() == batch


def test_publish_stream_equals_batch(spark, small):
    streamed = stream_feeds.publish_stream(spark, small)
    batch = feeds.publish_messages(spark, small)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert stream_feeds.publish_stream(spark, small).count() == batch.count()


def test_dedup_across_batches(spark, small):
    import datetime as dt
    import os
    import shutil
    import tempfile

    root = tempfile.mkdtemp(prefix="dedup-")
    shutil.copy(os.path.join(small, "feed_config.parquet"), root)
    log = os.path.join(root, "wire_messages.parquet")
    os.makedirs(log)

    def row(offset, body, hour, minute=0):
        # Made-up log rows; equal bodies are copies of one message.
        return {"log_offset": offset, "feed": "relay-a", "exchange": "all_sensors", "routing_key": "ontime.temp",
                "body": body, "received_at": dt.datetime(2025, 2, 3, hour, minute, tzinfo=dt.timezone.utc)}

    _write_log_file(spark, log, "part-0.parquet", [row(1, "m", 10), row(2, "m", 10, 5)], 1_700_000_000)
    _write_log_file(spark, log, "part-1.parquet", [row(3, "m", 11), row(4, "n", 11)], 1_700_000_010)
    _write_log_file(spark, log, "part-2.parquet", [row(5, "m", 13, 30), row(6, "n", 12)], 1_700_000_020)
    out = stream_feeds.stream_dedup_redeliveries(spark, root, max_files_per_trigger=1)
    assert sorted(r.log_offset for r in out.collect()) == [1, 4, 5]
    again = stream_feeds.stream_dedup_redeliveries(spark, root, max_files_per_trigger=1)
    assert again.count() == 3


def test_streams_on_odd_tables(spark, odd):
    streamed = _points_map(ontime.ontime_hourly_replay(spark, odd))
    batch = _points_map(stats.to_points(spark, odd))
    assert streamed.keys() == batch.keys()
    assert all(math.isclose(streamed[k], batch[k], rel_tol=1e-9, abs_tol=1e-12) for k in batch)
    late = [r for r in brute.valid_readings(odd) if r["lane"] == "late"]
    assert capture.late_capture_job(spark, odd).count() == len(late)
    log = brute.table(odd, "wire_messages")
    first = {}
    for m in sorted(log, key=lambda m: m["log_offset"]):
        first.setdefault((m["routing_key"], m["body"]), m["log_offset"])
    out = stream_feeds.stream_dedup_redeliveries(spark, odd)
    assert sorted(r.log_offset for r in out.collect()) == sorted(first.values())


def test_ingest_keeps_every_row(spark, small):
    from sensorlake.sources import store
    from sensorlake.streaming import ingest

    path = ingest.ingest(spark, small)
    judged = store.read(spark, path, schema=ingest.JUDGED)
    log = brute.table(small, "wire_messages")
    assert judged.count() == len(log)
    quarantine = ingest.quarantine(spark, small)
    want = sorted(r["log_offset"] for r in brute.judged_log(small) if r["reject_reason"])
    assert sorted(r.log_offset for r in quarantine.collect()) == want
    assert judged.where("outcome != 'rejected' AND body IS NOT NULL").count() == 0


def test_stream_daily_rollup_equals_batch(spark, small):
    from sensorlake.plans import jobs

    streamed = {(r.sender_no, r.sensor_type, r.day): (r.n, r.max_value, r.sum_value) for r in ontime.stream_daily_rollup(spark, small, flush=True).collect()}
    batch = {(r.sender_no, r.sensor_type, r.day): (r.n, r.max_value, r.sum_value) for r in jobs.daily_rollup_job(spark, small).collect()}
    assert streamed.keys() == batch.keys()
    for k, (n, mx, sm) in batch.items():
        assert streamed[k][0] == n and streamed[k][1] == mx and math.isclose(streamed[k][2], sm, rel_tol=1e-9, abs_tol=1e-9)


def test_growing_log_with_capped_triggers_loses_nothing(spark, small):
    import os
    import shutil
    import tempfile

    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="grow-")
    shutil.copy(os.path.join(small, "feed_config.parquet"), root)
    log = os.path.join(root, "wire_messages.parquet")
    os.makedirs(log)
    rows = sorted(pq.read_table(os.path.join(small, "wire_messages.parquet")).to_pylist(), key=lambda r: r["log_offset"])
    step = len(rows) // 4 + 1
    for k in range(4):
        _write_log_file(spark, log, f"part-{k}.parquet", rows[k * step : (k + 1) * step], 1_700_000_000 + 100 * k)
        if k == 1:
            ontime.ontime_hourly_job(spark, root, max_files_per_trigger=1)
    streamed = _points_map(ontime.ontime_hourly_job(spark, root, flush=True, max_files_per_trigger=1))
    assert streamed == _points_map(stats.to_points(spark, root))


def test_live_jobs_on_relayed_lines(spark, small, tmp_path):
    from sensorlake.sources import store, streams, tables

    cfg = tables.feed_config(spark, small)
    lines = tmp_path / "lines"
    lines.mkdir()
    # Made-up readings of one sensor, six hours apart, so that the second closes the first one's hour.
    bodies = []
    for hour in (1, 7):
        time = f"[2025,2,3,{hour},0,0,0,34,0]"
        bodies.append(f'{{"sender_no":1,"area":"A","value":{hour},"created_timestamp":{time},"event_timestamp":{time}}}')
    (lines / "a.txt").write_text("\n".join(bodies))
    live = {"processingTime": "1 second"}
    out = str(tmp_path / "out")
    query = ontime.start_ontime(streams.relay_lines(spark, str(lines), "ontime.temp", "relay-a"), cfg, out, trigger=live)
    late = capture.start_late_capture(
        streams.relay_lines(spark, str(lines), "late.temp", "relay-b"), cfg, f"{out}/late", f"{out}/_late", trigger=live
    )
    for running in (query, late):
        running.processAllAvailable()
        assert running.isActive
        running.stop()
    points = store.read(spark, f"{out}/points", schema=ontime.POINTS).collect()
    assert sorted(r.collection for r in points) == ["tempAvg", "tempMax", "tempMin", "tempSum"]
    assert {r.value for r in points} == {1.0}
    assert store.read(spark, f"{out}/late", schema=capture.LATE_SCHEMA).count() == 2


def test_ontime_job_sets_rejected_rows_aside(spark, odd, tmp_path):
    from tests import brute

    shutil.copytree(odd, tmp_path / "log")
    path = str(tmp_path / "log")
    ontime.ontime_hourly_job(spark, path, flush=True)
    for _ in range(2):
        kept = ontime.quarantine(spark, ontime.runner.job_dir(spark, path, "ontime")).collect()
        want = [(r["log_offset"], r["body"], r["reject_reason"]) for r in brute.judged_log(path) if r["reject_reason"]]
        assert sorted((r.log_offset, r.body, r.reject_reason) for r in kept) == sorted(want)
        ontime.ontime_hourly_job(spark, path)
