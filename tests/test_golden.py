"""A hand-computed case: seven wire lines and the statistics they must give."""

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.operators import aggregate, decode
from sensorlake.streaming import capture

# Made-up wire lines: routing key and body, as a relay delivers them.
LINES = [
    ("ontime.temp", '{"sender_no":0,"area":"A","value":20.0,"created_timestamp":[2024,1,1,10,0,0,0,1,0],"event_timestamp":[2024,1,1,10,0,0,0,1,0]}'),
    ("ontime.temp", '{"sender_no":0,"area":"A","value":22.0,"created_timestamp":[2024,1,1,10,15,0,0,1,0],"event_timestamp":[2024,1,1,10,15,0,0,1,0]}'),
    ("ontime.aqi", '{"sender_no":3,"area":"A","value":25,"created_timestamp":[2024,1,1,10,20,0,0,1,0],"event_timestamp":[2024,1,1,10,20,0,0,1,0]}'),
    ("ontime.temp", '{"sender_no":0,"area":"B","value":30.0,"created_timestamp":[2024,1,1,10,59,59,0,1,0],"event_timestamp":[2024,1,1,10,59,59,0,1,0]}'),
    ("ontime.temp", '{"sender_no":0,"area":"A","value":18.0,"created_timestamp":[2024,1,1,11,0,0,0,1,0],"event_timestamp":[2024,1,1,11,0,0,0,1,0]}'),
    ("late.temp", '{"sender_no":0,"area":"A","value":99.0,"created_timestamp":[2024,1,1,10,30,0,0,1,0],"event_timestamp":[2024,1,1,11,15,0,0,1,0]}'),
    ("late.temp", '{"sender_no":0,"area":"A","value":77.0,"created_timestamp":[2024,1,1,11,30,0,0,1,0],"event_timestamp":[2024,1,1,11,30,0,0,1,0]}'),
]
T10, T11 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)


def _judged(spark):
    rows = [(i, "relay-a", "all_sensors", k, b, dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)) for i, (k, b) in enumerate(LINES)]
    msgs = spark.createDataFrame(rows, "log_offset long, feed string, exchange string, routing_key string, body string, received_at timestamp")
    cfg = spark.createDataFrame([("relay-a", "A", "h", 1, "UTC")], "feed string, area string, host string, port int, source_zone string")
    return decode.judge_messages(msgs, cfg)


def test_hourly_table(spark):
    ontime = decode.valid(_judged(spark)).where(F.col("lane") == "ontime")
    got = {(r.sender_no, r.sensor_type, r.window_start): (r.max_value, r.min_value, r.sum_value, r.avg_value, r.n)
           for r in aggregate.window_stats(ontime).collect()}
    assert got == {
        (0, "temp", T10): (30.0, 20.0, 72.0, 24.0, 3),
        (0, "temp", T11): (18.0, 18.0, 18.0, 18.0, 1),
        (3, "aqi", T10): (25.0, 25.0, 25.0, 25.0, 1),
    }
    by_area = {(r.area, r.window_start): (r.sum_value, r.n) for r in
               aggregate.window_stats(ontime, keys=("area", "sender_no", "sensor_type")).where("sensor_type = 'temp'").collect()}
    assert by_area[("A", T10)] == (42.0, 2) and by_area[("B", T10)] == (30.0, 1)


def test_points_and_daily(spark):
    ontime = decode.valid(_judged(spark)).where(F.col("lane") == "ontime")
    hourly = aggregate.window_stats(ontime)
    stamps = sorted({r.timestamp for r in aggregate.to_points(hourly).where("collection = 'tempMax'").collect()})
    assert stamps == [T11, dt.datetime(2024, 1, 1, 12)]
    daily = aggregate.daily_rollup(hourly).where("sensor_type = 'temp'").first()
    assert daily.avg_value == 22.5 and daily.n == 4


def test_late_rows(spark):
    late = {r.value: r for r in capture.late_rows(_judged(spark)).collect()}
    assert set(late) == {99.0, 77.0}
    assert late[99.0].created_timestamp == dt.datetime(2024, 1, 1, 10, 30)
    assert late[99.0].event_timestamp == dt.datetime(2024, 1, 1, 11, 15)
    assert late[77.0].collection == "lateTemp"
