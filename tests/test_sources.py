"""Stream sources: relayed text lines decode like the log.  Stored tables merge new rows by key."""

import os
import tempfile

from pyspark.sql import functions as F

from sensorlake.operators import aggregate, decode
from sensorlake.sources import store, streams, tables


def test_relay_lines_stream(spark, small):
    folder = tempfile.mkdtemp(prefix="lines-")
    # Made-up relayed lines: two readings, one truncated line and one empty line.
    lines = [
        '{"sender_no":1,"area":"A","value":21.5,"created_timestamp":[2025,2,3,10,0,0,0,34,0],"event_timestamp":[2025,2,3,10,0,0,0,34,0]}',
        "{'sender_no': 2, 'area': 'B', 'value': 19.0, 'created_timestamp': [2025, 2, 3, 10, 5, 0, 0, 34, 0], 'event_timestamp': [2025, 2, 3, 10, 5, 0, 0, 34, 0]}",
        '{"sender_no":3,"area":"C","val',
        "",
    ]
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    msgs = streams.relay_lines(spark, folder, "ontime.temp", "relay-a")
    judged = decode.judge_messages(msgs, tables.feed_config(spark, small))
    out = os.path.join(tempfile.mkdtemp(prefix="lines-out-"), "t")
    q = (judged.select("routing_key", "body", "reject_reason", "sender_no", "value").writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", out + "_ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(((r.sender_no, r.reject_reason) for r in spark.read.parquet(out).collect()), key=repr)
    assert got == sorted([(1, None), (2, None), (None, "malformed_json"), (None, "malformed_json")], key=repr)


def test_merge_of_checkpointed_statistics(spark, tmp_path):
    """Rows of the same key are replaced, others of the partition and other partitions stay."""
    path = str(tmp_path / "table")

    def merge(*rows):
        values = spark.createDataFrame(rows, "sensor int, day int, value double")
        hours = aggregate.with_avg(values.groupBy("sensor", "day").agg(*aggregate.stat_aggs()))
        # A join and a filter, as when only changed rows are merged.
        changed = hours.join(spark.range(9).select(F.col("id").cast("int").alias("sensor")), "sensor", "left").where("n > 0").checkpoint()
        store.merge(changed.select(*reversed(changed.columns)), path, ["day"], ["sensor", "day"], changed.schema)
        return {(r.sensor, r.day): (r.avg_value, r.n) for r in store.read(spark, path, changed.schema).collect()}

    merge((1, 1, 2.0), (2, 1, 3.0), (1, 2, 4.0))
    for _ in range(2):
        assert merge((1, 1, 5.0), (1, 1, 7.0), (3, 1, 1.0)) == {(1, 1): (6.0, 2), (3, 1): (1.0, 1), (2, 1): (3.0, 1), (1, 2): (4.0, 1)}
