"""Routing by topic, direct and fanout bindings against word-by-word matching."""

import collections

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import routing
from sensorlake.plans import feeds
from tests import brute

CASES = [
    ("late.*", ["late.temp"]),
    ("late.#", ["late", "late.temp", "late.temp.A"]),
    ("#.temp", ["late.temp", "ontime.temp"]),
    ("#", ["late", "late.temp", "late.temp.A", "ontime.temp", "lateXtemp", ""]),
    ("*", ["late", "lateXtemp", ""]),
    ("late.temp", ["late.temp"]),
]
KEYS = ["late", "late.temp", "late.temp.A", "ontime.temp", "lateXtemp", ""]


@pytest.mark.parametrize("pattern,matches", CASES)
def test_topic_patterns(spark, pattern, matches):
    df = spark.createDataFrame([(k,) for k in KEYS], "routing_key string")
    hit = df.where(routing.topic_matches(F.col("routing_key"), routing.topic_regex(F.lit(pattern))))
    assert sorted(r.routing_key for r in hit.collect()) == sorted(matches)
    assert sorted(matches) == sorted(k for k in KEYS if brute.topic_match(pattern, k))


def _expected_topic(folder):
    binds = [b for b in brute.table(folder, "bindings") if b["exchange_type"] == "topic"]
    out = collections.Counter()
    for m in brute.table(folder, "wire_messages"):
        queues = {b["queue"] for b in binds if b["exchange"] == m["exchange"] and brute.topic_match(b["binding_key"], m["routing_key"])}
        for q in queues:
            out[(m["log_offset"], m["routing_key"], q)] += 1
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_route_topic(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = collections.Counter(tuple(r) for r in feeds.route_topic(spark, path).collect())
    assert got == _expected_topic(path)


@pytest.mark.parametrize("broadcast_keys", [0, 1, 3])
def test_busy_and_rare_keys_route_alike(spark, small, broadcast_keys):
    log, bindings = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("wire_messages", "bindings"))
    routed = routing.route_topic(log, bindings, broadcast_keys).select("log_offset", "routing_key", "queue")
    assert collections.Counter(tuple(r) for r in routed.collect()) == _expected_topic(small)


def test_busy_keys_are_not_gathered(spark):
    """Messages of one key stay spread over the tasks that read them."""
    log = spark.range(0, 8000, 1, 8).selectExpr("id AS log_offset", "'x' AS exchange", "'late.temp' AS routing_key")
    bindings = spark.createDataFrame([("x", "topic", "late.*", "q")], "exchange string, exchange_type string, binding_key string, queue string")
    sizes = routing.route_topic(log, bindings).groupBy(F.spark_partition_id()).count().collect()
    assert sorted(r["count"] for r in sizes) == [1000] * 8


def test_unrouted_and_depth(spark, small):
    routed_offsets = {k[0] for k in _expected_topic(small)}
    log = brute.table(small, "wire_messages")
    lost = collections.Counter((m["exchange"], m["routing_key"]) for m in log if m["log_offset"] not in routed_offsets)
    got = {(r.exchange, r.routing_key): r.n_rows for r in feeds.unrouted_messages(spark, small).collect()}
    assert got == dict(lost)
    depth = feeds.queue_hourly_depth(spark, small)
    assert depth.agg(F.sum("n")).first()[0] == sum(_expected_topic(small).values())


def test_direct_and_fanout(spark, small):
    binds = brute.table(small, "bindings")
    log = brute.table(small, "wire_messages")
    direct = {(b["binding_key"], b["queue"]) for b in binds if b["exchange"] == "direct_sensors" and b["exchange_type"] == "direct"}
    want = collections.Counter((m["log_offset"], m["routing_key"], q) for m in log for k, q in direct if k == m["routing_key"])
    assert collections.Counter(tuple(r) for r in feeds.route_direct(spark, small).collect()) == want
    fan = {b["queue"] for b in binds if b["exchange"] == "broadcast" and b["exchange_type"] in ("fanout", "headers")}
    out = feeds.route_fanout(spark, small)
    assert out.count() == len(log) * len(fan)


def test_feeds_and_keys(spark, small):
    log = brute.table(small, "wire_messages")
    assert feeds.select_feed(spark, small).count() == sum(m["routing_key"] == "ontime.temp" for m in log)
    area_feeds = {c["feed"] for c in brute.table(small, "feed_config") if c["area"] is not None}
    assert feeds.merge_feeds(spark, small).count() == sum(m["feed"] in area_feeds for m in log)
    parts = {r.routing_key: r for r in feeds.routing_key_parts(spark, small).collect()}
    counts = collections.Counter(m["routing_key"] for m in log)
    assert {k: r.n_rows for k, r in parts.items()} == dict(counts)
    for k, r in parts.items():
        words = k.split(".")
        assert (r.lane, r.sensor_type, r.n_words) == (words[0], words[1] if len(words) > 1 else None, len(words))


def test_publish_messages_rerun(spark, small):
    first = feeds.publish_messages(spark, small).count()
    assert feeds.publish_messages(spark, small).count() == first == sum(_expected_topic(small).values())


def test_words_and_queues_are_taken_literally(spark):
    from pyspark.sql import functions as F

    from sensorlake.operators import routing

    rows = [(r"a\E.b", r"a\E.b", True), (r"a\E.*", r"a\E.c", True), (r"a\E.b", "a.b", False), ("a.b", "a.b\n", False), ("a.+", "a.aa", False)]
    got = spark.createDataFrame(rows, "binding string, key string, want boolean")
    got = got.select("want", routing.topic_matches(F.col("key"), routing.topic_regex(F.col("binding"))).alias("got"))
    assert all(r.want == r.got for r in got.collect())


def test_a_busy_queue_is_written_by_several_tasks(spark, tmp_path):
    source = str(tmp_path)
    log = spark.range(0, 40000, 1, 8).selectExpr(
        "id AS log_offset", "'f' AS feed", "'x' AS exchange", "'late.temp' AS routing_key", "sha2(string(id), 256) AS body", "timestamp_seconds(id) AS received_at"
    )
    log.write.parquet(f"{source}/wire_messages.parquet")
    bindings = spark.createDataFrame([("x", "topic", "late.*", "q")], "exchange string, exchange_type string, binding_key string, queue string")
    bindings.write.parquet(f"{source}/bindings.parquet")
    # Small limits, so that a small log counts as large.
    limits = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300kb", "spark.sql.files.maxPartitionBytes": "400kb", "spark.sql.files.openCostInBytes": "0"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        published = feeds.publish_messages(spark, source)
        assert published.count() == published.select("log_offset").distinct().count() == 40000
        sizes = published.groupBy(F.input_file_name()).count().collect()
        assert max(r["count"] for r in sizes) < 20000
    finally:
        for name in limits:
            spark.conf.unset(name)
