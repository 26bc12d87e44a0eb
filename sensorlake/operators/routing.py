"""Broker routing restated as joins between messages and bindings.

A topic pattern is split into words at '.'; ``*`` matches exactly one word and
``#`` zero or more.  Each pattern becomes an anchored regular expression over
the key with a '.' put in front of it, so every key word is preceded by a dot:
a literal word becomes ``\\.word``, ``*`` becomes ``\\.[^.]*`` and ``#`` becomes
``(\\.[^.]*)*``.

Patterns are matched against the *distinct* routing keys only, which yields a
routing table (key to queue) that the log then meets in an equi-join on
``(exchange, routing_key)``.  A few keys carry most of the traffic, so a shuffle
of the log by key would send much of it to one task.  The routes of the busiest
keys, a bounded number, are therefore broadcast.  Only messages with rarer keys
are shuffled, and none of those keys has many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import wire

# Routing keys whose routes are broadcast, the busiest first.
BROADCAST_KEYS = 10_000


def topic_regex(binding_key: Column) -> Column:
    """Anchored regular expression equivalent to a topic binding pattern."""
    words = wire.key_words(binding_key)
    pieces = F.transform(
        words,
        lambda w: F.when(w == "*", F.lit(r"\.[^.]*"))
        .when(w == "#", F.lit(r"(\.[^.]*)*"))
        .otherwise(F.concat(F.lit(r"\.\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))),
    )
    return F.concat(F.lit("^"), F.array_join(pieces, ""), F.lit(r"\z"))


def topic_matches(routing_key: Column, regex: Column) -> Column:
    """True when a key's words are covered exactly by the pattern behind ``regex``."""
    return F.regexp_like(F.concat(F.lit("."), routing_key), regex)


def _topic_patterns(bindings: DataFrame) -> DataFrame:
    topic = bindings.where(F.col("exchange_type") == "topic")
    return topic.select(F.col("exchange").alias("_bx"), "queue", topic_regex(F.col("binding_key")).alias("_re")).distinct()


def _accepts(keys: DataFrame, topic: DataFrame) -> Column:
    return (keys["exchange"] == topic["_bx"]) & topic_matches(keys["routing_key"], topic["_re"])


def topic_routes(keys: DataFrame, bindings: DataFrame) -> DataFrame:
    """``keys`` with each ``queue`` that a topic binding routes them to.

    ``keys`` holds distinct rows with an ``exchange`` and a ``routing_key``.  A
    queue appears once per row however many of its bindings match.
    """
    topic = _topic_patterns(bindings)
    return keys.join(topic, _accepts(keys, topic)).select(*(keys[c] for c in keys.columns), "queue").distinct()


def route_topic(messages: DataFrame, bindings: DataFrame, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Every message joined to each queue whose topic binding on its exchange matches.

    Messages with one of the ``broadcast_keys`` busiest keys stay in the tasks
    that read them; the others meet their routes in a shuffle.
    """
    key = ["exchange", "routing_key"]
    counts = messages.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    busy = counts.orderBy(F.desc("_n"), *key).limit(broadcast_keys).select(*key)
    rare = messages.join(F.broadcast(busy), key, "left_anti")
    routed = messages.join(F.broadcast(topic_routes(busy, bindings)), key)
    return routed.unionByName(rare.join(topic_routes(rare.select(*key).distinct(), bindings), key))


def unrouted(keys: DataFrame, bindings: DataFrame) -> DataFrame:
    """The rows of ``keys`` that no topic binding of their exchange accepts."""
    topic = _topic_patterns(bindings)
    return keys.join(topic, _accepts(keys, topic), "left_anti")


def route_direct(messages: DataFrame, bindings: DataFrame, exchange: str) -> DataFrame:
    """Messages published to a direct exchange, joined to queues bound with an equal key."""
    direct = (
        bindings.where((F.col("exchange") == exchange) & (F.col("exchange_type") == "direct"))
        .select(F.col("binding_key").alias("routing_key"), "queue")
        .distinct()
    )
    return messages.join(direct, "routing_key")


def route_fanout(messages: DataFrame, bindings: DataFrame, exchange: str) -> DataFrame:
    """Messages published to a fanout or headers exchange, joined to every bound queue.

    The exchange's queues are gathered into one array row (a global aggregate
    yields exactly one row, so broadcasting it is safe) and each message is
    expanded over that array; binding keys play no part.
    """
    queues = bindings.where(
        (F.col("exchange") == exchange) & F.col("exchange_type").isin("fanout", "headers")
    ).agg(F.array_sort(F.collect_set("queue")).alias("_queues"))
    tagged = messages.withColumn("_fan", F.lit(1))
    joined = tagged.join(F.broadcast(queues.withColumn("_fan", F.lit(1))), "_fan")
    return joined.select(*messages.columns, F.explode("_queues").alias("queue"))
