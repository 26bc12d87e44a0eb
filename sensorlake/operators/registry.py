"""Readings with the registration that their sensor had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SENSOR = ("area", "sender_no", "sensor_type")


def registration_spans(registry: DataFrame) -> DataFrame:
    """Each registration with ``until``, when the sensor's next one takes over (null for the last).

    Of registrations made at the same time the one with the greatest
    ``sensor_id`` counts, so the spans of a sensor never overlap.
    """
    entry = F.struct("sensor_id", "label", "retired_at")
    latest = registry.groupBy(*SENSOR, "registered_at").agg(F.max_by(entry, "sensor_id").alias("entry"))
    following = Window.partitionBy(*SENSOR).orderBy("registered_at")
    return latest.select(*SENSOR, "registered_at", "entry.*", F.lead("registered_at").over(following).alias("until"))


def as_registered(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with ``sensor_id``, ``label`` and ``status`` of the latest registration not after their measurement.

    The status is ``retired`` from the registration's retirement on,
    ``active`` before, and ``unregistered`` without a registration.

    Spans of one sensor do not overlap, so this is an equality join with a
    range check that matches each reading at most once: no row is added or
    lost.  A busy sensor's readings may be split over tasks, as all of them
    need the same few spans.
    """
    spans = registration_spans(registry).withColumnsRenamed({name: f"_{name}" for name in SENSOR})
    measured = F.col("created_timestamp")
    same = [F.col(name) == F.col(f"_{name}") for name in SENSOR]
    during = (measured >= F.col("registered_at")) & (F.col("until").isNull() | (measured < F.col("until")))
    status = (
        F.when(F.col("sensor_id").isNull(), "unregistered").when(F.col("retired_at") <= measured, "retired").otherwise("active")
    )
    joined = readings.join(spans, [*same, during], "left").withColumn("status", status)
    return joined.drop(*(f"_{name}" for name in SENSOR), "registered_at", "retired_at", "until")
