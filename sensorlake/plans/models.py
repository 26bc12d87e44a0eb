"""Models of sensor behaviour: drop counts, forecasts, anomaly scores and profile clusters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.operators import models, watermark
from sensorlake.plans import stats
from sensorlake.plans.common import ontime_readings
from sensorlake.plans.judged_sql import with_readings
from sensorlake.plans.sensors import sigma_baseline_ctes
from sensorlake.session import checkpoint_root
from sensorlake.sources import tables


# On-time rows an hourly window job with a 4-hour watermark drops, per arrival hour (DuckDB).
WATERMARK_DROP_COUNT_SQL = with_readings("""
, r AS (
    SELECT date_trunc('hour', timezone('UTC', received_at)) AS batch_start, created_timestamp
    FROM valid_readings WHERE lane = 'ontime'
), b AS (SELECT batch_start, max(created_timestamp) AS mx FROM r GROUP BY 1),
w AS (
    SELECT batch_start,
           max(mx) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 4 HOUR AS watermark
    FROM b
)
SELECT r.batch_start, count(*) AS n_rows,
       count(*) FILTER (WHERE w.watermark IS NOT NULL
                          AND date_trunc('hour', r.created_timestamp) + INTERVAL 1 HOUR <= w.watermark) AS n_dropped,
       w.watermark
FROM r JOIN w USING (batch_start)
GROUP BY r.batch_start, w.watermark
""")


# Next-day hourly forecast per sensor: level over all its days plus the type's hour profile (DuckDB).
VALUE_FORECAST_SQL = with_readings("""
, h AS (
    SELECT sender_no, sensor_type, date_trunc('hour', created_timestamp) AS ws, sum(value) / count(*) AS av
    FROM valid_readings WHERE lane = 'ontime' GROUP BY 1, 2, 3
), d AS (SELECT *, CAST(ws AS DATE) AS day FROM h),
l AS (SELECT sender_no, sensor_type, max(day) AS last FROM d GROUP BY 1, 2),
rec AS (SELECT d.*, l.last FROM d JOIN l USING (sender_no, sensor_type)),
lvl AS (SELECT sender_no, sensor_type, avg(av) AS level, max(last) AS last FROM rec GROUP BY 1, 2),
dev AS (
    SELECT rec.sensor_type, hour(rec.ws) AS hh, rec.av - lvl.level AS dv
    FROM rec JOIN lvl USING (sender_no, sensor_type)
), prof AS (SELECT sensor_type, hh, avg(dv) AS profile FROM dev GROUP BY 1, 2)
SELECT lvl.sender_no, lvl.sensor_type,
       CAST(lvl.last + INTERVAL 1 DAY AS TIMESTAMP) + to_hours(CAST(g.hh AS INTEGER)) AS window_start,
       lvl.level + coalesce(p.profile, 0) AS forecast_avg, lvl.level, coalesce(p.profile, 0) AS profile
FROM lvl CROSS JOIN range(24) g(hh)
LEFT JOIN prof p ON p.sensor_type = lvl.sensor_type AND p.hh = g.hh
""")


# On-time readings of the last arrival day scored against their sensor's clipped baseline of the days before (DuckDB).
_LAST_DAY = "(SELECT date_trunc('day', max(timezone('UTC', received_at))) FROM wire_messages)"
READING_ANOMALY_MODEL_SQL = with_readings(sigma_baseline_ctes(where=f"timezone('UTC', received_at) < {_LAST_DAY}") + f"""
, s AS (
    SELECT r.log_offset, r.area, r.sender_no, r.sensor_type, r.value, r.created_timestamp, b.mean, b.std,
           CASE WHEN b.std > 0 THEN abs(r.value - b.mean) / b.std END AS score
    FROM valid_readings r LEFT JOIN baseline b USING (area, sender_no, sensor_type)
    WHERE r.lane = 'ontime' AND timezone('UTC', r.received_at) >= {_LAST_DAY}
)
SELECT *, coalesce(score > 3.0, value <> mean, FALSE) AS is_anomaly FROM s
""")


def watermark_drop_count(spark: SparkSession, source: str, delay: str = config.ONTIME_WATERMARK) -> DataFrame:
    """On-time readings an hourly event-time window job would drop behind its watermark, per arrival hour."""
    return watermark.watermark_drops(ontime_readings(spark, source), delay=delay)


def value_forecast(spark: SparkSession, source: str, history_days: int | None = None) -> DataFrame:
    """Forecast each sensor's hourly averages for the day after its last full day of data."""
    return models.hourly_forecast(stats.hourly_sensor_stats(spark, source), history_days=history_days)


def reading_anomaly_model(
    spark: SparkSession, source: str, threshold: float = 3.0, since: datetime | None = None
) -> DataFrame:
    """Learn each sensor's normal values from older on-time readings and score the new ones.

    Readings that arrived before ``since`` train the model and the others are
    scored.  By default the last UTC day on which messages arrived is new.
    """
    checkpoint_root(spark)
    readings = ontime_readings(spark, source)
    if since is None:
        last = tables.read_table(spark, source, "wire_messages").agg(F.max("received_at").alias("at"))
        since = last.select(F.date_trunc("day", "at")).first()[0]
    model = models.fit_normal(readings.where(F.col("received_at") < F.lit(since)))
    return models.score_readings(readings.where(F.col("received_at") >= F.lit(since)), model, threshold=threshold)


def sensor_profile_clusters(spark: SparkSession, source: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group sensors by the shape of their daily value profile with k-means."""
    return models.profile_clusters(stats.area_hourly_stats(spark, source), k=k, seed=seed)
