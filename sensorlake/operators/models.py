"""Simple, explainable models of sensor behaviour, trained and applied with Spark.

* Forecast: a sensor's level (its mean hourly average over recent days) plus
  its type's hour-of-day profile (how far each hour of the day sits from the
  sensors' levels), learnt over all sensors of the type.
* Anomaly score: distance of a reading from its sensor's sigma-clipped mean,
  in clipped standard deviations.
* Profile clusters: k-means over each sensor's normalised 24-hour profile.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import timecols
from sensorlake.operators import baseline

SERIES = ["sender_no", "sensor_type"]
SENSOR = ["area", "sender_no", "sensor_type"]


def hour_of_day(ts) -> F.Column:
    """UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def hourly_forecast(hourly: DataFrame, history_days: int | None = None, keys=SERIES) -> DataFrame:
    """Forecast hourly averages for the day after each series' last day of data.

    Learns from all history, or from the last ``history_days`` days of each series.
    Returns keys, ``window_start`` (each hour of the forecast day),
    ``forecast_avg``, ``level`` and ``profile``.  ``hourly`` is computed once
    and checkpointed, as levels and profiles each read it.
    """
    keys = list(keys)
    df = hourly.select(*keys, "window_start", "avg_value", timecols.utc_day(F.col("window_start")).alias("_day")).checkpoint()
    last = df.groupBy(*keys).agg(F.max("_day").alias("_last"))
    recent = df.join(last, keys)
    if history_days is not None:
        recent = recent.where(F.col("_day") > F.date_sub(F.col("_last"), history_days))
    level = recent.groupBy(*keys).agg(F.avg("avg_value").alias("level"), F.max("_last").alias("_last"))
    dev = recent.join(level.select(*keys, "level"), keys).select(
        "sensor_type", hour_of_day(F.col("window_start")).alias("_h"), (F.col("avg_value") - F.col("level")).alias("_d")
    )
    profile = dev.groupBy("sensor_type", "_h").agg(F.avg("_d").alias("profile"))
    hours = level.select(*keys, "level", "_last", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    out = hours.join(profile, ["sensor_type", "_h"], "left")
    start = timecols.add_seconds(timecols.day_start(F.date_add(F.col("_last"), 1)), F.col("_h") * 3600)
    profile_or_zero = F.coalesce(F.col("profile"), F.lit(0.0))
    return out.select(
        *keys,
        start.alias("window_start"),
        (F.col("level") + profile_or_zero).alias("forecast_avg"),
        "level",
        profile_or_zero.alias("profile"),
    )


def fit_normal(readings: DataFrame, keys=SENSOR) -> DataFrame:
    """What is normal for each sensor: the clipped mean and deviation of its readings."""
    keys = list(keys)
    return baseline.sigma_clip(readings.select(*keys, "value"), keys).select(*keys, "mean", "std")


def score_readings(readings: DataFrame, model: DataFrame, threshold: float = 3.0, keys=SENSOR) -> DataFrame:
    """Each reading's distance from its sensor's clipped mean, in clipped deviations.

    Readings of sensors that the model has not seen have no score and are not
    anomalies.
    """
    keys = list(keys)
    scored = readings.join(model, keys, "left")
    score = F.when(F.col("std") > 0, F.abs(F.col("value") - F.col("mean")) / F.col("std"))
    return scored.select(
        "log_offset",
        *keys,
        "value",
        "created_timestamp",
        "mean",
        "std",
        score.alias("score"),
        F.coalesce(score > F.lit(threshold), F.col("value") != F.col("mean"), F.lit(False)).alias("is_anomaly"),
    )


def daily_profiles(hourly: DataFrame, keys=SENSOR) -> DataFrame:
    """Each series' mean value per UTC hour of day, z-normalised across its 24 hours.

    Hours without data are set to the series mean (0 after normalising).
    """
    keys = list(keys)
    per_hour = hourly.groupBy(*keys, hour_of_day(F.col("window_start")).alias("_h")).agg(
        (F.sum("sum_value") / F.sum("n")).alias("_v")
    )
    stats_w = Window.partitionBy(*keys)
    per_hour = per_hour.select(
        *keys, "_h", "_v", F.avg("_v").over(stats_w).alias("_m"), F.stddev_pop("_v").over(stats_w).alias("_s")
    )
    z = F.when(F.col("_s") > 0, (F.col("_v") - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0))
    per_hour = per_hour.withColumn("_z", z)
    full = per_hour.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_h", "_z"))).alias("_p"))
    vec = F.array(*[F.coalesce(F.col("_p")[F.lit(h)], F.lit(0.0)) for h in range(24)])
    return full.select(*keys, vec.alias("profile"))


def profile_clusters(hourly: DataFrame, k: int = 4, seed: int = 7, keys=SENSOR) -> DataFrame:
    """Cluster series by the shape of their daily profile (k-means, Euclidean).

    The profiles are checkpointed: training reads them several times, and the
    trained model once more.
    """
    keys = list(keys)
    profiles = daily_profiles(hourly, keys).checkpoint().withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    out = model.transform(profiles)
    return out.select(*keys, F.col("cluster").cast("int").alias("cluster"), "profile")
