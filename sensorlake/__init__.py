"""sensorlake: sensor telemetry analytics on Apache Spark.

Readings arrive as JSON text lines relayed from a message broker, keyed by a
routing key ``<lane>.<type>``.  The package decodes and validates them, routes
them to queues, sets late readings aside, computes hourly and daily statistics
per sensor and stores them as time-series points for dashboards.  Every
transformation is a DataFrame function built from Spark's own expressions, so
the same code runs as a batch backfill and inside Structured Streaming.
"""

__version__ = "0.1.0"
