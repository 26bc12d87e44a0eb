"""Domains and defaults shared by every job.

These are the values a message must carry to be accepted, and the defaults
that the deployed pipeline runs with.  Jobs take them as parameters; the
constants below are only the defaults.
"""

# Sensor areas a reading may name.
AREAS = ("A", "B", "C", "D")

# Sensor types, as they appear in routing keys and store collection names.
SENSOR_TYPES = ("temp", "hum", "ups", "aqi")

# Lanes: the first word of a routing key.
LANES = ("ontime", "late")

# Statistics stored per sensor and hour, in store order; the collection of a
# statistic is the sensor type followed by the capitalised statistic (tempMax).
STATS = ("max", "min", "sum", "avg")

# Reasons a log row can be rejected for, in the order they are checked.
REJECT_REASONS = (
    "bad_type",
    "malformed_json",
    "bad_sender",
    "bad_area",
    "bad_value",
    "bad_timestamp",
)

# Expected value ranges per sensor type (inclusive), used for alerts only.
EXPECTED_RANGES = {
    "temp": (18.3, 29.4),
    "hum": (0.37, 0.62),
    "ups": (0.82, 1.0),
    "aqi": (0.0, 115.0),
}

# Exchange the sensors publish to.
SENSOR_EXCHANGE = "all_sensors"

# Zone assumed for a producer clock when its area has none configured.
DEFAULT_ZONE = "UTC"

# Seconds between readings assumed for a sensor missing from the registry.
DEFAULT_INTERVAL_S = 900

# Watermark delay of the streaming on-time job.
ONTIME_WATERMARK = "4 hours"

# Collection the raw archive writes to by default.
RAW_COLLECTION = "rawPoints"

# Queues that carry on-time readings, and the routing key of their lines.
ONTIME_QUEUES = {
    "ontime_temperature": "ontime.temp",
    "ontime_humidity": "ontime.hum",
    "ontime_ups_battery": "ontime.ups",
    "ontime_air_quality_index": "ontime.aqi",
}
