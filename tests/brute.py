"""Plain-Python statements of the rules, giving the tests their expected results.

They read the parquet tables with pyarrow and apply each rule row by row, with
no Spark involved, so a Spark plan and its expected result cannot share a mistake.
"""

from __future__ import annotations

import re
import datetime as dt
import json
import math
import zoneinfo

import pyarrow.parquet as pq

AREAS = {"A", "B", "C", "D"}
KEYS = {f"{lane}.{t}" for lane in ("ontime", "late") for t in ("temp", "hum", "ups", "aqi")}
UTC = dt.timezone.utc


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


_TOKENS = re.compile(r"""("(?:[^"\\]|\\.)*")|('(?:[^'\\]|\\.)*')|([^"']+)""")


def _requote(body: str) -> str | None:
    """JSON text with each single-quoted string rewritten in double quotes, or None if quotes do not pair."""
    out, pos = [], 0
    for m in _TOKENS.finditer(body):
        if m.start() != pos:
            return None
        dq, sq, other = m.groups()
        if sq is not None:
            inner = sq[1:-1].replace("\\'", "'").replace('"', '\\"')
            out.append('"' + inner + '"')
        else:
            out.append(dq if dq is not None else other)
        pos = m.end()
    return "".join(out) if pos == len(body) else None


def load_object(body: str):
    """The body as a dict when it is one JSON object (single-quoted strings accepted), else None."""
    text = _requote(body)
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def number(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        v = float(x)
    elif isinstance(x, str):
        try:
            v = float(x.strip())
        except ValueError:
            return None
    else:
        return None
    if math.isnan(v) or math.isinf(v):
        return None
    return v


def sender(x):
    v = number(x)
    if v is None or not (-(2**31) <= int(v) < 2**31):
        return None
    return int(v)


def wall(a):
    if not isinstance(a, list) or len(a) < 6:
        return None
    six = a[:6]
    if any(isinstance(x, bool) or not isinstance(x, int) for x in six):
        return None
    try:
        return dt.datetime(*six)
    except (ValueError, OverflowError):
        return None


def to_utc(wall_clock, zone):
    if wall_clock is None:
        return None
    return wall_clock.replace(tzinfo=zoneinfo.ZoneInfo(zone)).astimezone(UTC).replace(tzinfo=None)


def zones(folder: str) -> dict:
    return {r["area"]: r["source_zone"] for r in table(folder, "feed_config") if r["area"] is not None}


def judge(row: dict, zone_of: dict) -> dict:
    """One log row judged by the validation rules, as a dict of the output columns."""
    out = {"log_offset": row["log_offset"], "lane": None, "sensor_type": None, "sender_no": None, "area": None,
           "value": None, "created_timestamp": None, "event_timestamp": None, "reject_reason": None}
    rk, body = row["routing_key"], row["body"]
    if rk not in KEYS:
        out["reject_reason"] = "bad_type"
        return out
    obj = load_object(body)
    if obj is None:
        out["reject_reason"] = "malformed_json"
        return out
    s = sender(obj.get("sender_no"))
    if s is None:
        out["reject_reason"] = "bad_sender"
        return out
    area = obj.get("area")
    if not isinstance(area, str) or area not in AREAS:
        out["reject_reason"] = "bad_area"
        return out
    v = number(obj.get("value"))
    if v is None:
        out["reject_reason"] = "bad_value"
        return out
    zone = zone_of.get(area) or "UTC"
    c = to_utc(wall(obj.get("created_timestamp")), zone)
    e = to_utc(wall(obj.get("event_timestamp")), zone)
    if c is None or e is None:
        out["reject_reason"] = "bad_timestamp"
        return out
    lane, t = rk.split(".")
    out.update(lane=lane, sensor_type=t, sender_no=s, area=area, value=v, created_timestamp=c, event_timestamp=e)
    return out


def judged_log(folder: str) -> list[dict]:
    """Every log row judged, with the message columns kept."""
    zone_of = zones(folder)
    rows = []
    for r in table(folder, "wire_messages"):
        j = judge(r, zone_of)
        j.update(feed=r["feed"], routing_key=r["routing_key"], body=r["body"], received_at=naive(r["received_at"]),
                 exchange=r["exchange"])
        rows.append(j)
    return rows


def valid_readings(folder: str) -> list[dict]:
    return [r for r in judged_log(folder) if r["reject_reason"] is None]


def naive(ts: dt.datetime | None) -> dt.datetime | None:
    """A timestamp as naive UTC, the form Spark returns under a UTC session."""
    if ts is None or ts.tzinfo is None:
        return ts
    return ts.astimezone(UTC).replace(tzinfo=None)


def hour(ts: dt.datetime) -> dt.datetime:
    return naive(ts).replace(minute=0, second=0, microsecond=0)


def topic_match(pattern: str, key: str) -> bool:
    """Word-by-word topic matching: '*' is one word, '#' zero or more."""
    p, k = pattern.split("."), key.split(".")

    def go(i, j):
        if i == len(p):
            return j == len(k)
        if p[i] == "#":
            return any(go(i + 1, jj) for jj in range(j, len(k) + 1))
        if j == len(k):
            return False
        return (p[i] == "*" or p[i] == k[j]) and go(i + 1, j + 1)

    return go(0, 0)
