"""Run one named query or job from the command line.

    python -m sensorlake.cli hourly_sensor_stats /data/telemetry --show 20
    python -m sensorlake.cli daily_rollup_job /data/telemetry --out /data/out/daily
    python -m sensorlake.cli --list

SOURCE is the folder holding the input tables.  Without ``--out`` the first
rows are shown; with it the result is written as parquet to a folder that
must not exist yet (nothing is overwritten).  On a cluster use
``spark-submit`` with the usual options; ``spark.checkpoint.dir`` must name a
shared folder.
"""

from __future__ import annotations

import argparse

from sensorlake.plans import approx, devices, faults, feeds, history, jobs, models, producers, quality, readings, relay, sensors, series, stats
from sensorlake.session import build_session
from sensorlake.streaming import arrival, capture, last_value, ontime, relayed
from sensorlake.streaming import feeds as stream_feeds

MODULES = (
    readings, stats, jobs, feeds, devices, series, quality, sensors, faults, approx, models, relay, history, producers,
    ontime, relayed, capture, stream_feeds, last_value, arrival,
)
HIDDEN = {"registry_intervals", "late_inclusive_stats", "daily_stats", "judged_log", "readings", "point_history_read"}


def catalog() -> dict:
    """Every public function of the query modules that takes (spark, source)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in HIDDEN or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code and code.co_varnames[:2] == ("spark", "source"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorlake", description="Run a sensorlake query or job.")
    parser.add_argument("name", nargs="?", help="query or job name")
    parser.add_argument("source", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the available names")
    args = parser.parse_args(argv)
    queries = catalog()
    if args.list or not args.name:
        print("\n".join(sorted(queries)))
        return
    if args.name not in queries or not args.source:
        parser.error(f"unknown query {args.name!r} or missing source; see --list")
    spark = build_session(f"sensorlake-{args.name}", master=args.master)
    df = queries[args.name](spark, args.source)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
