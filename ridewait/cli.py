"""Run one job from the command line and store or show its result.

    python -m ridewait typical_day_job /data/tables --out /data/out/typical
    spark-submit ridewait/cli.py live_view_job /data/tables --show 20

The session comes from ``create_session`` (UTC, adaptive execution); the
launcher supplies the master and ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from ridewait.jobs import archive, feed, landing, live, trips
from ridewait.session import create_session

MODULES = (archive, feed, trips, live, landing)


def available_jobs() -> dict[str, Callable]:
    """Every public job function of (spark, data_dir) in the job modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and store or show its result."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="ridewait", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder with ride_log, feed_records and taxi_trips tables")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    spark = create_session(f"ridewait-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
