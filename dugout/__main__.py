"""Run one job from the command line.

    python -m dugout <job> <tables_dir> [--show N] [--write PATH]
    spark-submit --py-files dugout.zip -m dugout team_season_report /data/tables --write /data/out/standings

``<job>`` is any job of :mod:`dugout.plans.jobs` or :mod:`dugout.plans.publish` taking ``(spark, tables_dir)``.
Without ``--write`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dugout.plans import jobs, publish
from dugout.session import build_session


def available_jobs() -> dict:
    return {name: fn for module in (jobs, publish) for name, fn in vars(module).items()
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
            and name not in ("raw_table", "feed_tables", "graph")}


def main(argv: list[str] | None = None) -> int:
    all_jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m dugout", description="Run one baseball analytics job.")
    parser.add_argument("job", choices=sorted(all_jobs))
    parser.add_argument("tables_dir", help="folder with roster_loads.parquet and the landed *_feed.parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--build", help="folder of model builds to read dashboards, checks and exports from")
    args = parser.parse_args(argv)
    reads_build = "build" in inspect.signature(all_jobs[args.job]).parameters
    if args.build and not reads_build:
        parser.error(f"{args.job} does not read a build")
    spark = build_session(f"dugout-{args.job}")
    df = all_jobs[args.job](spark, args.tables_dir, **({"build": args.build} if args.build else {}))
    if args.write:
        df.write.mode("errorifexists").parquet(args.write)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
