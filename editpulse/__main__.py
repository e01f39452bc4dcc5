"""Command line: run one query or job over a folder of input tables.

    python -m editpulse list
    python -m editpulse run article_monthly_counts /data/tables --out /data/out/monthly
    python -m editpulse run latest_flags /data/tables --show 5
    python -m editpulse run live_burst_monitor /data/tables --root /shared/live

Read-only queries come from ``editpulse.plans.batch``, table and stream jobs
from ``editpulse.plans.jobs``. Results are written as Parquet to ``--out`` or
printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from editpulse.plans import batch, jobs
from editpulse.session import build_session

_HELPERS = {"table_path", "edit_log_lines", "edit_log_update_lines", "messages", "valid_edits",
            "live_edits", "live_columns", "live_user_counts", "live_totals", "live_flags",
            "live_edits_with_instant", "run_live_monitor"}


def runnable() -> dict:
    """Query and job names mapped to their functions of ``(spark, data_dir, ...)``."""
    found = {}
    for module in (batch, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="editpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries and jobs")
    run = sub.add_parser("run", help="run one query or job")
    run.add_argument("name")
    run.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--root", help="output folder for table and stream jobs")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    available = runnable()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.name not in available:
        parser.error(f"unknown query {args.name!r}; see `python -m editpulse list`")
    fn = available[args.name]
    spark = build_session(args.master, args.shuffle_partitions, f"editpulse-{args.name}")
    kwargs = {"root": args.root} if args.root and "root" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    code = main()
    build_session().stop()
    sys.exit(code)
