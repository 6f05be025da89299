"""Run a job or report over a folder of landed tables.

    python -m bourse station_features --tables /data/landed --out /data/out/features \\
        --as-of '2026-12-01 00:00:00' --station 60004588
    python -m bourse run_hub_features --tables /data/landed --warehouse /data/wh \\
        --as-of '2026-12-01 00:00:00'

Reports are written as Parquet to a new folder ``--out``; jobs write their stored tables into
``--warehouse`` and need no ``--out``. ``python -m bourse --list`` names them all.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bourse.plans import catalog

JOBS = {"station_feature_table", "hub_feature_table", "load_history_table",
        "append_order_snapshots", "load_top_order_books", "run_hub_features",
        "land_orders_by_item", "export_ledger_csv", "first_transaction_load",
        "stream_order_snapshots", "order_versions", "load_hub_files",
        "repair_ledger", "nightly_run", "load_landing_folder", "sorted_order_books"}


def _entry_points() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == catalog.__name__}


def main(argv: list[str] | None = None) -> int:
    points = _entry_points()
    parser = argparse.ArgumentParser(prog="python -m bourse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("name", nargs="?", help="report or job to run")
    parser.add_argument("--list", action="store_true", help="list reports and jobs")
    parser.add_argument("--tables", help="folder holding the landed tables")
    parser.add_argument("--out", help="folder for a report's Parquet output")
    parser.add_argument("--warehouse", help="warehouse folder for jobs")
    parser.add_argument("--as-of", help="clock of the run, e.g. '2026-12-01 00:00:00'")
    parser.add_argument("--station", type=int, help="station the station reports use")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        for name in sorted(points):
            kind = "job" if name in JOBS else "report"
            doc = (points[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {kind:6s} {doc[0] if doc else ''}")
        return 0
    if args.name not in points or not args.tables:
        parser.error("name a known report or job and give --tables")
    fn = points[args.name]
    params = inspect.signature(fn).parameters
    if "as_of" in params and args.as_of is None:
        parser.error(f"{args.name} needs --as-of, the clock of the run")
    kwargs = {}
    for flag, param in (("as_of", "as_of"), ("station", "station"),
                        ("warehouse", "warehouse")):
        value = getattr(args, flag)
        if value is not None and param in params:
            kwargs[param] = value
    from bourse.session import build_session

    spark = build_session(master=args.master)
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif args.name not in JOBS:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
