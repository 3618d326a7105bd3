"""Command line: run one job over a folder of tables.

    python -m fleetpulse <job> <tables_dir> [--out PATH [--format parquet]] [--show N]
    python -m fleetpulse --list

``job`` is a job name such as ``carrier_board`` or ``rolling_activity``.
With ``--out`` the result is written (overwriting PATH); otherwise its first
rows are printed. Session settings come from ``spark-submit`` or the
environment; the writing jobs need ``spark.checkpoint.dir``.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from fleetpulse.plans import catalog, dashboard, detail, feed, history, ingest, service

MODULES = (feed, detail, history, catalog, ingest, dashboard, service)


def jobs() -> dict:
    """Every public job: a function of (spark, tables_dir, ...) in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"fleetpulse-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
