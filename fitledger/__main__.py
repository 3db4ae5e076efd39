"""Command line: run one job over a folder of tables.

    spark-submit --py-files fitledger.zip -m fitledger list
    python -m fitledger run revenue_by_country /data/fitness --out /shared/reports/revenue

Without --out the first rows are shown; with it the result is written as
Parquet to a new folder (the write fails rather than replace existing data).
"""

from __future__ import annotations

import argparse
import inspect

from fitledger import jobs


def available() -> dict:
    """Jobs taking (spark, folder), by name."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn):
            continue
        try:
            params = list(inspect.signature(fn, follow_wrapped=False).parameters)
        except (TypeError, ValueError):
            continue
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="fitledger")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    table = available()
    if args.cmd == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in table:
        parser.error(f"unknown job {args.job}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fitledger-{args.job}").getOrCreate()
    df = table[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
