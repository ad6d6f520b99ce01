"""Command-line runner: ``python -m shoplens list``,
``python -m shoplens run JOB DATA_DIR [--show N | --output PATH]`` or
``python -m shoplens sql DATA_DIR "SELECT ..."``.

Uses the active Spark configuration (``spark-submit`` options or
``spark-defaults.conf``); jobs that store tables write them below
``spark.checkpoint.dir`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens.plans import accounts, arrivals, baskets, changes, customers, exports, known_ids, listings, quality, reports, sales, tables
from shoplens.plans import valid_tables
from shoplens.streaming import incoming, orders


def jobs() -> dict:
    """Every job of the package: public functions taking (spark, data_dir)."""
    found = {}
    modules = [reports, sales, baskets, customers, accounts, arrivals, known_ids, quality, valid_tables, listings, exports, changes, tables, incoming, orders]
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = (
                [p.name for p in params[:2]] == ["spark", "data_dir"]
                and all(p.default is not inspect.Parameter.empty for p in params[2:])
                and sig.return_annotation in ("DataFrame", "'DataFrame'")
            )
            if runnable:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--output", help="write the result as Parquet to this folder instead of printing")
    sql = sub.add_parser("sql", help="run a SQL statement over the tables of a data folder")
    sql.add_argument("data_dir")
    sql.add_argument("statement")
    sql.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "sql":
        from pyspark.sql import SparkSession

        from shoplens.sources.tables import register_views

        spark = SparkSession.builder.appName("shoplens sql").getOrCreate()
        register_views(spark, args.data_dir)
        spark.sql(args.statement).show(args.show, truncate=False)
        return 0

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m shoplens list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shoplens {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
