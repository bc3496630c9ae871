"""Run one job from the command line.

    python -m stockroom JOB TABLES_DIR [--out OUT_DIR] [--show N]
    spark-submit stockroom/__main__.py JOB TABLES_DIR ...

The job's tables are written where the job writes them (under ``--out`` or the shared folder
named by ``spark.checkpoint.dir``); ``--show`` prints the first rows of its result, otherwise
the row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stockroom.plans import cleaning, dictionary, files, items, kpi, quality, reports, sheets, sites
from stockroom.streaming import clean_stream, qa_stream, turnover_stream

MODULES = [cleaning, quality, kpi, items, sites, dictionary, sheets, files, reports, clean_stream, qa_stream, turnover_stream]


def jobs() -> dict:
    """Public functions of the job modules whose first two parameters are ``spark, tables_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="stockroom", description="Run an inventory analytics job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding stock_files, stock_lines, sheet_rows, column_notes")
    parser.add_argument("--out", default=None, help="output folder for jobs that write tables")
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stockroom-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {"out_dir": args.out} if "out_dir" in inspect.signature(fn).parameters and args.out else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
