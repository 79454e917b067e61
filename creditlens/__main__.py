"""Run one report or job from the command line.

    python -m creditlens QUERY SOURCE_DIR [--output PATH] [--show N]

QUERY is a function of :mod:`creditlens.runs` (the reports and jobs with the pinned run
parameters) or of :mod:`creditlens.plans.building_blocks`. The result is written as Parquet to
PATH when given (a path that already exists is left alone and the run fails); otherwise its row
count and first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from creditlens import runs
from creditlens.plans import building_blocks


def find_query(name: str):
    """The run or building block of that name."""
    for module in (runs, building_blocks):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the query and write or print its result."""
    parser = argparse.ArgumentParser(prog="python -m creditlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query")
    parser.add_argument("source_dir")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    query = find_query(args.query)
    # A batch run needs no web UI.
    spark = (SparkSession.builder.appName(f"creditlens-{args.query}")
             .config("spark.ui.enabled", "false").getOrCreate())
    df = query(spark, args.source_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
        print(f"{args.query}: wrote {spark.read.parquet(args.output).count()} rows to {args.output}")
    else:
        print(f"{args.query}: {df.count()} rows")
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
