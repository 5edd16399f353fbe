"""Run one job from the command line and show or save its result.

    python -m salesledger mart_sales_by_category /data/retail
    python -m salesledger executive_summary /data/retail --output /shared/out/summary --format parquet
    python -m salesledger --list
"""

from __future__ import annotations

import argparse
import sys

from salesledger.plans import daily_batch, fallback, history, live_sales, marts_refresh, order_runs, order_system
from salesledger.plans import quality_runs, store_sales
from salesledger.session import build_session

MODULES = (store_sales, order_system, order_runs, quality_runs, live_sales, daily_batch, fallback, history, marts_refresh)


def jobs() -> dict:
    """Every ``NAME_job(spark, data_dir)`` function of the job modules, by ``NAME``."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; --list shows them all")
    parser.add_argument("data_dir", nargs="?", help="folder holding the NAME.parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]; default from spark-submit")
    parser.add_argument("--output", default=None, help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format when --output is given")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = build_session(args.master)
    result = known[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
