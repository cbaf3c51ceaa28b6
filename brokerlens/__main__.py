"""Run one job from the command line.

    python -m brokerlens JOB BASE_DIR [--output DIR] [--show N] [--list]

JOB is the name of a job in ``brokerlens.plans`` or ``brokerlens.streaming`` (see
``--list``); BASE_DIR is the folder of input tables. With ``--output`` the result
is written there as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from brokerlens.plans import backtests, filters, ledger, payouts, reports
from brokerlens.streaming import backtests as stream_backtests
from brokerlens.streaming import ledger_trend, workbooks as stream_workbooks

MODULES = (ledger, backtests, payouts, reports, filters, ledger_trend, stream_workbooks, stream_backtests)


def jobs() -> dict:
    """Public job functions of the plan and streaming modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m brokerlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing BASE_DIR; see --list")
    spark = SparkSession.builder.appName(f"brokerlens {args.job}").getOrCreate()
    result = available[args.job](spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
