"""Run one job from the command line (also under ``spark-submit``).

    python -m ledgerlake full_reload /data/raw
    python -m ledgerlake top_net_profit /data/raw --show 10
    python -m ledgerlake validate_all /data/raw --out /data/reports/failures

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings given to ``spark-submit`` apply.  With ``--out`` the result is
written as Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import analytics, history, load, prices, quality, reconciliation
from .streaming import failures, prices as price_stream


def jobs() -> dict:
    out = {}
    for module in (analytics, history, prices, quality, reconciliation, load, failures, price_stream):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlake {args.job}").getOrCreate()
    result = known[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
