"""Run one job from the command line.

    python -m voltlake usage_summary_daily /data/landing --show 20
    spark-submit --py-files voltlake.zip voltlake/__main__.py standardized_build /data/landing
    python -m voltlake dq_snapshot /data/landing --output /data/reports/dq_snapshot

The job's rows are shown (``--show``) or written as Parquet (``--output``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from voltlake.plans import experience, incremental, landing, product, quality, standardized

_MODULES = (standardized, product, experience, quality, incremental, landing)


def jobs() -> dict:
    """Every public job ``(spark, landing_root) -> DataFrame`` by name."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation == "DataFrame" \
                    and not name.endswith("_store"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="voltlake", description="Run a voltlake job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("landing_root", help="folder holding the six landing tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"voltlake-{args.job}").getOrCreate()
    df = available[args.job](spark, args.landing_root)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
