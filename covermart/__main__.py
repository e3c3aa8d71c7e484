"""Run one job from the command line.

    python -m covermart <job> <source_dir> [--show N] [--output PATH]
    spark-submit --py-files covermart.zip -m covermart ...   (or a small launcher)

Without ``--output`` the first N rows are printed; with it the result is
written as Parquet at PATH (replacing an earlier copy). The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings passed to
``spark-submit`` apply; ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from covermart import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="covermart", description="Run one covermart job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding raw_*.parquet and claim_updates.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"covermart-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
