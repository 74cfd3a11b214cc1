"""Command line: run one job over a folder of tables.

    python -m cardlake JOB FOLDER [--write OUT] [--show N] [--master URL] [--partitions N]

Without --write the first rows are printed; with it the result is written as Parquet to OUT,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from cardlake.plans import jobs
from cardlake.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cardlake", description="Run a cardlake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding one <table>.parquet per table")
    parser.add_argument("--write", metavar="OUT", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--partitions", type=int, help="spark.sql.shuffle.partitions")
    args = parser.parse_args(argv)
    spark = build_session(app=f"cardlake-{args.job}", master=args.master, shuffle_partitions=args.partitions)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
