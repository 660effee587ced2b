"""Run one named job over a data folder and write or show its result.

    python -m fieldledger community_summary /data/field --out /data/products/community
    python -m fieldledger recaptures /data/field --show 20
    python -m fieldledger --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fieldledger import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldledger", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            print(f"{name:28s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    from fieldledger.session import build_session

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
