"""Run one job by name.

    python -m tiffin JOB SOURCE_DIR [--out PATH] [--show N] [--master URL] [--cluster]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH.  ``python -m tiffin --list`` names every job.
"""

from __future__ import annotations

import argparse

from tiffin.jobs import JOBS
from tiffin.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tiffin", description="Run a warehouse job by name.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster sizing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.source_dir:
        parser.error("SOURCE_DIR is required")
    spark = build_session(args.master, cluster=args.cluster)
    result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
