"""Run one job: ``python -m armwatch JOB DATA_DIR [--out PATH]``, or a live one without end: ``--follow PATH``."""

from __future__ import annotations

import argparse
import sys

from armwatch.plans.catalog import JOB_NAMES, LIVE_JOBS, job
from armwatch.session import build_session
from armwatch.streaming.jobs import StreamPaths


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="armwatch", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here; default: show it")
    parser.add_argument("--text", action="store_true",
                        help="write the 'line' or 'block' column as a text folder instead of Parquet")
    parser.add_argument("--follow", metavar="PATH",
                        help=f"keep running as new files arrive, with outputs and progress below PATH: {', '.join(LIVE_JOBS)}")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(JOB_NAMES))
        return 0
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    if args.follow and args.job not in LIVE_JOBS:
        parser.error(f"{args.job} does not run without end")
    spark = build_session(master=args.master)
    if args.follow:
        LIVE_JOBS[args.job](spark, args.data_dir, StreamPaths(args.follow), available_now=False).awaitTermination()
        return 0
    result = job(args.job)(spark, args.data_dir)
    if args.out and args.text:
        column = "line" if "line" in result.columns else "block"
        result.select(result[column].alias("value")).write.mode("errorifexists").text(args.out)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
