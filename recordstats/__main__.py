"""Command line: ``python -m recordstats JOB INPUT OUTPUT [options]``, or
``spark-submit --py-files recordstats.zip recordstats/__main__.py JOB INPUT
OUTPUT [options]`` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import sys

from recordstats.plans.runs import RUNS
from recordstats.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordstats", description="Run one line-oriented job from files to files.")
    parser.add_argument("job", choices=sorted(RUNS))
    parser.add_argument("input", help="file, folder or glob of input lines")
    parser.add_argument("output", help="new output folder; must not exist")
    parser.add_argument("--format", default="text", choices=["text", "parquet"], help="input format")
    parser.add_argument("--quarantine", help="new folder for unreadable lines (flight and weather jobs)")
    parser.add_argument("--strict", action="store_true", help="fail on the first unreadable line, write nothing")
    parser.add_argument("--single-file", action="store_true", help="write one output file")
    args = parser.parse_args(argv)
    given = {"quarantine_path": args.quarantine, "strict": args.strict, "single_file": args.single_file}
    options = {name: value for name, value in given.items() if value}
    if unknown := options.keys() - inspect.signature(RUNS[args.job]).parameters.keys():
        parser.error(f"{args.job} has no use for {', '.join(sorted(unknown))}")
    if args.strict and args.quarantine:
        parser.error("a strict run sets nothing aside, so it takes no quarantine folder")
    spark = build_session()
    RUNS[args.job](spark, args.input, args.output, fmt=args.format, **options)
    return 0


if __name__ == "__main__":
    sys.exit(main())
