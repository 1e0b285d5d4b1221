"""Command line: run one job on a data folder.

    python -m panelspark JOB DATA_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first ``--show`` rows are printed; with it the result is
written to ``PATH`` as Parquet, replacing earlier output. ``python -m panelspark
--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from panelspark.plans import fundamentals, market, membership, panel, repo, studies
from panelspark.session import build_session
from panelspark.sources.sinks import write_table
from panelspark.streaming import jobs as streaming

MODULES = (panel, market, membership, fundamentals, repo, studies, streaming)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelspark", description="Run a panelspark job on a data folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
