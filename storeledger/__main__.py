"""Run one job from the command line.

    python -m storeledger <job> <source folder> [--tax-id T] [--day [D] | --start D --end D]
                          [--output <folder>] [--master local[8]]

Without ``--output`` the first rows are shown; with it, the result is written as Parquet.
``python -m storeledger --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from storeledger import jobs
from storeledger.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "source"]
    )


def request_settings(args: argparse.Namespace) -> dict[str, str]:
    """The session settings that a command line asks for; ``--day`` is a period of one day."""
    chosen = {
        jobs.TAX_ID_SETTING: args.tax_id,
        jobs.START_SETTING: args.day or args.start or None,
        jobs.END_SETTING: args.day or args.end or None,
        jobs.STORE_SETTING: args.store or None,
    }
    return {setting: value for setting, value in chosen.items() if value is not None}


def argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storeledger", description="Run a retail analytics job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source", nargs="?", help="folder with one <table>.parquet per business table")
    parser.add_argument("--tax-id", help="tax ID of the request (default: the first branch's)")
    parser.add_argument("--start", help="first day of the period, YYYY-MM-DD (default: whole history)")
    parser.add_argument("--end", help="last day of the period, YYYY-MM-DD")
    parser.add_argument("--day", nargs="?", const=dt.date.today().isoformat(), help="a period of this day only; without a date, of today")
    parser.add_argument("--store", help="folder whose stored results and progress this run continues")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    return parser


def main(argv: list[str] | None = None) -> None:
    parser = argument_parser()
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.source:
        parser.error("give a job from --list and a source folder")
    if args.day and (args.start or args.end):
        parser.error("give a day or a period, not both")
    spark = build_session(args.master, **request_settings(args))
    result = getattr(jobs, args.job)(spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
