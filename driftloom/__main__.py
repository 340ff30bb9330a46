"""Command line: ``python -m driftloom list | describe JOB | run JOB --data DIR [--out DIR]``."""

import argparse
import ast
import inspect
import logging
import re
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from driftloom.catalog import Job, get_all_jobs
from driftloom.functions.dates import DATE_PATTERN
from driftloom.session import build_session
from driftloom.sources.outputs import write_output


def run_job(
    spark: SparkSession,
    function: Job,
    data_dir: str,
    out_dir: str | None,
    **options: Any,
) -> DataFrame:
    """Run a job and write its output to ``out_dir``, if provided."""
    if "out_dir" in inspect.signature(function).parameters:
        return function(spark, data_dir, out_dir=out_dir, **options)
    result = function(spark, data_dir, **options)
    return (
        result if out_dir is None else write_output(out_dir, function.__name__, result)
    )


def parse_option(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, where the value is an ISO date, a Python literal or a plain string."""
    name, value = text.split("=", 1)
    if re.fullmatch(DATE_PATTERN, value):
        return name, date.fromisoformat(value)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _get_default_options(function: Job) -> dict[str, Any]:
    _, _, *options = inspect.signature(function).parameters.values()
    return {
        option.name: option.default for option in options if option.name != "out_dir"
    }


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="driftloom", description="Run a ready-made data job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe = subparsers.add_parser(
        "describe", help="say what a job does and list its options"
    )
    describe.add_argument("job", choices=job_names, metavar="JOB")
    run = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run.add_argument("job", choices=job_names, metavar="JOB")
    run.add_argument("--data", required=True, help="folder that holds the input tables")
    run.add_argument("--out", help="folder in which to keep the outputs")
    run.add_argument(
        "--set",
        type=parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change one of the options that describe lists",
    )
    run.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a CLI command; ``jobs`` defaults to all jobs in the catalog."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in jobs.items():
            print(f"{name:<28}{inspect.getdoc(function).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(jobs[args.job]))
        for name, default in _get_default_options(jobs[args.job]).items():
            print(f"  {name}={default}")
    else:
        function, options = jobs[args.job], dict(args.set)
        if unknown := options.keys() - _get_default_options(function).keys():
            parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
        logging.basicConfig(format="%(levelname)s %(message)s")
        run_job(
            build_session(args.master), function, args.data, args.out, **options
        ).show()


if __name__ == "__main__":
    main()
