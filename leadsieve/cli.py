"""Command-line interface that exposes each job in ``leadsieve.plans`` as a subcommand, with its parameters as options."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import InputError
from leadsieve.plans import (
    accounts,
    arrivals,
    explanations,
    exports,
    incremental,
    lead_lists,
    modeling,
    monitoring,
    preparation,
    profiling,
    quality,
    scoring,
    uploads,
    validation,
)
from leadsieve.runtime import build_session, checkpoint
from leadsieve.sources.csv_files import write_csv

JOB_MODULES = (
    lead_lists,
    uploads,
    exports,
    preparation,
    accounts,
    scoring,
    validation,
    modeling,
    monitoring,
    explanations,
    profiling,
    quality,
    incremental,
    arrivals,
)
TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime.date: datetime.date.fromisoformat,
}
OPTION_TYPES = {
    **TYPE_PARSERS,
    **{param_type | None: parse for param_type, parse in TYPE_PARSERS.items()},
}
NUM_PREVIEW_ROWS = 10


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``modules``, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadsieve", description="Run one of the library's jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=NUM_PREVIEW_ROWS,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--csv", metavar="PATH", help="also write the result there as CSV"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    csv_path = options.pop("csv")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("leadsieve").setLevel(logging.INFO)
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    if csv_path:
        result_df = checkpoint(result_df)
    if "rank" in result_df.columns:
        result_df = result_df.orderBy("rank")
    if csv_path:
        write_csv(result_df, csv_path)
    result_df.show(num_rows, truncate=40)
    return 0


def _is_job(function: Callable) -> bool:
    """Check that a function is public, requires only a SparkSession and strings, and returns a DataFrame."""
    signature = inspect.signature(function)
    required_types = {
        param.annotation
        for param in signature.parameters.values()
        if param.default is param.empty
    }
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required_types - {Sequence[str]} == {SparkSession, str}
        and signature.return_annotation is DataFrame
    )


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for a job parameter. Unsupported types, such as classifiers, keep their defaults."""
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        subparser.add_argument(
            parameter.name, nargs="+" if parameter.annotation == Sequence[str] else None
        )
    elif parameter.annotation == Sequence[str]:
        subparser.add_argument(
            option, nargs="+", default=parameter.default, help="default: %(default)s"
        )
    elif parameter.annotation is bool:
        subparser.add_argument(option, action="store_true")
    elif parameter.annotation in OPTION_TYPES:
        help_text = None if parameter.default is None else "default: %(default)s"
        subparser.add_argument(
            option,
            type=OPTION_TYPES[parameter.annotation],
            default=parameter.default,
            help=help_text,
        )
