"""Command-line interface that exposes each job as a subcommand with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from dutybook.plans import (
    agency,
    agency_chains,
    attendance,
    blog,
    business,
    integrity,
    routines,
    scheduling,
    timeclock,
)
from dutybook.session import build_session
from dutybook.sources.scratch import releasing
from dutybook.streaming import attendance as attendance_streams
from dutybook.streaming import bookings, logins, visits
from dutybook.streaming import timeclock as timeclock_streams

_AGENCY_MODULES = (agency, agency_chains, attendance, scheduling, business)
_BATCH_MODULES = (timeclock, blog, *_AGENCY_MODULES, integrity, routines)
_STREAM_MODULES = (attendance_streams, visits, bookings, timeclock_streams, logins)

Jobs = Mapping[str, Callable[..., DataFrame]]

_OPTION_HELP = {
    "data_dir": "folder of the raw tables, or the output folder of an earlier job",
    "out_dir": "folder for the job's tables; give it again to resume",
    "every": "keep running, with a batch this often, such as '1 minute'",
}


def discover_jobs() -> Jobs:
    """Find the public functions in the job modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (*_BATCH_MODULES, *_STREAM_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(available: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``available`` job (default: ``discover_jobs()``)."""
    parser = argparse.ArgumentParser(prog="dutybook", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, kwargs = parameter.annotation, {}
    if get_origin(arg_type) is Sequence:
        kwargs["nargs"] = "+"
    if get_origin(arg_type) in (Sequence, UnionType):
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = (
            arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
        )

    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, help=_OPTION_HELP.get(parameter.name), **kwargs
        )
    else:
        option = "--" + parameter.name.replace("_", "-")
        help_text = _OPTION_HELP.get(parameter.name, "default: %(default)s")
        parser.add_argument(option, default=parameter.default, help=help_text, **kwargs)


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    """Run the job specified in ``argv``, then save its result or show the first rows."""
    available = available or discover_jobs()
    args = vars(build_parser(available).parse_args(argv))
    name = args.pop("job")
    save_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dutybook").setLevel(logging.INFO)
    spark = build_session(f"dutybook {name}")
    with releasing(spark):
        result = available[name](spark, **args)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(truncate=40)
