"""Command-line interface: `python -m regulars <job> <data folder> [--output <folder>] [options]`."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from types import ModuleType, UnionType

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from regulars.operators.columns import Step
from regulars.plans import (
    cohorts,
    exports,
    features,
    growth,
    history,
    models,
    profiles,
    refreshes,
    searches,
    sessions,
    streams,
    training,
    usage,
)
from regulars.session import build_session
from regulars.sources.storage import scratch_scope, staged

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    exports,
    features,
    sessions,
    cohorts,
    profiles,
    growth,
    usage,
    training,
    searches,
    models,
    history,
    refreshes,
    streams,
)

_OPTION_PARSERS = {
    date: date.fromisoformat,
    timedelta: lambda text: pd.Timedelta(text).to_pytimedelta(),
}


def _get_cli_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters after `spark` and `data_dir`, excluding steps, which can only be passed from Python."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter
        for parameter in parameters
        if parameter.annotation != Sequence[Step] | None
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add a CLI option for a parameter, or one option per field for a dataclass such as the adoption rule."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    if isinstance(annotation, UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is Sequence:
        (element_type,) = typing.get_args(annotation)
        kwargs = {"nargs": "*", "type": _OPTION_PARSERS.get(element_type, element_type)}
    else:
        kwargs = {"type": _OPTION_PARSERS.get(annotation, annotation)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="regulars", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result there instead of showing its start",
        )
        subparser.add_argument(
            "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
        )
        for param in _get_cli_parameters(job):
            _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, show or save its result, and clean up intermediate tables."""

    def get_arg_value(param: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(param.default):
            return getattr(args, param.name)
        fields = dataclasses.fields(param.default)
        return type(param.default)(
            **{field.name: getattr(args, field.name) for field in fields}
        )

    job = args.function
    with scratch_scope(spark):
        result = job(
            spark,
            args.data_dir,
            **{param.name: get_arg_value(param) for param in _get_cli_parameters(job)},
        )
        if args.save is None:
            result.show(50, truncate=False)
            return
        with staged(spark, args.save) as staging_path:
            result.write.format(args.format).option("header", True).save(staging_path)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    with build_session(f"regulars {args.job}") as spark:
        run(spark, args)
