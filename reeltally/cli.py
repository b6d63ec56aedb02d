"""Command-line interface: ``python -m reeltally <job> --data-dir ...``.

Each public function in the job modules is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from reeltally.plans import (
    audits,
    estimates,
    forecasts,
    genres,
    ingest,
    loads,
    rankings,
    reports,
    requests,
    statistics,
    totals,
)
from reeltally.session import build_session
from reeltally.streaming import charts as chart_streams
from reeltally.streaming import genres as genre_streams
from reeltally.streaming import weeks as week_streams

_JOB_MODULES = (
    ingest,
    loads,
    totals,
    reports,
    rankings,
    genres,
    statistics,
    estimates,
    forecasts,
    audits,
    requests,
    chart_streams,
    genre_streams,
    week_streams,
)
# These have defaults in the Python API for experimentation. The CLI requires explicit lookup and write targets.
_ALWAYS_REQUIRED_OPTIONS = {"out_dir", "table_dir", "title"}

Jobs = dict[str, Callable[..., DataFrame]]
JOBS: Jobs = {
    name: job
    for module in _JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options["job"]]
    result_df = job(
        build_session(options["master"]), **_build_call_kwargs(job, options)
    )
    if options["save"]:
        result_df.write.parquet(options["save"])
    else:
        result_df.orderBy(result_df.columns).show(options["show"], truncate=60)


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltally", description="Run a job, and print or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="or print this many rows",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, prefix: str = ""
) -> None:
    """Add one option per parameter. Dataclass parameters expand to one option per field, e.g. ``--landing-path``."""
    for parameter in _get_cli_parameters(target):
        name = prefix + parameter.name
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation, f"{name}_")
            continue
        has_simple_default = isinstance(
            parameter.default, (int, float, str, date, tuple)
        )
        force_required = (
            name in _ALWAYS_REQUIRED_OPTIONS or name == "period" and has_simple_default
        )
        parser.add_argument(
            "--" + name.replace("_", "-"),
            required=parameter.default is parameter.empty or force_required,
            default=argparse.SUPPRESS,
            help=(
                f"default: {parameter.default}"
                if has_simple_default and not force_required
                else None
            ),
            **_get_argparse_kwargs(parameter.annotation),
        )


def _get_argparse_kwargs(annotation: type) -> dict:
    origin = typing.get_origin(annotation)
    if origin is dict:
        # Read credentials from a file to keep them out of process lists and shell history.
        return {
            "type": lambda path: json.loads(Path(path).read_text()),
            "metavar": "JSON_FILE",
        }
    value_type = typing.get_args(annotation)[0] if origin else annotation
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "+" if origin is Sequence else None,
    }


def _build_call_kwargs(target: Callable, options: dict, prefix: str = "") -> dict:
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        name = prefix + parameter.name
        param_type = parameter.annotation
        if is_dataclass(param_type):
            kwargs[parameter.name] = param_type(
                **_build_call_kwargs(param_type, options, f"{name}_")
            )
        elif name in options:
            kwargs[parameter.name] = options[name]
    return kwargs


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]
