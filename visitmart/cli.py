"""Command-line interface. Arguments and help are generated from each command's function, so they stay in sync."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from visitmart.catalog import QUERIES
from visitmart.commands import COMMANDS
from visitmart.operators.dimensions import Scope
from visitmart.plans.gates import GateError
from visitmart.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("visitmart").setLevel(logging.INFO)
    with build_session(options.master) as spark:
        return run(spark, options)


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command and show or save its result. Return 1 on a failed quality gate or a bad path."""
    kwargs = {
        parameter.name: _get_option_value(options, parameter)
        for parameter in _get_parameters(options.function)
    }
    try:
        result = options.function(spark, **kwargs)
    except (GateError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``visitmart.commands``, plus ``query NAME``."""
    parser = argparse.ArgumentParser(
        "visitmart", description="Build, maintain and query a star of air arrivals."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has said so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        _add_command(subparsers, function)
    query_parser = subparsers.add_parser(
        "query", help="Run a report, audit or model by name."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for function in QUERIES.values():
        _add_command(query_subparsers, function)
    return parser


def _add_command(subparsers, function: Callable) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__, help=description.partition("\n")[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in _get_parameters(function):
        if parameter.annotation is Scope:
            for field in dataclasses.fields(Scope):
                _add_option(parser, field.name, field.type, field.default)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, **_argparse_kwargs(parameter.annotation)
            )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
    if inspect.signature(function).return_annotation is not None:
        parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder instead",
        )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    help_text = "default: %(default)s" if default else None
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=help_text,
        **_argparse_kwargs(annotation),
    )


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` keyword arguments."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_kwargs(type_args[0])
    if origin is Collection:
        return {"nargs": "+", **_argparse_kwargs(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters after ``spark``."""
    return list(inspect.signature(function).parameters.values())[1:]


def _get_option_value(options: argparse.Namespace, parameter: inspect.Parameter) -> Any:
    if parameter.annotation is Scope:
        return Scope(
            **{
                field.name: getattr(options, field.name)
                for field in dataclasses.fields(Scope)
            }
        )
    return getattr(options, parameter.name)
