"""Command-line interface for running a single batch stage, the full pipeline or a named query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans import stages
from creaseline.registry import QUERIES
from creaseline.session import build_session
from creaseline.sources.layout import Layout
from creaseline.sources.store import WriteReport

log = logging.getLogger(__name__)

STAGES = {
    "run": stages.run_all,
    "explore": stages.explore,
    "validate": stages.validate,
    "failures": stages.first_failures,
    "silver": stages.build_silver,
    "gold": stages.build_gold,
    "charts": stages.build_charts,
    "missing": stages.missing_in_gold,
    "export": stages.build_exports,
}


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def add_command(
    subparsers: Any,
    name: str,
    job: Callable[..., Any],
    folder_type: Callable[[str], Any],
    folder_help: str,
) -> None:
    """Register a subcommand for ``job(spark, folder, ...)``, exposing its remaining parameters as options."""
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    command.set_defaults(job=job)
    command.add_argument("place", type=folder_type, metavar="FOLDER", help=folder_help)
    type_hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = next(
            iter(get_args(type_hints[parameter.name])), type_hints[parameter.name]
        )
        if arg_type is bool:
            command.add_argument(flag, action="store_true")
        else:
            command.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    command.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    command.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder instead",
    )
    command.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creaseline", description="Ball-by-ball cricket data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, stage in STAGES.items():
        add_command(
            subparsers,
            name,
            stage,
            Layout,
            "the warehouse, with the CSV files in its folder raw",
        )
    query_subparsers = subparsers.add_parser(
        "query", help="Run one query by name."
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        add_command(
            query_subparsers,
            name,
            query,
            str,
            "a folder of Parquet exports; for analyses and models also a warehouse",
        )
    return parser


def _output_result(
    result: DataFrame | WriteReport, num_rows: int, output_path: str | None
) -> None:
    if isinstance(result, WriteReport):
        for name, table in result.written.items():
            print(f"{name}: {table.row_count} rows in {table.path}")
        result.complete()
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> int:
    """Run a command. Return exit code 1 if input is missing or a write fails; invalid rows do not fail the run."""
    options = vars((parser or _build_parser()).parse_args(argv))
    job, folder, num_rows, output_path, conf = (
        options.pop(name) for name in ("job", "place", "show", "save", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("creaseline").setLevel(logging.INFO)
    try:
        _output_result(
            job(spark or build_session(dict(conf)), folder, **options),
            num_rows,
            output_path,
        )
    except OSError as error:
        log.error("%s", error)
        return 1
    return 0
