"""Command-line interface: each job and report is a subcommand, with its parameters as options.

A command prints its result, or writes it with ``--save``. The exit code is 1 if a model was not
built or a check found violations, and 2 if the arguments or input are invalid.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallywind.fleet import queries as fleet
from tallywind.learning import queries as learning
from tallywind.plans import (
    backfill,
    build,
    compaction,
    comparison,
    daily,
    incremental,
    landing,
    quarantine,
    recovery,
    tracing,
)
from tallywind.product import queries as product
from tallywind.quality import queries as quality
from tallywind.reporting import published
from tallywind.reporting import queries as reporting
from tallywind.revenue import queries as revenue
from tallywind.session import build_session
from tallywind.sources.tables import write_table
from tallywind.streaming import events, outages, telemetry
from tallywind.streaming.runner import Pace
from tallywind.warehouse import queries as warehouse

Command = Callable[..., DataFrame]

JOB_MODULES = (daily, landing, build, quarantine, incremental, backfill, recovery)
MAINTENANCE_MODULES = (tracing, comparison, compaction)
REPORT_MODULES = (
    published,
    warehouse,
    reporting,
    quality,
    revenue,
    product,
    fleet,
    learning,
)
STREAMING_MODULES = (events, telemetry, outages)
MODULES = (*JOB_MODULES, *MAINTENANCE_MODULES, *REPORT_MODULES, *STREAMING_MODULES)

# SQL predicates matching failed result rows, for commands that can fail without raising.
FAILURE_CONDITIONS = {
    build.build_warehouse: f"status != '{build.BUILT}'",
    build.quality_report: "NOT passed",
    daily.daily_full_run: f"status NOT IN ('{daily.LANDED}', '{build.BUILT}')",
    **{
        check: "true"
        for name, check in vars(quality).items()
        if name.startswith("check_")
    },
}

PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_commands(modules: Sequence[ModuleType] = MODULES) -> dict[str, Command]:
    """Find the public functions in ``modules`` that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("spark") is SparkSession
        and function.__annotations__.get("return") is DataFrame
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = MODULES,
) -> int:
    """Run the requested command from ``modules`` and return the exit code."""
    commands = discover_commands(modules)
    parser = _build_parser(commands)
    options = vars(parser.parse_args(argv))
    command = commands[options.pop("command")]
    cores, save_path, num_rows = (
        options.pop(name) for name in ("local_cores", "save", "rows")
    )
    if "interval" in options:
        options["pace"] = Pace(options.pop("max_files"), options.pop("interval"))
    if options.get("parameters"):
        options["parameters"] = dict(options["parameters"])

    try:
        result = command(spark or build_session(cores), **options)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
    if save_path:
        result = write_table(result, save_path)
    else:
        result.show(num_rows, truncate=False)
    failed = (
        command in FAILURE_CONDITIONS
        and not result.filter(FAILURE_CONDITIONS[command]).isEmpty()
    )
    return int(failed)


def _build_parser(commands: Mapping[str, Command]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--save", metavar="PATH", help="store the whole result as a Parquet table"
    )
    common.add_argument("--rows", type=int, default=150, help="how many rows to print")
    common.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )

    parser = argparse.ArgumentParser(prog="tallywind", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in commands.items():
        description = inspect.getdoc(command).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, parents=[common]
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}

    # Directories are required on the CLI because scratch output is deleted when the process exits.
    if parameter.default is parameter.empty or parameter.name.endswith("_dir"):
        parser.add_argument(parameter.name)
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.name == "as_of":
        today = datetime.now(timezone.utc).date()
        parser.add_argument(
            flag, type=PARSERS[date], default=today, help="default: today in UTC"
        )
    elif param_type is Pace:
        parser.add_argument(
            "--max-files", type=int, help="most files of a feed in one batch"
        )
        parser.add_argument(
            "--interval", help="keep running, with a batch every '5 minutes', say"
        )
    elif get_origin(param_type) is Mapping:
        parser.add_argument(flag, nargs="+", type=_assignment, metavar="NAME=VALUE")
    else:
        is_sequence = get_origin(param_type) is Sequence
        item_type = get_args(param_type)[0] if is_sequence else param_type
        help_default = (
            " ".join(map(str, parameter.default)) if is_sequence else parameter.default
        )
        parser.add_argument(
            flag,
            type=PARSERS.get(item_type, item_type),
            nargs="*" if is_sequence else None,
            default=parameter.default,
            help=None if help_default in (None, "") else f"default: {help_default}",
        )


def _assignment(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
