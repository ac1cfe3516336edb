"""CLI that exposes each report and job as a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from spendlens.catalog import Plan, all_plans
from spendlens.operators.measures import RELATIONSHIPS, View
from spendlens.session import start_session
from spendlens.sources.csv_files import write_csv
from spendlens.sources.output import Output
from spendlens.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = start_session(f"spendlens {options.command}")
    if options.command == "tables":
        _list_tables(Output(spark, options.output), options.superseded)
    else:
        with scratch_scope(spark):
            _output_result(_run(spark, all_plans()[options.command], options), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendlens", description="IT spend analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    tables_parser = subparsers.add_parser(
        "tables", help="Where the current tables of an output lie."
    )
    tables_parser.add_argument("output")
    tables_parser.add_argument(
        "--superseded", action="store_true", help="list what is no longer used"
    )
    for name, plan in sorted(all_plans().items()):
        description = inspect.getdoc(plan).replace("``", "")
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "source", nargs="+", help="folders to look for each table in"
        )
        for param in _get_plan_parameters(plan):
            _add_option(command, param)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        command.add_argument(
            "--partition-by", nargs="+", metavar="COLUMN", help="for Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="without --save"
        )
    return parser


def _get_plan_parameters(plan: Plan) -> list[inspect.Parameter]:
    return list(inspect.signature(plan).parameters.values())[2:]


def _add_option(command: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    if param.name == "views":
        command.add_argument("--by", nargs="+", default=[], metavar="SLICER")
        command.add_argument(
            "--where",
            nargs="+",
            default=[],
            type=_parse_key_value,
            metavar="SLICER=VALUE",
        )
        command.add_argument("--using", nargs="+", default=[], choices=RELATIONSHIPS)
        return
    param_type = param.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    option_kwargs = {
        bool: {"action": "store_true"},
        int: {"type": int},
        str: {},
        date: {"type": _parse_date, "metavar": "YYYY-MM-DD|today"},
        tuple[str, ...]: {"nargs": "*"},
    }[param_type]
    help_text = "default: %(default)s" if param.default else None
    flag = "--" + param.name.replace("_", "-")
    command.add_argument(flag, default=param.default, help=help_text, **option_kwargs)


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run(spark: SparkSession, plan: Plan, options: argparse.Namespace) -> DataFrame:
    plan_kwargs = {
        p.name: getattr(options, p.name, p.default) for p in _get_plan_parameters(plan)
    }
    if "views" in plan_kwargs and (options.by or options.where or options.using):
        filters: dict[str, list[str]] = {}
        for slicer, value in options.where:
            filters.setdefault(slicer, []).append(value)
        plan_kwargs["views"] = [View("custom", options.by, filters, options.using)]
    return plan(spark, options.source, **plan_kwargs)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if not options.save:
        result.show(options.show, truncate=False)
    elif options.format == "csv":
        write_csv(result, options.save)
    else:
        result.write.parquet(options.save, partitionBy=options.partition_by)


def _list_tables(output: Output, superseded: bool) -> None:
    current_tables = [
        f"{name}\t{folder}" for name in output for folder in output.folders(name)
    ]
    for line in output.superseded() if superseded else current_tables:
        print(line)
