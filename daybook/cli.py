"""Command-line interface for running a job, report or stream by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from daybook.catalog import EntryPoint, discover_entry_points
from daybook.operators.calendars import CalendarRange
from daybook.session import build_session
from daybook.sources.warehouse import DATABASE_SETTING, FORMAT_SETTING


def calendar_range(text: str) -> CalendarRange:
    """Parse a calendar range in the format 'start,end,fiscal_start'."""
    return CalendarRange(*map(date.fromisoformat, text.split(",")))


_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "CalendarRange": calendar_range,
}


def _add_options(parser: argparse.ArgumentParser, entry_point: EntryPoint) -> None:
    """Add an option for each entry point parameter after ``spark``, plus the common options."""
    for parameter in list(inspect.signature(entry_point).parameters.values())[1:]:
        # Require warehouse_dir, or the job would write its tables to a scratch directory.
        required = (
            parameter.default is parameter.empty or parameter.name == "warehouse_dir"
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_PARSERS[parameter.annotation.removesuffix(" | None")],
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )
    parser.add_argument("--database", help="of the warehouse's tables in the catalog")
    parser.add_argument(
        "--table-format", help="of the warehouse's files: parquet, orc or json"
    )
    parser.add_argument("--output", help="write the result to this new folder")
    parser.add_argument(
        "--format", default="parquet", help="of --output: parquet, orc, csv, ..."
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def build_parser(known: Mapping[str, EntryPoint]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, using its docstring as help text."""
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, entry_point in known.items():
        docstring = inspect.getdoc(entry_point)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, entry_point)
    return parser


def main(
    argv: Sequence[str] | None = None, known: Mapping[str, EntryPoint] | None = None
) -> None:
    """Run an entry point from ``known`` (default: the built-in ones); write or print its result."""
    known = known or discover_entry_points()
    options = vars(build_parser(known).parse_args(argv))
    name, output, file_format, num_rows = map(
        options.pop, ("name", "output", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    overrides = {
        DATABASE_SETTING: options.pop("database"),
        FORMAT_SETTING: options.pop("table_format"),
    }
    spark = build_session(
        settings={key: value for key, value in overrides.items() if value}
    )
    result = known[name](spark, **options)
    if output:
        result.write.save(output, file_format, header=True)
    else:
        result.show(num_rows, truncate=60)
