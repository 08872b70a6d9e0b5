"""Command-line interface: ``rentframe JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword parameters as options. Options that represent the
current time default to the session's current date or timestamp.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from rentframe.functions.dates import get_session_time
from rentframe.jobs import discover_jobs
from rentframe.session import build_session

# Option value that is parsed as None. Depending on the job, this means no filter, today's date, etc.
NO_VALUE = "none"
TIME_OPTIONS = ("now", "as_of", "effective")

Jobs = Mapping[str, Callable[..., DataFrame]]


class ParquetPath(str):
    """Path to a Parquet table that is passed to a job as a DataFrame."""


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job specified on the command line, then show or write its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    output_path = options.pop("output")
    num_rows = options.pop("show")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rentframe").setLevel(logging.INFO)
    spark = build_session()
    for name in ((job.__kwdefaults__ or {}).keys() & TIME_OPTIONS) - options.keys():
        type_hint = get_type_hints(job)[name]
        options[name] = (
            get_session_time(spark)
            if datetime in (type_hint, *get_args(type_hint))
            else get_session_time(spark).date()
        )
    try:
        result_df = job(
            spark,
            data_dir,
            **{
                name: _resolve_argument(spark, value) for name, value in options.items()
            },
        )
    except ValueError as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=80)


def build_parser(
    jobs: Jobs | None = None, program: str = "rentframe"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to the film-rental database jobs."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job over a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of an export or of a stored database"
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --output",
        )
        type_hints = get_type_hints(job)
        for parameter, default in (job.__kwdefaults__ or {}).items():
            _add_option(subparser, parameter, type_hints[parameter], default)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    """Add a CLI option for a job parameter. If the option is omitted, the job's own default applies."""
    accepted_types = (
        get_args(type_hint) if get_origin(type_hint) is UnionType else (type_hint,)
    )
    option_type = str if str in accepted_types else accepted_types[0]
    if option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(option_type) is Sequence:
        kwargs = {"nargs": "*", "type": _TYPE_PARSERS[get_args(option_type)[0]]}
    elif get_origin(option_type) is Mapping:
        kwargs = {"nargs": "*", "action": _StorePairs, "metavar": "NAME=VALUE"}
    else:
        kwargs = {
            "type": (
                _make_optional(_TYPE_PARSERS[option_type])
                if NoneType in accepted_types
                else _TYPE_PARSERS[option_type]
            )
        }
    help_text = f"default: {'the clock' if name in TIME_OPTIONS else default}".replace(
        "%", "%%"
    )
    subparser.add_argument(
        f"--{name.replace('_', '-')}",
        default=argparse.SUPPRESS,
        help=help_text,
        **kwargs,
    )


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def _make_optional(parse: Callable[[str], object]) -> Callable[[str], object]:
    def optional(text: str) -> object:
        return None if text == NO_VALUE else parse(text)

    return optional


def _read_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise argparse.ArgumentTypeError(f"{text!r} is no decimal number") from error


def _resolve_argument(spark: SparkSession, value: object) -> object:
    return spark.read.parquet(str(value)) if isinstance(value, ParquetPath) else value


_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: _read_decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    DataFrame: ParquetPath,
}
