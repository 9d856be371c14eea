"""Command-line interface: ``python -m tarmac NAME DATA_DIR [options]``, also usable with ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tarmac.catalog import entry_points
from tarmac.operators.verdicts import RejectedRowError
from tarmac.session import build_session
from tarmac.sources.scratch import temporary_scratch
from tarmac.sources.store import Store

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_OPTION_HELP = {
    "load": "name of this load, which skips rows that were loaded before; a known name is only completed",
    "strict": "fail on the first rejected row, before anything is written",
    "inbox_dir": "folder with one subfolder of arriving files per table; without it, the input is replayed",
    "lists_dir": "folder to file the lists in",
    "day": "work on this flight date only",
    "complete_until": "time before which all requests have arrived, which ends holds although the inboxes are idle",
}


def build_parser(
    program: str,
    description: str,
    functions: Mapping[str, Callable],
    shared_options: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per entry point, exposing the shared options and its keyword parameters."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, function in functions.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "data_dir", help="folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not name one"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, 20 rows are shown",
        )
        for option, help_text in shared_options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", help=help_text)
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            if parameter.name not in shared_options:
                _add_option(subparser, parameter)
    return parser


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    shared_options = {
        "store_dir": "store that a job writes to, or whose tables a report reads"
    }
    return build_parser(
        "tarmac",
        "Run an airline job or report on Spark.",
        entry_points(),
        shared_options,
    ).parse_args(argv)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    help_text = _OPTION_HELP.get(parameter.name, "default: %(default)s")
    if arg_type is bool:
        subparser.add_argument(flag, action="store_true", help=help_text)
    else:
        subparser.add_argument(
            flag,
            type=_PARSERS.get(arg_type, arg_type),
            default=parameter.default,
            help=help_text,
        )


def run(
    spark: SparkSession,
    name: str,
    data_dir: str,
    store_dir: str | None,
    output: str | None,
    **options,
) -> None:
    """Run an entry point. Without ``store_dir``, a job is a dry run that writes to scratch space."""
    function = entry_points()[name]
    if "store_dir" in inspect.signature(function).parameters:
        result = function(spark, data_dir, store_dir, **options)
    else:
        result = function(
            spark,
            Store(spark, data_dir, store_dir) if store_dir else data_dir,
            **options,
        )
    deliver(result, output)


def deliver(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(parse_arguments(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    try:
        with temporary_scratch(spark):
            run(spark, **options)
    except RejectedRowError as error:
        sys.exit(f"Rejected: {error}")
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
