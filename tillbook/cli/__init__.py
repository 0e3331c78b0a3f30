"""CLI that exposes each function in ``commands`` as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cli.commands import COMMANDS, LINE_STREAMS, MODELS, REPORTS
from tillbook.functions.dates import as_instant
from tillbook.session import build_session
from tillbook.sources.landing import LAYOUTS, Landing
from tillbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Exit codes. Code 2 is reserved for argparse usage errors.
DONE, REFUSED, DONE_WITH_FAULTS = 0, 1, 3

# Result rows with these statuses require manual review.
_FAILURE_STATUSES = ("rejected", "missing")

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "source": {"help": "folder of files, or a Parquet archive of them"},
    "target": {"help": "folder to write to"},
    "landing": {"help": "folder for the daily CSV files and masters"},
    "warehouse": {"help": "folder that holds the tables"},
    "lines": {"help": "Parquet table of raw lines"},
    "requests": {"help": "Parquet table of calls to the loader"},
    "masters": {"help": "folder that holds the product and country masters"},
    "data": {"help": "folder of Parquet tables"},
    "start": {"type": as_instant, "help": "first instant of the period, in UTC"},
    "end": {
        "type": as_instant,
        "help": "last instant of the period; a date means its midnight",
    },
    "whole_end_day": {
        "action": "store_true",
        "help": "let the period run through its last date",
    },
    "day": {**_DATE_OPTION, "help": "the date in the files' names"},
    "days": {**_DATE_OPTION, "nargs": "+", "help": "only these dates"},
    "cutoff": {**_DATE_OPTION, "help": "learn from what happened before this date"},
    "unseen_since": {
        **_DATE_OPTION,
        "help": "a customer without a line from this date on has lapsed",
    },
    "layout": {
        "choices": LAYOUTS,
        "help": "a folder of shops, one shop's own, or day folders",
    },
    "date_formats": {
        "nargs": "+",
        "default": (),
        "help": "further times to load: 'M/d/yyyy H:mm'",
    },
    "change_id": {"help": "a name under which the append happens at most once"},
    "every": {
        "help": "keep running and look for input at this interval, such as '5 minutes'"
    },
    "files_per_batch": {"type": int, "help": "take at most this many files at a time"},
    "report": {"choices": REPORTS},
    "model": {"choices": MODELS},
    "stream": {"choices": LINE_STREAMS},
    "name": {"help": "a name that the command 'queries' lists"},
    "statement": {"help": "a Spark SQL query"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        result_df = _run_command(args)
    except (ValueError, FileNotFoundError) as exc:
        logger.error("%s", exc)
        return REFUSED
    if result_df is None:
        return DONE
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    return DONE_WITH_FAULTS if _has_failures(result_df) else DONE


def _run_command(args: argparse.Namespace) -> DataFrame | None:
    spark = build_session(args.master)
    arg_values = {**vars(args), "spark": spark}
    if "warehouse" in arg_values:
        arg_values["warehouse"] = Warehouse.open(spark, args.warehouse, args.namespace)
    if "layout" in arg_values:
        arg_values["source"] = Landing(args.source, args.layout, args.date_formats)
    parameters = inspect.signature(args.command).parameters
    return args.command(**{name: arg_values[name] for name in parameters})


def _has_failures(df: DataFrame) -> bool:
    return (
        "status" in df.columns
        and not df.where(F.col("status").isin(*_FAILURE_STATUSES)).isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillbook", description="Jobs over retail invoice lines."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        parameters = inspect.signature(command).parameters
        for option, parameter in parameters.items():
            if option != "spark":
                option_kwargs = {
                    **_OPTIONS[option],
                    "required": parameter.default is parameter.empty,
                }
                subparser.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
        if "source" in parameters and parameters["source"].annotation is Landing:
            subparser.add_argument("--layout", **_OPTIONS["layout"])
            subparser.add_argument("--date-formats", **_OPTIONS["date_formats"])
        if "warehouse" in parameters:
            subparser.add_argument(
                "--namespace", default="retail", help="of the tables and views"
            )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=120, help="or else print this many rows"
        )
    return parser
