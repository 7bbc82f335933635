"""Command-line interface: ``python -m doorstep <command> --option value ...``."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from doorstep.commands import COMMANDS
from doorstep.errors import OutputError, UsageError
from doorstep.plans.catalogue import QUERIES
from doorstep.schema import CRAWL_CATEGORIES
from doorstep.scratch import cleanup_scratch
from doorstep.session import build_session
from doorstep.sources import filesystem

_DATE = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}

INPUT_LOCATIONS = {
    "search_pages": {"help": "table of fetched search pages"},
    "listing_pages": {"help": "table of fetched listing pages"},
    "houses": {
        "help": "the house file: CSV text, its line table, or the crawl's store"
    },
    "apartments": {"help": "the apartment file, in any of the same forms"},
    "records": {"help": "record store"},
    "export": {"help": "Parquet table with some or all of the listing fields"},
    "csv": {"help": "CSV text with a header line"},
    "data": {"help": "folder that holds the input tables"},
}

OPTIONS = {
    **INPUT_LOCATIONS,
    "model": {"help": "location of the price model"},
    "encodings": {"help": "location of saved category encodings, or of a price model"},
    "output": {"help": "location to write to"},
    "table": {"help": "name of a table in the catalog"},
    "key": {"help": "column that orders the table"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
    },
    "category": {"help": "category to crawl", "choices": CRAWL_CATEGORIES},
    "categories": {
        "help": "categories to crawl",
        "nargs": "+",
        "choices": CRAWL_CATEGORIES,
    },
    "night": {"help": "night to file the new lines under", **_DATE},
    "nights": {"help": "crawl only these nights", "nargs": "+", **_DATE},
    "last_page": {"help": "number of search pages per category", "type": int},
    "url_format": {
        "help": "search page url, with %%s for the category and %%d for the page"
    },
    "pages_only": {
        "help": "do without category files and record store",
        "action": "store_true",
    },
    "script_index": {"help": "position of the data script, from 0", "type": int},
    "rounds": {"help": "number of boosting rounds", "type": int},
    "strict": {"help": "stop at an unreadable value", "action": "store_true"},
    "postcode_required": {
        "help": "drop rows without a postcode",
        "action": "store_true",
    },
    "multiline": {
        "help": "allow line breaks inside quoted values",
        "action": "store_true",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per command and an option per parameter after ``spark``."""
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Listing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is inspect.Parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate results, even on failure."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    spark = build_session()
    try:
        _validate_output_path(spark, options)
        COMMANDS[options.pop("command")](spark, **options)
    except UsageError as error:
        sys.exit(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        sys.exit(f"There is nothing at {error.getMessageParameters()['path']}.")
    finally:
        cleanup_scratch(spark)


def _validate_output_path(spark: SparkSession, options: Mapping[str, Any]) -> None:
    if "output" not in options:
        return
    output = filesystem.qualify_path(spark, options["output"]).rstrip("/")
    for name in INPUT_LOCATIONS.keys() & options.keys():
        if f"{filesystem.qualify_path(spark, options[name])}/".startswith(f"{output}/"):
            raise OutputError(f"The output would replace the input {options[name]}.")
