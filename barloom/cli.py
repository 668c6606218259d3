"""Command-line interface: ``python -m barloom <command> --help``.

Each command is a function in ``barloom.commands`` whose keyword parameters become CLI options.
"""

import argparse
import datetime
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from barloom import commands
from barloom.models.boosting import STANDARD_BOOSTING
from barloom.queries.catalog import QUERIES
from barloom.session import build_session, configure


def instant(text: str) -> datetime.datetime:
    parsed = datetime.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=datetime.UTC)


OPTIONS = {
    "alert_fields": {
        "nargs": "+",
        "help": "more fields for each alert: NAME=TEXT, or a column such as poll_id",
    },
    "backtest": {
        "action": "store_true",
        "help": "also report how often the signals met a profit or a stop",
    },
    "bars": {"help": "Parquet table of minute bars"},
    "boosting": {
        "nargs": "+",
        "metavar": "NAME=NUMBER",
        "help": f"any of {', '.join(vars(STANDARD_BOOSTING))}",
    },
    "compact": {
        "action": "store_true",
        "help": "fold the store's changes into new snapshots afterwards",
    },
    "dashboard": {
        "action": "store_true",
        "help": "keep the 200 newest events instead of appending all of them",
    },
    "data": {"help": "folder with one <table>.parquet per input table"},
    "days": {"type": int, "help": "how many days to go back"},
    "every": {
        "type": float,
        "help": "keep running, with this many seconds between batches",
    },
    "end": {"type": datetime.date.fromisoformat, "help": "last day, as YYYY-MM-DD"},
    "features": {"help": "labelled feature table"},
    "file_format": {"choices": ("csv", "parquet"), "help": "format of the files"},
    "files": {"help": "file or folder to read"},
    "from_end": {"action": "store_true", "help": "skip what the log holds now"},
    "history": {"help": "bar table that a new store starts as"},
    "inbox": {"help": "folder into which the stream's Parquet files are delivered"},
    "intervals": {
        "nargs": "+",
        "help": "timeframes such as 5min or 4H; by default the nine research ones",
    },
    "job": {
        "choices": tuple(commands.STREAMING_JOBS),
        "help": "what to keep up to date",
    },
    "landing": {"help": "folder of the provider's gzip CSV files"},
    "log": {"help": "folder of JSON-lines files"},
    "max_files": {"type": int, "help": "most files per batch"},
    "metadata": {
        "help": "Parquet table of run metadata; by default the metadata in the output folder"
    },
    "name": {
        "choices": tuple(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "numbered": {
        "action": "store_true",
        "help": "each line starts with its id and a tab",
    },
    "once": {"action": "store_true", "help": "work off what has arrived and stop"},
    "out": {"help": "output folder on shared storage"},
    "polls": {"help": "Parquet table of polls"},
    "provider": {"help": "Parquet table of the provider's files, one row per line"},
    "registry": {"help": "model registry table"},
    "release_at": {
        "type": instant,
        "help": "ISO time of the release; by default in the middle of the polls",
    },
    "responses": {"help": "Parquet table of API responses"},
    "run_id": {
        "type": int,
        "help": "number under which stages file their metadata; by default the time",
    },
    "settings": {
        "help": "YAML or JSON file, or a data folder with the tables engine_modes and interval_weights"
    },
    "shadow": {"action": "store_true", "help": "log signals, but send no alerts"},
    "start": {"type": datetime.date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "store": {"help": "folder of the bar store"},
    "symbol": {"help": "the symbol to show, or that of files without a symbol column"},
    "symbols": {"nargs": "+", "help": "symbols to work on"},
    "threshold": {"type": float, "help": "least probability that predicts 1"},
    "tree_count": {"type": int, "help": "how many trees to fit"},
    "trees": {"help": "table of saved trees; by default the path in the registry"},
    "version": {"help": "model version, such as v2.0"},
    "watchlist": {"help": "Parquet table with a symbol column, instead of --symbols"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Minute-bar market data on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands.COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=doc, description=doc
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a check failed, 2 if the input was invalid."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = configure(SparkSession.getActiveSession() or build_session(master))
    try:
        checks = command(spark, **options) or ()
    except (AnalysisException, FileNotFoundError, LookupError, ValueError) as error:
        logging.getLogger(__package__).error("%s", error)
        return 2
    for check in checks:
        print(check)
    return 0 if all(check.passed for check in checks) else 1
