"""Command-line interface with one subcommand per job.

Each command is a function that takes the SparkSession first. Its remaining parameters become CLI
options, defined once in ``OPTIONS``; those without a default are required.
"""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchtally import commands
from watchtally.session import build_session

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_SECONDS_OPTION = {"type": int, "metavar": "SECONDS"}

OPTIONS = {
    "posts": {"help": "Parquet posts"},
    "events": {"help": "Parquet event versions"},
    "requests": {"help": "Parquet request log"},
    "samples": {"help": "Parquet metric samples"},
    "erasures": {"help": "Parquet erasure requests"},
    "schemas": {"help": "Parquet schema registry"},
    "files": {"help": "folder of JSON-lines event files"},
    "data": {"help": "folder that holds the input tables as NAME.parquet"},
    "topic": {"help": "topic folder, or kafka://SERVERS/TOPIC"},
    "raw": {"help": "raw event table"},
    "rejects": {"help": "table for refused input"},
    "dead_letters": {"help": "table for undecodable messages"},
    "acknowledgements": {"help": "table for the answer to each post"},
    "aggregates": {"help": "folder of the three analytical tables"},
    "serving": {"help": "folder of the serving tables, or a jdbc: URL"},
    "exports": {"help": "root folder of the daily documents"},
    "prefix": {"help": "folder of the documents below the export root"},
    "root": {"help": "folder under which the job keeps all its tables"},
    "progress": {"help": "folder for the stream's offsets and state"},
    "output": {"help": "where to write the result"},
    "name": {
        "help": "MODULE.FUNCTION in watchtally.queries, such as product.daily_metrics"
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "UTC days, as YYYY-MM-DD",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "the UTC day that a query takes for today",
    },
    "cutoff": {**_TIME_OPTION, "help": "time up to which a model learns"},
    "starts_from": {
        "help": "root of a stream-refresh whose first starts spare reading history"
    },
    "replace_served": {
        "action": "store_true",
        "help": "drop served rows that no longer exist",
    },
    "now": {**_TIME_OPTION, "help": "the job's clock, by default the present"},
    "since": {**_TIME_OPTION, "help": "earliest ingestion time of the new rows"},
    "start": {
        **_TIME_OPTION,
        "help": "first evaluation time, by default the earliest sample's",
    },
    "end": {
        **_TIME_OPTION,
        "help": "last evaluation time, by default the latest sample's",
    },
    "step": {**_SECONDS_OPTION, "help": "time between evaluations"},
    "last": {
        **_SECONDS_OPTION,
        "help": "time up to the latest sample that the dashboards show",
    },
    "wait": {
        **_SECONDS_OPTION,
        "help": "time from a group's first alert to its first digest",
    },
    "check_every": {**_SECONDS_OPTION, "help": "time between checks of a group"},
    "repeat": {
        **_SECONDS_OPTION,
        "help": "time after which an unchanged digest is repeated",
    },
    "jobs": {"nargs": "+", "help": "the services to show"},
    "group": {"help": "the consumer group to show"},
    "database": {"help": "the database to show"},
    "interval": {
        "type": lambda value: None if value == "once" else value,
        "help": "time between batches, or 'once' to work off what has arrived and end",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per registered command."""
    parser = argparse.ArgumentParser(
        prog="watchtally", description="Viewing analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = dict(
            OPTIONS[parameter.name], required=parameter.default is parameter.empty
        )
        if not option["required"] and parameter.default is not None:
            option["help"] += f" (default: {parameter.default})"
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", default=argparse.SUPPRESS, **option
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then show its result or wait for its streaming query to terminate."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    start_time = time.monotonic()
    result = command(spark or build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    log.info(
        "%s took %.1f s",
        _to_kebab_case(command.__name__),
        time.monotonic() - start_time,
    )
