"""Command-line interface. Each command is a function whose parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from moundline.catalog import QUERIES, collect_public_functions
from moundline.functions.weeks import parse_date
from moundline.models import commands as model_commands
from moundline.plans import commands as batch_commands
from moundline.session import build_session
from moundline.streaming import commands as stream_commands

logger = logging.getLogger("moundline")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a query over a data folder; write its result as Parquet, or show its first rows."""
    result_df = QUERIES[name](spark, data)
    if output is None:
        result_df.show()
    else:
        result_df.write.parquet(output)


def _day(text: str) -> str:
    try:
        return str(parse_date(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# argparse settings for each command parameter.
_OPTIONS: dict[str, dict[str, Any]] = {
    "baselines": {"help": "folder that the baselines command wrote"},
    "data": {"help": "folder with the input tables, each as <name>.parquet"},
    "every": {
        "help": "keep running at an interval like '5 minutes'; else stop when caught up"
    },
    "execution_date": {"type": _day, "help": "date of the run, yyyy-MM-dd"},
    "files": {"help": "CSV file, or folder of them"},
    "first_date": {
        "type": _day,
        "help": "first day on which a run may be due, yyyy-MM-dd",
    },
    "first_until": {
        "type": _day,
        "help": "an empty registry starts with a model up to this day",
    },
    "jdbc_url": {
        "help": "database to write to; else the table is stored under the output folder"
    },
    "last_date": {
        "type": _day,
        "help": "last day on which a run may be due, yyyy-MM-dd",
    },
    "load_no": {
        "type": int,
        "help": "upsert by pitch as this load; else replace all rows",
    },
    "log": {"help": "message log: kafka://host:port, or a folder"},
    "max_depth": {"type": int, "help": "depth of each tree"},
    "model": {
        "help": "a registry, or a saved model: <output>/models/execution_date=<date>"
    },
    "multi_line": {
        "action": "store_true",
        "help": "allow line breaks in quoted CSV fields",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "folder to write under"},
    "pitches": {
        "help": "pitches as Parquet or, for batch jobs, as CSV or a stored table"
    },
    "registry": {"help": "folder with the models and the record of which is in force"},
    "resend": {
        "action": "store_true",
        "help": "send a week again that was sent before",
    },
    "responses": {"help": "landed schedule responses, as Parquet"},
    "retry_delay": {
        "type": float,
        "help": "seconds to wait before a failed task's second try",
    },
    "revisions": {"help": "the provider's revisions of pitches, as Parquet"},
    "run_values": {"help": "run-value lookup, as Parquet, as CSV or as a stored table"},
    "since": {
        "type": _day,
        "help": "pitches loaded before this day are in the table already",
    },
    "test_from": {
        "type": _day,
        "help": "first day of the pitches that models are judged on",
    },
    "topic": {"help": "topic of the game messages"},
    "trees": {"type": int, "help": "number of trees"},
    "weeks_per_step": {"type": int, "help": "runs that are done and recorded together"},
}


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        option_kwargs = (
            {"required": True} if required else {"default": parameter.default}
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, **option_kwargs, **_OPTIONS[parameter.name])
    parser.set_defaults(command=command)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each batch and streaming job, plus `query`."""
    parser = argparse.ArgumentParser(
        "moundline", description="Weekly baseball analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    commands = collect_public_functions(
        batch_commands, model_commands, stream_commands
    ) | {"query": query}
    for name, command in commands.items():
        docstring = inspect.getdoc(command)
        summary = docstring.splitlines()[0]
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=docstring
        )
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        command(build_session(f"moundline {command.__name__}"), **options)
    except Exception:
        logger.exception("The command %s failed", command.__name__)
        return 1
    return 0
