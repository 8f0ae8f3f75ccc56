"""CLI entry point. Each ``run_`` function in :mod:`tagtide.commands` is a subcommand with its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tagtide import commands
from tagtide.session import session_builder
from tagtide.sources.folders import publish_table
from tagtide.streaming.run import Run

HELP = {
    "source": "messages to read: a Parquet folder, kafka://host:9092/topic or lines:<folder of JSON lines>",
    "output": "where to write",
    "archive": "folder of archived raw events",
    "quarantine": "folder for rejected events",
    "store": "folder of the keyed tables",
    "root": "folder for all that a chain writes",
    "data": "folder of <name>.parquet tables, or the root of a chain",
    "log": "Parquet table of writes, with write_id and written_at",
    "keywords": "Parquet table with the column keyword",
    "lexicon": "Parquet table with the columns word and weight",
    "stop_words": "Parquet table with the column word (default: English stop words)",
    "labelled": "Parquet table with the columns label_id, sentence and label",
    "scorer": "lexicon:<table>, trained:<output of train or tune> or onnx:<model folder> (default: English words)",
    "model": "folder with model.onnx and tokenizer.json",
    "messages": "folder of the post messages that were counted into the table",
    "page_size": "the most entries in one document of hashtags, activity or posts",
    "fill": "end at the read time, so that a silent feed shows as zeros",
    "afresh": "discard the stored totals of the days that are rolled up, as after a repair",
    "day": "a UTC date such as 2025-03-11",
}
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    execute(session_builder().getOrCreate(), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagtide", description="Hashtag trends and sentiment on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(commands).items():
        if name.startswith("run_"):
            summary = inspect.getdoc(command)
            command_name = name.removeprefix("run_").replace("_", "-")
            _add_options(
                subparsers.add_parser(command_name, help=summary, description=summary),
                command,
            )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion. Without ``--once``, a streaming command blocks until a query fails."""
    options = dict(vars(args))
    command = options.pop("command")
    save_path = options.pop("save", None)
    if "checkpoint" in options:
        interval = timedelta(seconds=options.pop("interval"))
        trigger_interval = None if options.pop("once") else interval
        options["run"] = Run(
            options.pop("checkpoint"), trigger_interval, options.pop("compact_every")
        )
    result = command(spark, **options)
    if save_path:
        publish_table(result, save_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif "run" in options and options["run"].interval is not None:
        spark.streams.awaitAnyTermination()


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        if get_origin(parameter.annotation) is Literal:
            choices = get_args(parameter.annotation)
            parser.add_argument(
                name, choices=choices, metavar=name, help=", ".join(choices)
            )
        elif name == "run":
            parser.add_argument(
                "--checkpoint",
                required=True,
                help="shared folder from which the job resumes",
            )
            parser.add_argument(
                "--interval",
                type=float,
                default=60,
                help="seconds between batches (default: 60)",
            )
            parser.add_argument(
                "--once", action="store_true", help="process what is there, then stop"
            )
            parser.add_argument(
                "--compact-every",
                type=int,
                metavar="N",
                help="compact tables every N batches",
            )
        elif name == "as_of":
            help_text = (
                "read time in ISO 8601, UTC unless it has an offset (default: now)"
            )
            parser.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=datetime.now(UTC),
                help=help_text,
            )
        elif parameter.annotation is bool:
            parser.add_argument(f"--{name}", action="store_true", help=HELP[name])
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type={"day": date.fromisoformat, "page_size": int}.get(name, str),
                required=parameter.default is inspect.Parameter.empty,
                help=HELP[name],
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            help=f"write the whole result here instead of showing {MAX_DISPLAY_ROWS} rows",
        )
