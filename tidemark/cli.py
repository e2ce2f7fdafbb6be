"""Command-line interface.

`tidemark JOB ...` runs a job on live inputs, and `tidemark query ...` runs a query on recordings.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from tidemark import queries
from tidemark.commands import COMMANDS, Command
from tidemark.functions.times import parse_duration
from tidemark.plans.previews import preview
from tidemark.session import build_session
from tidemark.streaming.job import Job
from tidemark.streaming.patterns import skip_backlog
from tidemark.streaming.progress import ProgressLog
from tidemark.streaming.tables import open_changelog
from tidemark.workspace import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in a SparkSession with the library's defaults."""
    arguments = build_parser().parse_args(argv)
    spark_conf = dict(entry.split("=", 1) for entry in arguments.conf)
    spark = build_session(f"tidemark {arguments.command}", arguments.master, spark_conf)
    arguments.run(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets a `run(spark, arguments)` handler."""
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    session_parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE"
    )

    parser = argparse.ArgumentParser(
        prog="tidemark", description="Event-time jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    summary = "Run a query over a folder of recordings."
    _add_query_arguments(
        subparsers.add_parser("query", help=summary, parents=[session_parser])
    )
    summary = "Rewrite a streamed table's older batches as one folder, and list what it supersedes."
    _add_compact_arguments(
        subparsers.add_parser("compact", help=summary, parents=[session_parser])
    )
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.function)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            parents=[session_parser],
        )
        _add_job_arguments(job_parser, command)
    return parser


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=queries.BY_NAME, metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the recordings"
    )
    parser.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.set_defaults(run=_run_query)


def _add_compact_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", help="the table's folder, such as OUTPUT/counts")
    parser.add_argument(
        "--before", type=int, help="keep the history from this batch on"
    )
    parser.set_defaults(run=_run_compaction)


def _add_job_arguments(parser: argparse.ArgumentParser, command: Command) -> None:
    for name, source in command.inputs.items():
        parser.add_argument(f"--{name}", required=True, help=source.help)
    for option in command.options:
        default = inspect.signature(command.function).parameters[option.name].default
        default_hint = (
            f" (default: {default})" if isinstance(default, timedelta) else ""
        )
        parser.add_argument(
            f"--{option.name}", type=option.parse, help=option.help + default_hint
        )
    parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    parser.set_defaults(run=partial(_run_job, command))
    if command.trigger is None:
        parser.add_argument(
            "--show", type=int, metavar="N", help="also print the first N rows"
        )
        return
    parser.add_argument(
        "--checkpoint", required=True, help="keep the same folder across restarts"
    )
    parser.add_argument(
        "--trigger", default=command.trigger, help="default: %(default)s"
    )
    parser.add_argument(
        "--broker", help="publish to Kafka at host:port instead of to tables"
    )
    parser.add_argument("--stop-after", type=parse_duration, help="such as '8 hours'")
    parser.add_argument(
        "--console",
        nargs="*",
        metavar="STREAM",
        help="print the schema and rows of these streams, or of all, instead of storing them",
    )
    for flag, help_text in {
        "--once": "process what is there and stop",
        "--from-latest": "on the first start, skip the files that source folders already hold",
        "--progress": "record every micro-batch in the table `progress`",
    }.items():
        parser.add_argument(flag, action="store_true", help=help_text)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = queries.BY_NAME[arguments.name](spark, arguments.data)
    if arguments.output:
        write_table(result_df, arguments.output)
    else:
        preview(result_df, arguments.rows)


def _run_compaction(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in open_changelog(spark, arguments.table).compact(arguments.before):
        print(path)


def _run_job(
    command: Command, spark: SparkSession, arguments: argparse.Namespace
) -> None:
    arg_values = vars(arguments)
    inputs = [
        source.open(spark, arg_values[name]) for name, source in command.inputs.items()
    ]
    options = {
        name: spark.read.parquet(arg_values[name]) if is_table else arg_values[name]
        for name, _, _, is_table in command.options
        if arg_values[name] is not None
    }
    job_fn = partial(command.function, **options)
    if command.trigger is None:
        result_df = job_fn(*(inputs or [spark]), arguments.output)
        if arguments.show is not None:
            preview(result_df, arguments.show)
        return

    console = arguments.console or arguments.console is not None
    job = Job(spark, arguments.output, arguments.checkpoint, arguments.broker, console)
    if arguments.from_latest:
        skip_backlog(job, job_fn, *inputs)
    if arguments.progress:
        ProgressLog(job, parse_duration(arguments.trigger))
    job_fn(job, *inputs)
    if arguments.once:
        job.catch_up()
    else:
        job.run(arguments.trigger, arguments.stop_after)
