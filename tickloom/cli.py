"""Run the quote pipeline stages, or any registered job, from the command line."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import count, islice

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tickloom.defaults import POLL_SECONDS, REFILL_ACTOR
from tickloom.jobs import JOBS
from tickloom.plans.ingest.backfill import backfill, load_messages
from tickloom.plans.ingest.refine import Audit
from tickloom.plans.page.build import Choices, PageFolder
from tickloom.plans.page.refresh import iter_refreshed_pages
from tickloom.plans.store.refill import append_missing_rows
from tickloom.plans.store.upkeep import compact_closed_days
from tickloom.session import get_spark_session
from tickloom.sources.datasets import read_store
from tickloom.sources.sinks import ConnectorSink, QuoteStore, Sink
from tickloom.sources.topics import KafkaTopic, ParquetTopic, TextTopic, Topic
from tickloom.streaming import alerts, publish, quarantine, serving, sessions, windows
from tickloom.streaming.refine import (
    START_POSITIONS,
    DeduplicatingQuoteStore,
    start_refining,
)
from tickloom.streaming.runner import Schedule

# Use a short trigger interval so that a snapshot is not delayed by a second poll interval.
_TOPIC_TRIGGER_SECONDS = 10
_FILE_TOPIC_CLASSES = {"parquet": ParquetTopic, "text": TextTopic}
_DERIVED_TABLE_STREAMS = {
    "candles": windows.start_candles,
    "latest-quotes": serving.start_latest_quotes,
    "quarantine": quarantine.start_quarantine,
    "rank-board": serving.start_rank_board,
    "sessions": sessions.start_sessions,
    "sliding-means": windows.start_sliding_means,
}
_PATH_ERROR_MESSAGES = {
    "PATH_ALREADY_EXISTS": "exists already, and nothing is overwritten",
    "PATH_NOT_FOUND": "does not exist",
}
_PARSERS_BY_TYPE = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    Sequence[int]: lambda text: [int(item) for item in text.split(",")],
    Mapping[str, str]: json.loads,
}


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def parse_job_options(
    job: Callable, raw_options: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Parse (name, value) string pairs into keyword arguments using the job's type annotations."""
    parsers = {
        parameter.name: _PARSERS_BY_TYPE[param_type]
        for parameter in _get_job_parameters(job)
        for param_type in (*typing.get_args(parameter.annotation), parameter.annotation)
        if param_type in _PARSERS_BY_TYPE
    }
    unknown = [name for name, _ in raw_options if name not in parsers]
    if unknown:
        raise ValueError(
            f"{job.__name__} has no choice {unknown[0]}; it has {sorted(parsers)}"
        )
    return {name: parsers[name](text) for name, text in raw_options}


def _build_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    options = dict(args.topic_option)
    if args.servers:
        return KafkaTopic(spark, args.topic, args.servers, options)
    return _FILE_TOPIC_CLASSES[args.topic_format](spark, args.topic, options)


def _build_sink(spark: SparkSession, args: argparse.Namespace) -> Sink:
    if args.sink:
        return ConnectorSink(args.sink, dict(args.sink_option))
    if args.distinct_store:
        return DeduplicatingQuoteStore(spark, args.distinct_store)
    return QuoteStore(spark, args.store)


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.cadence, args.drain)


def _build_audit(args: argparse.Namespace) -> Audit:
    return Audit(args.actor) if args.actor else Audit()


def _list(args: argparse.Namespace) -> None:
    """List the registered jobs."""
    for name, job in sorted(JOBS.items()):
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    """Describe a job and its options."""
    job = JOBS[args.job]
    print(inspect.getdoc(job), end="\n\n")
    for parameter in _get_job_parameters(job):
        print(f"--set {parameter.name}=...  (default: {parameter.default})")


def _run(args: argparse.Namespace) -> None:
    """Run a job on a data directory."""
    job = JOBS[args.job]
    try:
        options = parse_job_options(job, args.set)
    except (ValueError, ArithmeticError) as error:
        raise SystemExit(f"tickloom run: bad --set: {error}") from None
    result_df = job(get_spark_session(), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _publish(args: argparse.Namespace) -> None:
    """Publish landed responses to a topic."""
    spark = get_spark_session()
    if args.json_files:
        responses = publish.stream_landed_files(spark, args.json_files)
    else:
        responses = publish.stream_landed_responses(spark, args.responses)
    rejects = publish.rejects_table(spark, args.rejects)
    query = publish.start_publishing(
        responses, _build_topic(spark, args), rejects, _build_schedule(args)
    )
    query.awaitTermination()


def _refine(args: argparse.Namespace) -> None:
    """Stream refined quotes from a topic into the store or another sink."""
    spark = get_spark_session()
    topic = _build_topic(spark, args)
    sink = _build_sink(spark, args)
    start_refining(
        topic, sink, _build_schedule(args), args.start, _build_audit(args)
    ).awaitTermination()


def _follow(args: argparse.Namespace) -> None:
    """Continuously update a derived table from the topic."""
    topic = _build_topic(get_spark_session(), args)
    if args.table == "alerts":
        query = alerts.start_alerts(topic, args.output, _build_schedule(args))
    else:
        query = _DERIVED_TABLE_STREAMS[args.table](
            topic.stream(), args.output, _build_schedule(args)
        )
    query.awaitTermination()


def _backfill(args: argparse.Namespace) -> None:
    """Refine retained messages in one batch run. A store receives only those not yet backfilled."""
    if args.servers and not (args.sink or args.label):
        raise SystemExit(
            "tickloom backfill: Kafka's partitions share no position; pass a --label"
        )
    spark = get_spark_session()
    messages = _build_topic(spark, args).read()
    sink = _build_sink(spark, args)
    if args.sink or args.label:
        load_messages(messages, sink, _build_audit(args), args.label or "backfill")
    else:
        backfill(messages, sink, _build_audit(args))


def _refill(args: argparse.Namespace) -> None:
    """Append topic rows that are missing from the store."""
    spark = get_spark_session()
    store = QuoteStore(spark, args.store)
    messages = _build_topic(spark, args).read()
    appended_df = append_missing_rows(store, messages, Audit(REFILL_ACTOR))
    print(f"refill: {appended_df.count()} rows")


def _compact(args: argparse.Namespace) -> None:
    """Deduplicate the store's closed days and compact its batches."""
    compact_closed_days(QuoteStore(get_spark_session(), args.store), args.before)


def _page(args: argparse.Namespace) -> None:
    """Refresh the market page tables."""
    spark = get_spark_session()
    store_options = dict(args.store_option)
    store_states = (
        read_store(spark, args.store, args.store_format, store_options) for _ in count()
    )
    page_options = Choices(args.symbol, args.date_from, args.date_to, args.amount)
    pages = iter_refreshed_pages(
        store_states, PageFolder(spark, args.output), page_options, args.cadence
    )
    for page in islice(pages, None if args.watch else 1):
        print(f"page: {page.status}")
        page.header.show(truncate=False, vertical=True)


def _add_key_value_argument(
    command: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    command.add_argument(
        flag,
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _topic_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--topic", required=True, help="a folder, or with --servers a topic name"
    )
    command.add_argument(
        "--topic-format", choices=_FILE_TOPIC_CLASSES, default="parquet"
    )
    command.add_argument("--servers", help="Kafka bootstrap servers")
    _add_key_value_argument(
        command, "--topic-option", "an option for Spark's reader or writer"
    )


def _sink_arguments(command: argparse.ArgumentParser) -> None:
    sink_group = command.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--store", help="folder of the Parquet store")
    sink_group.add_argument(
        "--distinct-store", help="the same, leaving out quotes it already has"
    )
    sink_group.add_argument(
        "--sink", help="a Spark format name, such as console or mongodb"
    )
    _add_key_value_argument(
        command, "--sink-option", "an option for that format's writer"
    )
    command.add_argument("--actor", help="for the audit columns; by default user@host")


def _schedule_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    command.add_argument(
        "--cadence", type=int, default=_TOPIC_TRIGGER_SECONDS, help="seconds per batch"
    )
    command.add_argument(
        "--drain", action="store_true", help="end when the input is used up"
    )


def _follow_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("table", choices=["alerts", *_DERIVED_TABLE_STREAMS])
    command.add_argument("--output", required=True, help="folder for the table")


def _job_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument("job", choices=sorted(JOBS), metavar="JOB")


def _run_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("--data", required=True, help="folder with the input tables")
    _add_key_value_argument(command, "--set", "one of the job's choices")
    command.add_argument("--output", help="new Parquet folder for the result")
    command.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def _landing_arguments(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--responses", help="Parquet table of landed responses")
    source_group.add_argument(
        "--json-files", help="folder of line-delimited JSON files"
    )
    command.add_argument(
        "--rejects", required=True, help="table for what cannot be published"
    )


def _page_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--store", help="path of the store, unless its format needs none"
    )
    command.add_argument("--store-format", default="parquet")
    _add_key_value_argument(
        command, "--store-option", "an option for that format's reader"
    )
    command.add_argument("--output", required=True, help="folder that keeps the page")
    command.add_argument("--symbol")
    command.add_argument("--date-from", type=date.fromisoformat)
    command.add_argument("--date-to", type=date.fromisoformat)
    command.add_argument(
        "--amount", type=float, default=0.0, help="units to convert to USD"
    )
    command.add_argument("--watch", action="store_true", help="refresh until stopped")
    command.add_argument(
        "--cadence", type=int, default=POLL_SECONDS, help="seconds per refresh"
    )


def _store_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument("--store", required=True, help="folder of the Parquet store")


_COMMANDS = {
    "publish": (_publish, _landing_arguments, _topic_arguments, _schedule_arguments),
    "refine": (_refine, _topic_arguments, _sink_arguments, _schedule_arguments),
    "follow": (_follow, _follow_arguments, _topic_arguments, _schedule_arguments),
    "backfill": (_backfill, _topic_arguments, _sink_arguments),
    "refill": (_refill, _topic_arguments, _store_argument),
    "compact": (_compact, _store_argument),
    "page": (_page, _page_arguments),
    "run": (_run, _job_argument, _run_arguments),
    "list": (_list,),
    "describe": (_describe, _job_argument),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, *argument_groups) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for add_arguments in argument_groups:
            add_arguments(command)
    subparsers.choices["publish"].set_defaults(cadence=POLL_SECONDS)
    subparsers.choices["refine"].add_argument(
        "--start", choices=START_POSITIONS, default="earliest"
    )
    subparsers.choices["backfill"].add_argument(
        "--label", help="load all messages under this name, which a store takes once"
    )
    subparsers.choices["compact"].add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first day that is still open",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        args.action(args)
    except AnalysisException as error:
        error_message = _PATH_ERROR_MESSAGES.get(error.getCondition())
        if error_message is None:
            raise
        [path] = error.getMessageParameters().values()
        raise SystemExit(f"tickloom: {path} {error_message}") from None
