"""Run the jobs and reports from the command line. Cluster settings come from ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from venuelake.catalogue import QUERIES
from venuelake.operators.checks import CheckFailed, require_passed
from venuelake.operators.days import filter_days
from venuelake.plans.dashboard.refresh import refresh_dashboard
from venuelake.plans.history.refresh import refresh_history
from venuelake.plans.lake import daily, gold, pages, silver_job, warehouse
from venuelake.plans.lake.records import load_records
from venuelake.plans.quality import datasets
from venuelake.session import build_session
from venuelake.sources import bronze
from venuelake.sources.catalog import ensure_schema
from venuelake.sources.tables import (
    BYTES_PER_BATCH,
    Datasets,
    read_datasets,
    records_root,
)
from venuelake.sources.topic import MESSAGES_PER_BATCH, FolderTopic, KafkaTopic, Topic
from venuelake.streaming.drain import drain_folder, drain_to_bronze
from venuelake.streaming.lineage import build_message_lineage
from venuelake.streaming.silver import topic_to_silver

MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "a name that 'list' shows"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {
        "help": "write the whole result here as Parquet, instead of showing its first rows"
    },
    "--pages": {"required": True, "help": "Parquet table of fetched pages"},
    "--lake": {"required": True, "help": "root folder of all layers"},
    "--schema": {"required": True, "help": "catalog schema of the warehouse"},
    "--warehouse": {
        "required": True,
        "help": "folder for the schema's files, if the schema is new",
    },
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "run date, like 2026-09-05",
    },
    "--dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "run dates (default: all that have input)",
    },
    "--topic": {
        "required": True,
        "help": "folder of messages, or with --brokers the name of a Kafka topic",
    },
    "--brokers": {"help": "Kafka bootstrap servers"},
    "--batch-size": {
        "type": int,
        "default": MESSAGES_PER_BATCH,
        "help": "most messages per batch",
    },
    "--batch-bytes": {
        "type": int,
        "default": BYTES_PER_BATCH,
        "help": "for a folder: most bytes per batch instead",
    },
    "--bronze": {"required": True, "help": "Bronze folder"},
    "--silver": {"required": True, "help": "Silver folder"},
    "--history": {
        "required": True,
        "help": "folder of the incrementally loaded tables",
    },
    "--quarantine": {"required": True, "help": "folder for unusable input"},
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--reports": {"required": True, "help": "folder for the reports"},
    "--strict": {"action": "store_true", "help": "fail if a check fails"},
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job or report on a directory of input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily pipeline from fetched pages to published Gold. Fails if any run date is not published."""
    summary_df = daily.run_days(
        spark.read.parquet(args.pages),
        args.lake,
        args.schema,
        args.dates,
        args.batch_size,
    )
    if args.dates:
        summary_df = filter_days(summary_df, "run_date", args.dates)
    _show(summary_df.orderBy("run_date"))
    require_passed(
        summary_df.select("run_date", "failed_tests", "published"),
        "The daily run",
        passed="published",
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one message per club in the fetched pages."""
    pages.publish_pages(
        spark.read.parquet(args.pages), _create_topic(args), args.quarantine
    )


def drain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drain the topic into Bronze."""
    topic = _create_topic(args, args.batch_size)
    paths = (args.bronze, args.quarantine, args.checkpoint)
    if args.brokers:
        drain_to_bronze(topic.stream(spark), *paths)
    else:
        drain_folder(spark, topic, *paths, args.batch_size)


def trace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a directory of messages into Bronze and Silver, and record each message's lineage."""
    lineage_df = build_message_lineage(
        spark, FolderTopic(args.topic), args.lake, args.batch_size
    )
    _show(lineage_df.groupBy("outcome").count())


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact Bronze date partitions into a few large files."""
    for day in args.dates or bronze.list_bronze_days(spark, args.bronze):
        print(f"{day}: {bronze.compact_day(spark, args.bronze, day)} files before")


def build_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, validate and publish the six Silver datasets from Bronze."""
    days = args.dates or bronze.list_bronze_days(spark, args.bronze)
    release = silver_job.build_silver(spark, args.bronze, args.silver, days)
    _show(
        release.read_days("key_report", "run_date", days).orderBy("run_date", "dataset")
    )


def stream_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert new topic messages into the six Silver tables that hold each club's latest record."""
    topic = _create_topic(args, args.batch_size, args.batch_bytes)
    topic_to_silver(topic.stream(spark), args.silver, args.quarantine, args.checkpoint)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and preview the stored Silver datasets for one run date."""
    silver_datasets = _read_silver_day(spark, args)
    _show(datasets.validate(spark, silver_datasets, args.reports, args.strict))
    _show(datasets.build_previews(silver_datasets))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the Silver datasets for one run date into the warehouse tables."""
    ensure_schema(spark, args.schema, args.warehouse)
    _show(warehouse.load_day(spark, args.date, args.silver, args.schema))


def build_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the staging and Gold views over the warehouse tables. Fails unless all thirty data tests pass."""
    gold.create_staging_views(spark, args.schema)
    gold.create_gold_views(spark, args.schema)
    _show(
        gold.check_gold(
            gold.read_gold_views(spark, args.schema), args.reports, gate=True
        )
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard tables from the Silver datasets for one run date."""
    _show(
        refresh_dashboard(_read_silver_day(spark, args), args.reports).read("overview")
    )


def load_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new Bronze files into the data directory's records table, which feeds the history tables and reports."""
    release = load_records(spark, args.bronze, records_root(args.data))
    print(f"{len(release.notes.get('days', ()))} days in {release.number} loads")


def merge_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new Bronze records into the club, club version, bridge, scrape date and daily summary tables."""
    print(
        "Merged:",
        ", ".join(map(str, refresh_history(spark, args.data, args.history)))
        or "nothing new",
    )


COMMANDS: dict[str, tuple[Command, str]] = {
    "query": (query, "name --data --output"),
    "daily": (run_daily, "--pages --lake --schema --dates --batch-size"),
    "publish": (publish, "--pages --topic --brokers --quarantine"),
    "drain": (
        drain,
        "--topic --brokers --batch-size --bronze --quarantine --checkpoint",
    ),
    "trace": (trace, "--topic --lake --batch-size"),
    "compact": (compact, "--bronze --dates"),
    "silver": (build_silver, "--bronze --silver --dates"),
    "live-silver": (
        stream_silver,
        "--topic --brokers --batch-size --batch-bytes --silver --quarantine --checkpoint",
    ),
    "validate": (validate, "--silver --date --reports --strict"),
    "load": (load, "--silver --date --schema --warehouse"),
    "gold": (build_gold, "--schema --reports"),
    "dashboard": (dashboard, "--silver --date --reports"),
    "records": (load_bronze, "--bronze --data"),
    "history": (merge_history, "--data --history"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a data quality check fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        sys.stdout.write(
            "".join(
                f"{name:26} {inspect.getdoc(function)}\n"
                for name, function in QUERIES.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("venuelake").setLevel(logging.INFO)
    command, _ = COMMANDS[args.command]
    try:
        command(spark or build_session(), args)
    except CheckFailed as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="venuelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named jobs and reports.")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _create_topic(
    args: argparse.Namespace,
    messages_per_batch: int = MESSAGES_PER_BATCH,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> Topic:
    if args.brokers:
        return KafkaTopic(
            args.topic, {"kafka.bootstrap.servers": args.brokers}, messages_per_batch
        )
    return FolderTopic(args.topic, bytes_per_batch)


def _read_silver_day(spark: SparkSession, args: argparse.Namespace) -> Datasets:
    return read_datasets(spark, silver_job.day_paths(spark, args.silver, args.date))
