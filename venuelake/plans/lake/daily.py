"""The daily run: fetched pages to tested and published Gold.

A stage is a function of the run and of its run dates, and returns what it has counted for each date. No stage
takes its date from the clock, so a retry after midnight works on the same folders.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.functions.dates import local_date
from venuelake.operators.days import filter_days, count_rows_per_day
from venuelake.operators.joins import row_count
from venuelake.plans.lake import gold
from venuelake.plans.lake.pages import messages_and_report
from venuelake.plans.lake.run_log import DayLog, Metrics, run_summary
from venuelake.plans.lake.silver_job import build_silver
from venuelake.plans.lake.warehouse import load_day
from venuelake.schemas import DAY_COLUMN, INTEGER, struct_of
from venuelake.sources.bronze import read_lines
from venuelake.sources.catalog import ensure_schema
from venuelake.sources.files import Folder, generate_unique_name
from venuelake.sources.landing import land_batch, read_landed
from venuelake.sources.releases import Release
from venuelake.sources.topic import MESSAGES_PER_BATCH, FolderTopic
from venuelake.streaming.drain import drain_folder

logger = logging.getLogger(__name__)

DailyMetrics = dict[date, Metrics]
Stage = Callable[..., DailyMetrics]


@dataclass
class Run:
    """What the stages share. ``pages`` has the column ``run_date``, and ``draft`` is the loaded date's Gold."""

    spark: SparkSession
    lake: Folder
    schema: str
    pages: DataFrame
    logs: dict[date, DayLog]
    messages_per_batch: int
    failed: set[date] = field(default_factory=set)
    staging_views: Sequence[str] = ()
    gold_views: Sequence[str] = ()
    draft: Release | None = None


def run_days(
    pages: DataFrame,
    lake_root: str,
    schema: str,
    run_dates: Sequence[date] | None = None,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Take each run date's pages through all stages, and return ``run_summary``.

    A page belongs to the local date of its ``fetched_at``; by default all dates of ``pages`` run. A failed stage
    is tried once more, and then the date's later stages are skipped and the next date goes on. Calling this again
    resumes the unfinished dates, and repeats those that have gained pages, as after a second crawl.

    Up to Silver every date has folders of its own, so the dates of a backfill share one pass per stage. The
    warehouse holds a single date, so from there on they go one at a time, in order.
    """
    spark = pages.sparkSession
    lake = Folder(pages.sparkSession, lake_root)
    ensure_schema(spark, schema, lake.path("warehouse"))
    if (served := Release.current(spark, lake.path("gold"))).number:
        gold.serve(served, schema)
    dated = _with_run_date(pages, run_dates)
    fetched = count_rows_per_day(dated, "run_date")
    wanted = sorted(fetched if run_dates is None else set(run_dates))
    run = Run(
        spark,
        lake,
        schema,
        dated,
        {day: DayLog(lake, day) for day in wanted},
        messages_per_batch,
    )
    for day in wanted:
        run.logs[day].begin(fetched.get(day, 0))

    def not_past(stage: Stage) -> list[date]:
        return [
            day for day in wanted if not run.logs[day].has_succeeded(stage.__name__)
        ]

    for stage in (publish_records, drain_topic, write_silver):
        _run_stage(run, stage, not_past(stage))
    for day in not_past(publish_gold):
        # Another date may have been loaded since a stop, so a resumed date starts again from the load.
        for stage in (load_tables, build_staging, build_gold, check_gold, publish_gold):
            _run_stage(run, stage, [day])
    return run_summary(spark, lake_root)


def publish_records(run: Run, *days: date) -> DailyMetrics:
    """Publish the records of the dates' pages to the topic, and report the unreadable pages. Each is taken once."""
    topic = run.lake.path("topic")
    report = run.lake.path("quarantine/pages")
    published = read_landed(run.spark, topic, struct_of(msg_partition=INTEGER), days)
    taken = (
        read_landed(run.spark, report, struct_of(fetch_id=INTEGER), days)
        .union(published)
        .distinct()
    )
    new_pages = filter_days(run.pages, "run_date", days).join(
        taken, "fetch_id", "left_anti"
    )
    with messages_and_report(new_pages) as (messages, unreadable):
        batch = generate_unique_name("pages")
        land_batch(
            messages.withColumn("day", local_date("produced_at")), "day", topic, batch
        )
        land_batch(
            unreadable.withColumn("day", local_date("fetched_at")).hint("rebalance"),
            "day",
            report,
            batch,
        )
    return {}


def drain_topic(run: Run, *days: date) -> DailyMetrics:
    """Drain the topic into Bronze, and count the dates' lines."""
    topic, bronze, quarantine, checkpoint = map(
        run.lake.path, ("topic", "bronze", "quarantine/messages", "checkpoint")
    )
    drain_folder(
        run.spark,
        FolderTopic(topic),
        bronze,
        quarantine,
        checkpoint,
        run.messages_per_batch,
    )
    return {
        day: {"records": lines}
        for day, lines in count_rows_per_day(
            read_lines(run.spark, bronze, days), DAY_COLUMN
        ).items()
    }


def write_silver(run: Run, *days: date) -> DailyMetrics:
    """Build, check and publish the dates' Silver datasets."""
    build_silver(run.spark, run.lake.path("bronze"), run.lake.path("silver"), days)
    return {}


def load_tables(run: Run, day: date) -> DailyMetrics:
    """Replace the warehouse tables with the date's Silver datasets."""
    load_day(run.spark, day, run.lake.path("silver"), run.schema)
    return {}


def build_staging(run: Run, _day: date) -> DailyMetrics:
    """Create or replace the staging views. They follow their tables, so once in a run is enough."""
    run.staging_views = run.staging_views or gold.create_staging_views(
        run.spark, run.schema
    )
    return {}


def build_gold(run: Run, day: date) -> DailyMetrics:
    """Create or replace the Gold views, write their rows as a draft, and count its clubs, cities and hours."""
    run.gold_views = run.gold_views or gold.create_gold_views(run.spark, run.schema)
    run.draft = Release.current(run.spark, run.lake.path("gold")).replace(
        gold.read_gold_views(run.spark, run.schema)
    )
    clubs, hours = map(run.draft.read, ("dim_club", "fact_schedule"))
    counted = clubs.agg(
        F.count("*").alias("clubs"), F.count_distinct("city_state").alias("cities")
    )
    return {day: counted.withColumn("schedule_rows", row_count(hours)).first().asDict()}


def check_gold(run: Run, day: date) -> DailyMetrics:
    """Test the draft and store the report. Failed tests are a finding, not an error to retry."""
    written = {name: run.draft.read(name) for name in gold.RELATIONS}
    report = gold.check_gold(written, run.lake.path(f"test_reports/{day}"))
    return {
        day: {
            "failed_tests": sum(
                not test.passed for test in report.take(len(gold.GOLD_TESTS))
            )
        }
    }


def publish_gold(run: Run, day: date) -> DailyMetrics:
    """Publish a date that has clubs and passed all tests, unless a later one is being served already."""
    release = run.draft
    figures = run.logs[day].figures
    is_sound = figures["clubs"] > 0 and figures["failed_tests"] == 0
    # A date that was started over comes after its own earlier start, and before any later date.
    edition = [str(day), run.logs[day].starts]
    if is_sound and release.notes.get("edition", []) < edition:
        release = run.draft = release.publish(edition=edition)
    if is_published := release.notes.get("edition") == edition:
        gold.serve(Release.current(run.spark, release.root), run.schema)
    return {day: {"published": int(is_published)}}


def _with_run_date(pages: DataFrame, run_dates: Sequence[date] | None) -> DataFrame:
    if run_dates:
        # A filter on the local date cannot reach the scan. This wider one does, and skips the older crawls.
        earliest = min(run_dates) - timedelta(days=1)
        latest = max(run_dates) + timedelta(days=2)
        pages = pages.filter(F.col("fetched_at").between(earliest, latest))
    return pages.withColumn("run_date", local_date("fetched_at"))


def _run_stage(run: Run, stage: Stage, days: Sequence[date]) -> None:
    for day in run.failed.intersection(days):
        run.logs[day].record(stage.__name__, "skipped")
    due = [day for day in days if day not in run.failed]
    if due and not _attempt(run, stage, due):
        # The retry takes one date at a time, so that a bad date cannot fail the others.
        run.failed.update(day for day in due if not _attempt(run, stage, [day]))


def _attempt(run: Run, stage: Stage, days: Sequence[date]) -> bool:
    try:
        counts = stage(run, *days)
    except Exception as error:
        logger.exception(
            "Stage %s failed for %s", stage.__name__, ", ".join(map(str, days))
        )
        for day in days:
            run.logs[day].record(
                stage.__name__, "failed", error=f"{type(error).__name__}: {error}"
            )
        return False
    for day in days:
        run.logs[day].record(stage.__name__, "succeeded", counts.get(day))
    return True
