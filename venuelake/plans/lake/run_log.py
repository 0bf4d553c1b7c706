"""Run log for the daily pipeline: one small JSON file per stage attempt, stored under ``run_log/<date>``."""

import json
from datetime import UTC, date, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.sources.files import Folder

ENTRY_SCHEMA = """run_date date, entry int, logged_at timestamp, stage string, outcome string, error string,
    figures map<string, bigint>"""

# Stage name that marks the start or restart of a date's run.
BEGIN = "begin"

METRIC_NAMES = ("pages", "records", "clubs", "cities", "schedule_rows", "failed_tests")

# Counts reported by a stage, keyed by metric name.
Metrics = dict[str, int]


class DayLog:
    """The log entries for one run date, including those from earlier interrupted runs."""

    def __init__(self, lake: Folder, run_date: date) -> None:
        self._lake, self._run_date = lake, run_date
        self._entries = [
            json.loads(lake.read_text(path))
            for path in lake.glob(f"run_log/{run_date}/*.json")
        ]

    def record(
        self,
        stage: str,
        outcome: str,
        metrics: Metrics | None = None,
        error: str | None = None,
    ) -> None:
        """Append a log entry. ``outcome`` is ``succeeded``, ``failed`` or ``skipped``."""
        entry_number = len(self._entries)
        entry = {
            "run_date": str(self._run_date),
            "entry": entry_number,
            "logged_at": datetime.now(UTC).isoformat(),
            "stage": stage,
            "outcome": outcome,
            "error": error,
            "figures": metrics or {},
        }
        self._lake.create_text(
            f"run_log/{self._run_date}/{entry_number:06d}.json", json.dumps(entry)
        )
        self._entries.append(entry)

    def begin(self, page_count: int) -> None:
        """Start or restart this date's run, unless it was last started with the same page count."""
        if self.figures.get("pages") != page_count:
            self.record(BEGIN, "succeeded", {"pages": page_count})

    def has_succeeded(self, stage: str) -> bool:
        """Return whether the stage has succeeded since this date's run was last started or restarted."""
        current_entries = takewhile(
            lambda entry: entry["stage"] != BEGIN, reversed(self._entries)
        )
        return any(
            entry["stage"] == stage and entry["outcome"] == "succeeded"
            for entry in current_entries
        )

    @property
    def starts(self) -> int:
        """The number of times this date's run has been started."""
        return sum(entry["stage"] == BEGIN for entry in self._entries)

    @property
    def figures(self) -> Metrics:
        """The latest value of each metric across all stages."""
        return {
            name: value
            for entry in self._entries
            for name, value in entry["figures"].items()
        }


def read_run_log(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read all stage attempts, each with its outcome and its metrics or error."""
    lake = Folder(spark, lake_root)
    paths = [lake.path("run_log")] if lake.exists("run_log") else []
    return spark.read.schema(ENTRY_SCHEMA).json(paths, recursiveFileLookup=True)


def run_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return each run date's latest metrics, its ``published`` status, and the date Gold was serving at that point."""
    attempts = read_run_log(spark, lake_root).groupBy("run_date", "stage")
    stages = attempts.agg(
        F.max_by("figures", "entry").alias("latest"),
        F.sum("figures.published").alias("releases"),
    )
    summary_df = stages.groupBy("run_date").agg(
        *(total(f"latest.{name}").alias(name) for name in METRIC_NAMES),
        (total("latest.published") > 0).alias("published"),
        F.when(F.sum("releases") > 0, F.col("run_date")).alias("serving_date"),
    )
    return summary_df.withColumn(
        "serving_date", F.max("serving_date").over(Window.orderBy("run_date"))
    )
