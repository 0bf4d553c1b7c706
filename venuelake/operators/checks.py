"""Declarative data quality tests. ``run_tests`` builds a report, and ``require_passed`` raises if any test failed."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.operators.joins import union_all
from venuelake.sources.tables import create_small_dataframe

RelationColumn = tuple[str, str]

TEST_KINDS = ("not_null", "unique", "relationships")

MAX_REPORTED_FAILURES = 30


class CheckFailed(Exception):
    """Raised when a required data quality check fails."""


@dataclass(frozen=True)
class DataTest:
    """A data quality test on a single column.

    ``not_null`` counts a failure for each null, ``unique`` for each duplicated non-null value, and
    ``relationships`` for each row whose non-null value is missing from the ``parent`` column.
    """

    kind: str
    relation: str
    column: str
    parent: RelationColumn | None = None

    def __post_init__(self) -> None:
        if self.kind not in TEST_KINDS:
            raise ValueError(f"unknown kind of test: {self.kind}")
        if (self.kind == "relationships") != (self.parent is not None):
            raise ValueError("a relationships test, and no other, names a parent")

    @property
    def subject(self) -> RelationColumn:
        """The relation and column under test."""
        return self.relation, self.column


def run_tests(
    relations: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return one row per test: ``test_name``, ``relation_name``, ``column_name``, ``failures`` and ``passed``.

    A parent column and the foreign keys that reference it form a column group (``family``). A single aggregation
    counts the rows per value for each ``member`` of each group, and all results are derived from those counts. Each
    relation is therefore scanned once regardless of its number of tests, no relations are joined, and hot keys are
    partially aggregated before the shuffle.
    """
    groups = _group_related_columns(tests)
    failures = _count_failures_per_column(
        _unpivot_tested_columns(relations, groups, tests), members=max(map(len, groups))
    )

    def build_test_row(test: DataTest) -> tuple:
        group = next(
            group
            for group in groups
            if test.subject in group and test.parent in (None, group[0])
        )
        return test.kind, *test.subject, groups.index(group), group.index(test.subject)

    schema = "test_name string, relation_name string, column_name string, family int, member int"
    tests_df = create_small_dataframe(
        failures.sparkSession, [build_test_row(test) for test in tests], schema
    )
    # Safe to broadcast: there are three rows per tested column, regardless of the size of the relations.
    report = tests_df.join(
        F.broadcast(failures), ["test_name", "family", "member"], "left"
    ).fillna(0)
    return report.drop("family", "member").withColumn("passed", F.col("failures") == 0)


def require_passed(
    report: DataFrame, check_name: str, passed: Column | str = "passed"
) -> None:
    """Raise ``CheckFailed`` unless ``passed`` is true in every row of the report."""
    failed_rows = (
        report.filter(~F.equal_null(passed, F.lit(True)))
        .drop("passed")
        .take(MAX_REPORTED_FAILURES)
    )
    if failed_rows:
        raise CheckFailed(
            f"{check_name} failed: {[row.asDict() for row in failed_rows]}"
        )


def _group_related_columns(tests: Sequence[DataTest]) -> list[list[RelationColumn]]:
    """Group each parent column with its foreign keys, parent first. Any other tested column gets its own group."""
    groups: dict[RelationColumn, list[RelationColumn]] = {}
    for test in sorted(tests, key=lambda test: test.parent is None):
        if test.parent:
            groups.setdefault(test.parent, [test.parent]).append(test.subject)
        elif not any(test.subject in members for members in groups.values()):
            groups[test.subject] = [test.subject]
    return list(groups.values())


def _unpivot_tested_columns(
    relations: Mapping[str, DataFrame],
    groups: list[list[RelationColumn]],
    tests: Sequence[DataTest],
) -> DataFrame:
    """Unpivot to one row per tested cell: ``family``, ``member``, ``is_null`` and one value column per data type.

    Values are omitted for a column that is only tested for nulls, so it adds just two keys to the aggregation.
    """
    compared_columns = {
        column
        for test in tests
        if test.kind != "not_null"
        for column in (test.subject, test.parent)
    }
    group_types = [
        relations[relation].schema[column].dataType.simpleString()
        for (relation, column), *_ in groups
    ]
    typed_nulls = {
        data_type: F.lit(None).cast(data_type)
        for data_type in dict.fromkeys(group_types)
    }
    cells = defaultdict(list)
    for group_idx, (members, data_type) in enumerate(zip(groups, group_types)):
        for member_idx, (relation, column) in enumerate(members):
            typed_value = (
                {data_type: F.col(column).try_cast(data_type)}
                if (relation, column) in compared_columns
                else {}
            )
            values = (typed_nulls | typed_value).values()
            cells[relation].append(
                F.struct(F.lit(group_idx), F.lit(member_idx), F.isnull(column), *values)
            )
    names = [
        "family",
        "member",
        "is_null",
        *(f"value_{i}" for i in range(len(typed_nulls))),
    ]
    return union_all(
        relations[name].select(F.inline(F.array(*structs)).alias(*names))
        for name, structs in cells.items()
    )


def _count_failures_per_column(cells: DataFrame, members: int) -> DataFrame:
    """Count ``failures`` per ``family`` and ``member`` for every ``test_name``, whether or not it was declared."""
    rows_by_member = F.array(
        *(F.count_if(F.col("member") == member_idx) for member_idx in range(members))
    )
    value_counts = cells.groupBy(*cells.drop("member").columns).agg(
        rows_by_member.alias("rows_by_member")
    )
    member_counts = value_counts.select(
        "family",
        "is_null",
        F.get("rows_by_member", 0).alias("parent_rows"),
        F.posexplode("rows_by_member").alias("member", "row_count"),
    )
    failures = member_counts.groupBy("family", "member").agg(
        total("row_count", where=F.col("is_null")).alias("not_null"),
        F.count_if(F.expr("NOT is_null AND row_count > 1")).alias("unique"),
        total("row_count", where=F.expr("NOT is_null AND parent_rows = 0")).alias(
            "relationships"
        ),
    )
    return failures.unpivot(
        ["family", "member"], list(TEST_KINDS), "test_name", "failures"
    )
