"""Declarative definitions of the staging views, the Gold star schema and its thirty data tests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from venuelake.concurrency import parallel_map
from venuelake.operators.checks import DataTest, require_passed, run_tests
from venuelake.operators.ranking import most_common
from venuelake.schemas import SERVICE_KINDS, SILVER_SCHEMAS, service_columns
from venuelake.sources.catalog import qualify_name, quote_identifier
from venuelake.sources.releases import BASE_PART, Release
from venuelake.sources.tables import Datasets, materialize_report


@dataclass(frozen=True)
class Relation:
    """A Gold relation, defined as a projection of one Silver dataset with optional deduplication."""

    dataset: str
    columns: Sequence[str]
    distinct: bool = True

    def build(self, silver: Datasets) -> DataFrame:
        """Build the relation from a Silver snapshot."""
        df = silver[self.dataset].select(*self.columns)
        return df.distinct() if self.distinct else df


# Dimensions linked to clubs through bridge tables: the source Silver dataset and the dimension's columns, key first.
MEMBERS = {
    kind: (dataset, service_columns(kind)) for kind, dataset in SERVICE_KINDS.items()
}
MEMBERS["plan"] = ("club_plans", ["plan_name"])

_CLUB_COLUMNS = [
    name
    for name in SILVER_SCHEMAS["clubs"].names
    if name not in ("distance", "source_url")
]

DIMENSIONS = {
    "dim_club": Relation("clubs", _CLUB_COLUMNS, distinct=False),
    **{
        f"dim_{kind}": Relation(dataset, columns)
        for kind, (dataset, columns) in MEMBERS.items()
    },
}

CHILDREN = {
    **{
        f"bridge_club_{kind}": Relation(name, ["location_id", key])
        for kind, (name, (key, *_)) in MEMBERS.items()
    },
    "fact_schedule": Relation(
        "schedules", ["location_id", "day_name", "opening_hours"], distinct=False
    ),
}

RELATIONS = DIMENSIONS | CHILDREN

_PARENTS = {relation.columns[0]: name for name, relation in DIMENSIONS.items()}
_CHILD_COLUMNS = [
    (name, column) for name, relation in CHILDREN.items() for column in relation.columns
]

GOLD_TESTS = (
    *(
        DataTest(kind, name, key)
        for key, name in _PARENTS.items()
        for kind in ("not_null", "unique")
    ),
    *(DataTest("not_null", name, column) for name, column in _CHILD_COLUMNS),
    *(
        DataTest("relationships", name, key, (_PARENTS[key], key))
        for name, key in _CHILD_COLUMNS
        if key in _PARENTS
    ),
)


def create_staging_views(spark: SparkSession, schema: str) -> list[str]:
    """Create or replace a ``stg_`` view with the declared columns over each warehouse table.

    Table and column names are case-insensitive. No view is replaced if any table or column is missing.
    """

    def build_query(dataset: str) -> str:
        source = qualify_name(schema, dataset.upper())
        if not spark.catalog.tableExists(source):
            raise LookupError(f"source table {source} is missing")
        source_columns = {
            column.lower(): column for column in spark.table(source).columns
        }
        if missing := [
            name for name in SILVER_SCHEMAS[dataset].names if name not in source_columns
        ]:
            raise LookupError(f"source table {source} lacks the columns {missing}")
        projection = (
            f"{quote_identifier(source_columns[name])} AS {name}"
            for name in SILVER_SCHEMAS[dataset].names
        )
        return f"SELECT {', '.join(projection)} FROM {source}"

    queries = parallel_map(spark, build_query, SILVER_SCHEMAS)
    return _create_views(
        spark,
        schema,
        {f"stg_{dataset}": sql for dataset, sql in zip(SILVER_SCHEMAS, queries)},
    )


def create_gold_views(spark: SparkSession, schema: str) -> list[str]:
    """Create or replace the ten Gold relations as views over the staging views."""

    def build_query(relation: Relation) -> str:
        source = qualify_name(schema, f"stg_{relation.dataset}")
        return f"SELECT {'DISTINCT' if relation.distinct else 'ALL'} {', '.join(relation.columns)} FROM {source}"

    return _create_views(
        spark,
        schema,
        {name: build_query(relation) for name, relation in RELATIONS.items()},
    )


def _create_views(
    spark: SparkSession, schema: str, selects: Mapping[str, str]
) -> list[str]:
    statements = [
        f"CREATE OR REPLACE VIEW {qualify_name(schema, name)} AS {sql}"
        for name, sql in selects.items()
    ]
    parallel_map(spark, spark.sql, statements)
    return list(selects)


def serve(release: Release, schema: str) -> None:
    """Expose a Gold release as ten ``published_`` views for tools that query the catalog.

    Each view filters on the run partition named by the single-row ``published_run`` view. One catalog update therefore
    switches all ten atomically, and a query that joins them sees a consistent release.
    """
    spark = release.spark
    run_view = qualify_name(schema, "published_run")

    def build_query(name: str) -> str:
        all_runs = f"parquet.{quote_identifier(f'{release.root}/{name}')}"
        return f"SELECT {', '.join(RELATIONS[name].columns)} FROM {all_runs} WHERE run = (SELECT run FROM {run_view})"

    existing = {
        view.viewName
        for view in spark.sql(f"SHOW VIEWS IN {quote_identifier(schema)}").collect()
    }
    spark.sql(f"CREATE VIEW IF NOT EXISTS {run_view} AS SELECT '' AS run")
    views = {f"published_{name}": build_query(name) for name in RELATIONS}
    _create_views(
        spark,
        schema,
        {view: sql for view, sql in views.items() if view not in existing},
    )
    (run_id,) = {
        release.path(name, BASE_PART).rpartition("/run=")[2] for name in RELATIONS
    }
    spark.sql(f"ALTER VIEW {run_view} AS SELECT '{run_id}' AS run")


def read_gold_views(spark: SparkSession, schema: str) -> Datasets:
    """Read the ten Gold views in a schema, keyed by name."""
    return dict(
        zip(
            RELATIONS,
            parallel_map(
                spark, lambda name: spark.table(qualify_name(schema, name)), RELATIONS
            ),
        )
    )


def build_gold_relations(silver: Datasets) -> Datasets:
    """Build the ten Gold relations directly from Silver. A service ID gets one dimension row per text variant."""
    return {name: relation.build(silver) for name, relation in RELATIONS.items()}


def build_conformed_gold_relations(silver: Datasets) -> Datasets:
    """Build the Gold relations, keeping only the most frequent text variant for each service ID."""
    model = build_gold_relations(silver)
    for kind, dataset in SERVICE_KINDS.items():
        key, *attributes = service_columns(kind)
        model[f"dim_{kind}"] = most_common(silver[dataset], [key], attributes).select(
            key, *attributes
        )
    return model


def check_gold(model: Datasets, report_root: str, gate: bool = False) -> DataFrame:
    """Run all thirty tests and publish ``test_report``. If ``gate`` is set, raise afterwards unless all passed."""
    report = materialize_report(run_tests(model, GOLD_TESTS))
    Release.current(report.sparkSession, report_root).replace(
        {"test_report": report.coalesce(1)}
    ).publish()
    if gate:
        require_passed(report, "The Gold tests")
    return report


def publish_gold(model: Datasets, release: Release) -> Release:
    """Write the ten relations, test the written data, and publish them atomically only if all tests pass."""
    draft = release.replace(model)
    draft = draft.replace(
        {
            "test_report": run_tests(
                {name: draft.read(name) for name in RELATIONS}, GOLD_TESTS
            )
        }
    )
    require_passed(draft.read("test_report"), "The Gold tests")
    return draft.publish()
