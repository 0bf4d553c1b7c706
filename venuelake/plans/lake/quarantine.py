"""Quarantine the Silver rows that would fail the Gold tests, and publish Gold from the valid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.concurrency import parallel_map
from venuelake.operators.joins import skew_aware_join, union_all
from venuelake.plans.lake.gold import build_conformed_gold_relations, publish_gold
from venuelake.schemas import SILVER_KEYS
from venuelake.sources.releases import Release
from venuelake.sources.tables import Datasets
from venuelake.sources.workspace import scratch_folder, store


def classify_rows(silver: Datasets, output_dir: str) -> Datasets:
    """Label each dataset's distinct rows with an ``outcome`` and the number of ``copies`` with that outcome.

    Outcomes, in order of precedence: ``null_key``; ``repeat`` for exact duplicates after the first occurrence;
    ``conflict`` for differing club rows that share an ID; ``orphan`` for child rows without a valid club; otherwise
    ``kept``. Duplicates are pre-aggregated before the shuffle. The results are written to ``output_dir``.
    """

    def count_occurrences(dataset: str) -> DataFrame:
        return silver[dataset].groupBy(*silver[dataset].columns).count()

    def classify(dataset: str, df: DataFrame, first_row_outcome: Column) -> DataFrame:
        has_null_key = F.array_contains(
            F.array(*map(F.isnull, SILVER_KEYS[dataset])), True
        )
        valid_key_outcomes = F.create_map(
            first_row_outcome, F.lit(1), F.lit("repeat"), F.col("count") - 1
        )
        outcomes = F.when(
            has_null_key, F.create_map(F.lit("null_key"), "count")
        ).otherwise(valid_key_outcomes)
        classified_df = df.select(
            *silver[dataset].columns, F.explode(outcomes).alias("outcome", "copies")
        )
        return store(classified_df.filter("copies > 0"), f"{output_dir}/{dataset}")

    clubs = count_occurrences("clubs")
    clubs = skew_aware_join(
        clubs,
        clubs.groupBy("location_id").agg(F.count("*").alias("versions")),
        ["location_id"],
    )
    clubs = classify(
        "clubs", clubs, F.when(F.col("versions") > 1, "conflict").otherwise("kept")
    )
    valid_club_ids = clubs.filter("outcome = 'kept'").select(
        "location_id", F.lit(True).alias("has_club")
    )

    def classify_child(dataset: str) -> DataFrame:
        joined_df = skew_aware_join(
            count_occurrences(dataset), valid_club_ids, ["location_id"], "left"
        )
        return classify(
            dataset, joined_df, F.when(F.col("has_club"), "kept").otherwise("orphan")
        )

    children = [dataset for dataset in silver if dataset != "clubs"]
    return {
        "clubs": clubs,
        **dict(
            zip(children, parallel_map(clubs.sparkSession, classify_child, children))
        ),
    }


def publish_valid_rows(
    spark: SparkSession, silver: Datasets, gold_root: str
) -> Release:
    """Build, test and publish the Gold model from the valid rows.

    The release also includes the rejected rows in ``quarantine_<dataset>`` and per-outcome row counts in ``outcomes``.
    """
    with scratch_folder(spark) as scratch_dir:
        classified = classify_rows(silver, scratch_dir).items()
        outcomes = union_all(
            df.select(F.lit(name).alias("dataset"), "outcome", "copies")
            for name, df in classified
        )
        audit_tables = {
            f"quarantine_{name}": df.filter("outcome != 'kept'")
            for name, df in classified
        }
        audit_tables["outcomes"] = outcomes.groupBy("dataset", "outcome").agg(
            F.sum("copies").alias("row_count")
        )
        model = build_conformed_gold_relations(
            {name: df.filter("outcome = 'kept'") for name, df in classified}
        )
        return publish_gold(model | audit_tables, Release.current(spark, gold_root))
