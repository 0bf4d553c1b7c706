"""Profile tables: row counts, null counts, duplicate keys and schema drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuelake.operators.joins import union_all
from venuelake.sources.tables import create_small_dataframe


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and any extra aggregates. Null keys compare equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .filter("row_count > 1")
    )


def profile_relations(
    relations: Mapping[str, DataFrame], key: str | None = None
) -> DataFrame:
    """Return ``column_names``, ``row_count`` and the distinct non-null key count ``key_values`` per ``relation_name``.

    The key defaults to each relation's first column. All relations are profiled in one aggregation.
    """

    def select_keys(name: str) -> DataFrame:
        field = relations[name].schema[key or 0]
        keys_df = relations[name].select(
            F.lit(name), F.isnotnull(field.name), field.name
        )
        return keys_df.toDF(
            "relation_name", "has_key", f"{field.dataType.typeName()}_key"
        )

    keys_df = union_all(map(select_keys, relations))
    counts = (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .groupBy("relation_name")
        .agg(
            F.sum("count").alias("row_count"), F.count_if("has_key").alias("key_values")
        )
    )
    rows = [(name, relation.columns) for name, relation in relations.items()]
    metadata = create_small_dataframe(
        keys_df.sparkSession, rows, "relation_name string, column_names array<string>"
    )
    # The counts have one row per relation, and none for an empty relation.
    return metadata.join(F.broadcast(counts), "relation_name", "left").fillna(0)


def count_non_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``column_name`` with its 1-based ``column_index``, ``row_count`` and non-null count ``filled_rows``.

    All columns are counted in one pass, grouped by the ``by`` columns.
    """
    counts = df.groupBy(*by).agg(
        F.count("*").alias("row_count"), F.array(*map(F.count, columns)).alias("filled")
    )
    unpivoted = F.posexplode(F.map_from_arrays(F.lit(list(columns)), "filled"))
    return counts.select(*by, "row_count", unpivoted).selectExpr(
        *by,
        "key AS column_name",
        "pos + 1 AS column_index",
        "row_count",
        "value AS filled_rows",
    )


def diff_schemas(
    actual_schema: StructType, expected_schema: StructType
) -> list[tuple[str, str | None, str | None]]:
    """Return (column, expected type, actual type) for each mismatch, using None for a missing column."""
    actual = {field.name: field.dataType.simpleString() for field in actual_schema}
    expected = {field.name: field.dataType.simpleString() for field in expected_schema}
    return [
        (c, expected.get(c), actual.get(c))
        for c in expected | actual
        if expected.get(c) != actual.get(c)
    ]
