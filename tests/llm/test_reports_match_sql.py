"""Tests that corpus reports expressible in SQL return the same rows as their DuckDB reference queries."""

import duckdb
import pytest

from tests.support import to_sorted_tuples, collect_sorted_rows
from venuelake.llm import queries, sql


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "documents_without_boilerplate"]
)
def test_report_matches_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_dir)
    assert actual.columns == expected.column_names
    assert collect_sorted_rows(actual) == to_sorted_tuples(expected)
