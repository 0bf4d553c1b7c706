"""Read the corpus tables and apply text edits without shuffling unaffected documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.llm.bloom import BloomFilter
from venuelake.sources.files import generate_unique_name
from venuelake.sources.tables import table_path
from venuelake.sources.workspace import materialize_with_count


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a corpus table: ``documents``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table))


def text_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash, which distinguishes texts with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def apply_text_edits(
    docs_df: DataFrame, edits_df: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return all documents, applying ``edit_fn(text, edit)`` and updating ``n_chars`` for those that have an edit.

    ``edits_df`` has the columns ``key`` (a unique ``text_key``) and ``edit``. A Bloom filter on the keys lets the
    other documents bypass the join.
    """
    key_col = generate_unique_name("key")
    edit_col = generate_unique_name("edit")
    edits_df, n_edits = materialize_with_count(
        edits_df.select(F.col("key").alias(key_col), F.col("edit").alias(edit_col))
    )
    candidates_df, unchanged_df = BloomFilter.of(edits_df, key_col, n_edits).split(
        docs_df, text_key()
    )
    text = F.when(F.isnull(edit_col), F.col("text")).otherwise(
        edit_fn(F.col("text"), F.col(edit_col))
    )
    edited_df = candidates_df.join(
        edits_df.hint("shuffle_hash"), text_key() == F.col(key_col), "left"
    ).withColumn("text", text)
    if "n_chars" in docs_df.columns:
        n_chars = F.length("text").cast(docs_df.schema["n_chars"].dataType)
        edited_df = edited_df.withColumn(
            "n_chars", F.when(F.isnull(edit_col), F.col("n_chars")).otherwise(n_chars)
        )
    return edited_df.drop(key_col, edit_col).union(unchanged_df)
