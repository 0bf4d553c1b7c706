"""Five-stage pipeline that turns crawled documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last preserve
the columns of ``docs``. Empty input produces empty output. See the operators' docstrings for other edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.llm.boilerplate import drop_boilerplate
from venuelake.llm.documents import read_corpus
from venuelake.llm.language import LanguageProfiles, filter_language_outliers
from venuelake.llm.near_duplicates import JaccardJoin
from venuelake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from venuelake.llm.personal_data import PersonalDataFinder
from venuelake.session import build_session
from venuelake.sources.workspace import scratch_folder, store, new_work_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents, then drop documents that match none or have no letters."""
    return filter_language_outliers(docs, LanguageProfiles.learn(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, then drop blank documents. The next stage handles duplicate documents."""
    return drop_boilerplate(docs, count_copies=False).filter(F.col("text").rlike(r"\S"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, IP addresses, card numbers and phone numbers with PII type placeholders. No rows are dropped."""
    return PersonalDataFinder().mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position in a training sequence."""
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for name, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return store(last_stage(spark, docs, sf_dir), new_work_path(spark, last_name))


def main() -> None:
    """Run the pipeline from the command line and write the assembled sequences."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the training sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
