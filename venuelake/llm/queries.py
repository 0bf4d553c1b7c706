"""Reports that apply an operator to a whole corpus table and summarize its output for easy comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.llm import bpe
from venuelake.llm.boilerplate import drop_boilerplate
from venuelake.llm.documents import read_corpus
from venuelake.llm.identifiers import IDENTIFIER_TYPES
from venuelake.llm.language import LanguageProfiles
from venuelake.llm.near_duplicates import JaccardJoin
from venuelake.llm.packing import split_into_pieces, pack_pieces
from venuelake.llm.personal_data import PersonalDataFinder
from venuelake.llm.token_files import read_token_files, write_token_files
from venuelake.llm.tokenizing import TOKEN_ID_DTYPE
from venuelake.llm.vector_search import PivotIndex, quantize
from venuelake.sources.workspace import new_work_path

QUERY_SPACING = 20
NEIGHBOURS = 20
FOLDS = 5


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2048-token training sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(read_corpus(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(read_corpus(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.8."""
    return JaccardJoin().components(read_corpus(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantized inner product for each embedding whose id is divisible by 20."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"))
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's well-formed identifiers, plus all PII spans as text."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans.kind", lambda span_kind: span_kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = PersonalDataFinder().find(read_corpus(spark, data_dir))
    digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, IDENTIFIER_TYPES),
        digest,
        format_spans("spans").alias("spans"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and report the number of characters removed."""
    cleaned = drop_boilerplate(
        read_corpus(spark, data_dir).withColumn("chars_removed", F.length("text"))
    )
    return cleaned.withColumn(
        "chars_removed",
        F.zeroifnull(F.col("chars_removed") - F.length("text")).cast("long"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_work_path(spark, "tokens")
    write_token_files(read_corpus(spark, data_dir), output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four fifths of the corpus and holding out the rest for testing."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    docs = read_corpus(spark, data_dir)
    prediction = LanguageProfiles.learn(docs.filter(~is_held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )
