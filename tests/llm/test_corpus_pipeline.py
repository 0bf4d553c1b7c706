"""Integration tests for the five-stage corpus pipeline. All documents and identifiers are synthetic."""

import random
import string

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import tokenizer
from tests.support import (
    create_arrow_table,
    create_df,
    collect_sorted_rows,
    read_parquet_rows,
)

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, key string"
)


def random_sentence(rng: random.Random, n_words: int) -> str:
    syllables = ["th", "er", "an", "in", "on", "ly", "ble", "tion", "st", "ou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    expected = {doc_id: random_sentence(rng, 60) for doc_id in range(12)} | {
        12: random_sentence(rng, 3000)
    }
    texts = {
        doc_id: f"{text}\nall the other lines" if doc_id < 5 else text
        for doc_id, text in expected.items()
    }
    texts |= {
        20: None,
        21: "",
        22: "123 456",
        23: "all the other lines",
        24: texts[8] + " thon",
    }
    texts |= dict.fromkeys(range(30, 40), texts[7])
    texts[13], expected[13] = "erthan jo@example.org stouly", "erthan <EMAIL> stouly"
    rows = [
        (n, text, "en" if n % 2 else None, None, None, "extra")
        for n, text in texts.items()
    ]
    pq.write_table(
        create_arrow_table([*rows, rows[9]], StructType.fromDDL(SCHEMA)),
        tmp_path / "documents.parquet",
    )

    token_ids_by_doc = {}
    for doc_id, _, piece_bytes in collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(piece_bytes, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer().decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


def test_drops_unknown_languages_and_gibberish_but_keeps_short_and_repetitive_texts(
    spark, sample_dir
):
    rng = random.Random(2)
    training_samples = [
        (doc["text"], doc["lang"]) for doc in read_parquet_rows(sample_dir, "documents")
    ]
    clean_samples = [
        (" ".join(text.split()[: 5 + n % 20]), None)
        for n, (text, _) in enumerate(training_samples[:200])
    ]
    clean_samples += [
        ("the " * 500, None),
        (
            "The children are playing in the garden while their mother makes dinner",
            None,
        ),
    ]
    # The Italian and Dutch sentences and the gibberish are synthetic test data.
    outlier_texts = [
        "I bambini giocano nel giardino mentre la madre prepara la cena e il nonno legge il giornale seduto vicino "
        "alla finestra della cucina, aspettando che gli amici arrivino dalla stazione con i regali per tutti",
        "De kinderen spelen in de tuin terwijl hun moeder het avondeten klaarmaakt en opa bij het raam van de keuken "
        "de krant zit te lezen, wachtend op zijn vrienden die vanavond met cadeaus voor iedereen op bezoek komen",
        *(
            " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n)
            )
            for n in (100, 3000)
        ),
    ]
    samples = [
        *training_samples,
        *clean_samples,
        *((text, label) for text in outlier_texts for label in (None, "fr")),
    ]
    docs = create_df(
        spark,
        [
            (n, text, label, None, None, "extra")
            for n, (text, label) in enumerate(samples)
        ],
        SCHEMA,
    )
    filtered = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert collect_sorted_rows(filtered, "doc_id") == [
        (n,) for n in range(len(training_samples) + len(clean_samples))
    ]


def test_language_filter_evaluates_rows_with_null_or_duplicate_ids_independently(spark):
    rows = [
        (n, text, "en", None, None, "extra")
        for n in (None, 1, 1)
        for text in ("the garden", "42", None)
    ]
    docs = create_df(spark, rows, SCHEMA)
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, "")
    ) == collect_sorted_rows(docs.filter("text = 'the garden'"))


def test_stages_accept_empty_input_and_cleaning_preserves_schema(spark):
    docs = create_df(spark, [], SCHEMA)
    results = [stage(spark, docs, "") for _, stage in corpus_pipeline.STAGES]
    assert [collect_sorted_rows(result) for result in results] == [[]] * 5
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
