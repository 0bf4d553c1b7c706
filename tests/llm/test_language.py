"""Tests for language identification with hyperdimensional profiles. The sentences are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import final_plan, create_df, collect_sorted_rows, read_parquet_rows
from venuelake.llm.language import (
    LanguageProfiles,
    _bind,
    _bundle,
    _trigrams,
    filter_by_language,
)
from venuelake.llm.queries import predicted_languages

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is nice and the children are playing in the garden with their mother",
    ),
    (
        "de",
        "Die Kinder spielen schön im Garten und die Mutter schaut ihnen durch das Fenster zu",
    ),
    ("ru", "Дети играют в саду и мама смотрит на них из окна"),
    (None, "Los niños juegan en el jardín"),
    ("xx", "12345"),
    ("yy", None),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return LanguageProfiles.learn(
        create_df(spark, TRAINING_SAMPLES, "lang string, text string").repartition(3)
    )


def test_text_vector_is_sum_of_bound_trigrams():
    trigrams, text_indices = _trigrams(pa.array(["Abc,  ab", None, "7", "cba"]))
    assert text_indices.tolist() == [0] * 6 + [3] * 3
    signs = 1 - 2 * _bind(trigrams, 2048).astype(int)
    assert (
        _bundle(trigrams, text_indices, 4, 2048)
        == [signs[text_indices == index].sum(axis=0) for index in range(4)]
    ).all()
    cosines = signs @ signs.T / 2048
    assert (np.abs(cosines[trigrams[:, None] != trigrams]) < 0.1).all() and cosines[
        0, 4
    ] == 1


def test_identifies_language_of_edge_case_texts(spark, profiles):
    cases = {
        "THE OTHER GARDEN": "en",
        "die schönen Fenster " * 30_000: "de",
        "мама играет": "ru",
    }
    cases |= dict.fromkeys([None, "", "12 + 3 😀", "\u0301"], "und")
    predictions = [
        pred
        for _, pred in collect_sorted_rows(
            documents(spark, list(cases)).select("doc_id", profiles.identify())
        )
    ]
    assert profiles.languages == ["de", "en", "ru"]
    assert [pred["lang"] for pred in predictions] == list(cases.values())
    assert all(
        0.2 < pred["score"] <= 1 if pred["lang"] != "und" else pred["score"] == 0
        for pred in predictions
    )


def test_filter_returns_matching_rows_unchanged(spark, profiles):
    texts = [
        "the garden",
        "the garden",
        "die Mutter",
        "Τα παιδιά παίζουν στον κήπο",
        None,
        "42",
    ]
    docs = documents(spark, texts, [None, None, 2, 3, 4, 5])
    assert (
        collect_sorted_rows(filter_by_language(docs, profiles))
        == collect_sorted_rows(filter_by_language(docs, profiles, min_score=1))
        == collect_sorted_rows(docs)[:3]
    )
    assert (
        final_plan(filter_by_language(docs, profiles)).count("nearest_language(") == 1
    )
    assert collect_sorted_rows(
        filter_by_language(docs, profiles, ["de"]), "doc_id"
    ) == [(2,)]


def test_language_is_undetermined_without_training_data(spark):
    docs = documents(spark, ["the garden"]).withColumn("lang", F.lit("en"))
    assert collect_sorted_rows(
        docs.select(LanguageProfiles.learn(docs.limit(0)).identify())
    ) == [({"lang": "und", "score": 0},)]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    predictions = collect_sorted_rows(predicted_languages(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )
