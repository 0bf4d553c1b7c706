"""Tests for removing boilerplate lines that repeat within a site."""

from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, documents
from tests.support import create_df, sort_rows, collect_sorted_rows
from venuelake.llm.boilerplate import drop_boilerplate
from venuelake.llm.urls import extract_host


def test_removes_line_only_on_hosts_where_it_exceeds_ratio(spark):
    cases = [
        ("http://a.org/1", "Menu\nfirst\n\n Menu\r", "first\n"),
        ("http://A.org/2", "second\nMenu\n\nhalf", "second\n\nhalf"),
        ("http://a.org/3", "Menu", ""),
        ("http://a.org/4", "half\nhalf\n\nhalf\nmenu", "half\nhalf\n\nhalf\nmenu"),
        ("http://b.org/1", "Menu\nalone", "Menu\nalone"),
        (None, "Footer\nthird", "third"),
        (None, "Footer\nfourth", "fourth"),
        (None, None, None),
    ]
    rows = [(doc_id, url, text, -1) for doc_id, (url, text, _) in enumerate(cases)]
    pages = create_df(spark, rows, "doc_id long, url string, text string, n_chars int")
    cleaned = drop_boilerplate(pages, extract_host("url"), ratio=0.5, min_pages=2)
    expected = [
        (n, url, after, -1 if after == before else len(after))
        for n, (url, before, after) in enumerate(cases)
    ]
    assert collect_sorted_rows(cleaned) == expected and cleaned.dtypes == pages.dtypes


def test_handles_edge_case_rows_and_very_long_pages(spark):
    long_text = "\n".join(f"line {number}" for number in range(50_000))
    texts = [*ODD_TEXTS, long_text, long_text, long_text + "\nend"]
    doc_ids = [*range(len(ODD_TEXTS)), None, None, 0]
    docs = documents(spark, texts, doc_ids).withColumn("source", F.lit("site"))
    cleaned = drop_boilerplate(docs)
    assert cleaned.dtypes == docs.dtypes
    assert collect_sorted_rows(cleaned, "doc_id", "text") == sort_rows(
        zip(doc_ids, [*ODD_TEXTS, "", "", "end"])
    )
    assert collect_sorted_rows(drop_boilerplate(docs.limit(0))) == []
