"""Tests for URL parsing, rules, the blocklist and its Bloom prefilter. All URLs are synthetic."""

import pytest

from tests.support import final_plan, create_df, collect_sorted_rows
from venuelake.llm.bloom import BloomFilter
from venuelake.llm.urls import canonicalize_url, apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls: list):
    rows = [(page_id, url, "extra", "extra") for page_id, url in enumerate(urls)]
    return create_df(
        spark, rows, "page_id long, url string, host string, verdict string"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(0, 200_000, 20)
    keys_df = spark.range(200_000)
    candidates_df, absent_df = BloomFilter.of(members_df, "id", 10_000).split(
        keys_df, "id"
    )
    assert candidates_df.filter("id % 20 = 0").count() == 10_000
    assert candidates_df.count() == 200_000 - absent_df.count() < 10_000 + 400


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
    ]
    rules += [
        ("b.org", None, "allow"),
        ("b.org", "", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    expected = {
        "HTTP://Shop.EXAMPLE.com/en/A?x=/y#z": (
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://b.org/": ("example.com", "", None, "allow"),
        "x://b.org#/": ("b.org", "", "b.org", "block"),
        "x://É.net/\n" + "a" * 100_000: ("É.net", "/\n" + "a" * 100_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = apply_url_rules(
        pages(spark, list(expected)), create_df(spark, rules, RULES_SCHEMA)
    )
    assert [row[1:5] for row in collect_sorted_rows(result_df)] == list(
        expected.values()
    )
    assert "Python" not in final_plan(result_df) and "ShuffledHashJoin" in final_plan(
        result_df
    )


def test_url_variants_share_one_canonical_form(spark):
    url_variants = [
        "https://a.org/x?a=1&b=2",
        "HTTP://me@WWW.A.org.:80//./x/?b=2&utm_source=feed&&a=1#top",
    ]
    assert collect_sorted_rows(
        pages(spark, url_variants).select(canonicalize_url("url")).distinct()
    ) == [("a.org/x?a=1&b=2",)]


@pytest.mark.parametrize("filter_blocks", [1, 1000])
def test_blocklist_is_exact_regardless_of_bloom_filter_saturation(spark, filter_blocks):
    blocklist_df = pages(
        spark, [f"http://www.a.org/{n}/" for n in range(0, 3000, 3)] * 2 + [None, "?"]
    )
    pages_df = pages(spark, [f"https://a.org/{n}#top" for n in range(3000)] + [None])
    result_df = apply_url_rules(
        pages_df,
        create_df(spark, [("a.org", "/2997", "allow")], RULES_SCHEMA),
        blocklist_df,
        filter_blocks,
    )
    assert result_df.count() == 3001
    assert collect_sorted_rows(result_df.filter("verdict = 'block'"), "page_id") == [
        (n,) for n in range(0, 2997, 3)
    ]


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    pages_df = create_df(
        spark, [(None, "http://a.org/")] * 2, "page_id long, url string"
    )
    empty_rules_df = create_df(spark, [], RULES_SCHEMA)
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, empty_rules_df, pages_df), "page_id", "verdict"
        )
        == [(None, "block")] * 2
    )
    assert collect_sorted_rows(apply_url_rules(pages_df.limit(0), empty_rules_df)) == []
