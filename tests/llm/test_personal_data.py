"""Tests for base PII detection against reference regexes, and for PII discovery. All identifiers are synthetic."""

import random
import re
from hashlib import sha256

from tests.llm.corpus import ODD_TEXTS, documents
from tests.support import create_df, sort_rows, collect_sorted_rows, read_parquet_rows
from venuelake.llm.identifiers import find_identifier_spans
from venuelake.llm.personal_data import PersonalDataFinder
from venuelake.llm.queries import personal_data_spans


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[dict]:
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_PII_TYPES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def find_discovered_identifiers(
    finder: PersonalDataFinder, spark, texts: list[str]
) -> set[tuple]:
    rows = collect_sorted_rows(finder.find(documents(spark, texts)))
    assert all(
        base_spans == plain_spans(texts[doc_id])
        and all(span in spans for span in base_spans)
        for doc_id, base_spans, spans in rows
    )
    discovered = (
        (doc_id, span)
        for doc_id, base_spans, spans in rows
        for span in spans
        if span not in base_spans
    )
    return {
        (span["kind"], texts[doc_id][span["start"] : span["end"]])
        for doc_id, span in discovered
    }


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"a@.-_+ ()😀\n",
        "1",
        "0255",
        "256",
        "b@c.d",
        "1.2.3",
        "10.0.0.1",
        "4111 1111-1111 1111",
        "+1 (5) 010-999",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)),
    ]
    docs = documents(spark, texts)
    assert collect_sorted_rows(
        docs.select("doc_id", find_identifier_spans(docs["text"]))
    ) == list(enumerate(map(plain_spans, texts)))


def test_iteratively_discovers_new_identifiers_from_context(spark):
    texts = [f"Word{n} tel: +1 555 010 {n:04} thanks" for n in range(90)]
    texts += [f"Tel: 555-{n:04}\nMobile 555-{n:04}" for n in range(25)] + [
        "mobile (030) 555 0199, thanks"
    ]
    texts += [f"order {n:08} of 2024-05-{n:02}" for n in range(30)] + [
        "tel: 4111111111111112",
        "tel: none",
    ]
    texts += ["fax +1 555 010 0000"] * 40 + ["fax 555-7777"]
    expected_first_step = {("phone", f"555-{n:04}") for n in range(25)}
    assert (
        find_discovered_identifiers(PersonalDataFinder(max_steps=1), spark, texts)
        == expected_first_step
    )
    assert find_discovered_identifiers(
        PersonalDataFinder(), spark, texts
    ) == expected_first_step | {("phone", "(030) 555 0199")}


def test_learns_new_pii_type_from_custom_seeds(spark):
    seeds = create_df(
        spark,
        [(f"KD-{n:05}", "member") for n in range(20)],
        "value string, kind string",
    )
    texts = [f"member no. KD-{n:05} wrote" for n in range(20)] + [
        "member no. 77/1234x left",
        "page 123456",
    ]
    expected = {("member", text.split()[2]) for text in texts[:-1]}
    assert (
        find_discovered_identifiers(PersonalDataFinder(seeds=seeds), spark, texts)
        == expected
    )


def test_detects_short_numbers_and_obfuscated_emails_only_in_high_confidence_contexts(
    spark,
):
    texts = [
        f"{word} +1 555 010 {n:04}" for n in range(30) for word in ("tel:", "call")
    ]
    texts += [f"mail: jo{n}@example.org" for n in range(30)] + [
        f"call {n} times" for n in range(200)
    ]
    texts += [
        "tel: 112, see page 112",
        "tel: none",
        "mail: jo dot doe at example dot org today",
        "call 555-0199",
    ]
    masked = [
        text
        for _, text in collect_sorted_rows(
            PersonalDataFinder().mask(documents(spark, texts)), "doc_id", "text"
        )
    ]
    assert masked[-5:] == [
        texts[-5],
        "tel: <PHONE>, see page 112",
        "tel: none",
        "mail: <EMAIL> today",
        "call <PHONE>",
    ]


def test_detects_custom_seeds_of_any_format_and_learns_their_contexts(spark):
    seed_rows = [(f"user_{letter}", "handle") for letter in "abcdefghijklmnopqrst"] + [
        (f"A{n}", "desk") for n in range(20)
    ]
    texts = [f"😀 the {kind} {value} is new" for value, kind in seed_rows]
    texts += [
        "the handle Quokka left",
        "at desk 7b",
        "a quokka met JO O'DOE (jr.) at 7b",
        "banjo o'doe (jr.)",
        None,
    ]
    seeds = create_df(
        spark,
        [*seed_rows, ("Jo O'Doe (Jr.)", "name"), (None, "name")],
        "value string, kind string",
    )
    expected = {seed[::-1] for seed in seed_rows} | {
        ("handle", "Quokka"),
        ("desk", "7b"),
        ("name", "JO O'DOE (jr.)"),
    }
    assert (
        find_discovered_identifiers(PersonalDataFinder(seeds=seeds), spark, texts)
        == expected
    )


def test_masking_handles_edge_cases_long_texts_and_overlapping_spans(spark):
    cases = {
        "😀 jo@example.org, 10.0.0.1.": "😀 <EMAIL>, <IP>.",
        "x@10.0.0.1 or 4111 1111 1111 1111": "<EMAIL> or <CARD>",
        "+1 555 010 0000": "<PHONE>",
        "é 10.0.0.1\n" * 20_000: "é <IP>\n" * 20_000,
    }
    cases |= {
        text: text
        for text in [
            *ODD_TEXTS,
            "1" * 300_000,
            "1 " * 200_000,
            "a" * 300_000 + "@",
            "999.1.1.1",
        ]
    }
    texts = [*cases, *list(cases)[:2]]
    doc_ids = [None, 1, 1, *range(3, len(cases)), None, 1]
    docs = documents(spark, texts, doc_ids)
    masked = PersonalDataFinder().mask(docs)
    assert masked.dtypes == docs.dtypes
    assert collect_sorted_rows(masked, "doc_id", "text") == sort_rows(
        zip(doc_ids, map(cases.get, texts))
    )
    assert collect_sorted_rows(PersonalDataFinder().mask(documents(spark, []))) == []


def test_sample_report_has_only_base_spans_when_contexts_are_uninformative(
    spark, sample_dir
):
    expected = []
    for doc in read_parquet_rows(sample_dir, "documents"):
        spans = plain_spans(doc["text"])
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        counts = (
            sum(span["kind"] == kind for span in spans) for kind in REFERENCE_PII_TYPES
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(personal_data_spans(spark, sample_dir)) == sort_rows(
        expected
    )
