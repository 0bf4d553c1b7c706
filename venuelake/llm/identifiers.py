"""Find well-formed personal identifiers, and anything that looks like one, within a text, with SQL functions alone.

The patterns are possessive and start only where a match can, so they take linear time and no stack on any text.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelake.llm.expressions import let, prefix_scan

MIN_DISTINCTIVE_LENGTH = 6
CONTEXT_CHARACTERS = 48

# A token with a digit or an at sign. Groups of digits with a space or bracket between them are one token.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}_%+(./-])[\p{L}_%+(./-]*+[0-9@]"
    r"(?:[\p{L}0-9]|[_%+./@-](?=[\p{L}0-9])|(?<=[0-9])[ ()]{1,2}+(?=[0-9]))*+"
)
# An address like "jo at example dot org". The dotted words before the "at" start at the first of them.
OBFUSCATED_EMAIL_PATTERN = (
    r"(?i:(?<![\p{L}0-9._%+-])(?<![\p{L}0-9] dot )[\p{L}0-9._%+-]++(?: dot [\p{L}0-9._%+-]++)*+"
    r" at [\p{L}0-9-]++(?: dot [\p{L}0-9-]++)++)"
)
WORD_PATTERN = r"\p{L}(?:[\p{L}\p{M}]|[_.-](?=\p{L}))*+"
# Every well-formed identifier and every candidate holds this.
PREFILTER_PATTERN = "[0-9@]| (?i:dot) "


class IdentifierType(NamedTuple):
    """A ``sign`` that every match holds, the ``pattern``, the ``check`` of a match, and the form of a lookalike."""

    sign: str
    pattern: str
    check: Callable[[Column], Column]
    lookalike: str


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        weighted = F.transform(
            F.reverse(F.split(digits, "")),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        checksum = F.aggregate(
            weighted,
            F.lit(0),
            lambda total, x: total + F.when(x > 9, x - 9).otherwise(x),
        )
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


IDENTIFIER_TYPES = {
    "email": IdentifierType(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        r"@.*",
    ),
    "ip": IdentifierType(
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        r"[0-9]++(?:\.[0-9]++){3}",
    ),
    "card": IdentifierType(
        "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number, r"[0-9](?:[ -]?[0-9]){15,}+"
    ),
    "phone": IdentifierType(
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        r"\+.*",
    ),
}


def find_identifier_spans(text: Column) -> Column:
    """``kind``, ``start`` and ``end`` of each kind's leftmost matches that pass its check, by kind and start.

    Places count code points from 0, and ``end`` is exclusive. A match that fails its check is not retried in part.
    """

    def spans(name: str, kind: IdentifierType) -> Column:
        valid = F.filter(
            _find_matches(text, kind.sign, kind.pattern),
            lambda match: kind.check(match["value"]),
        )
        return F.transform(
            valid, lambda match: span(F.lit(name), match["start"], match["end"])
        )

    return F.concat(*(spans(name, kind) for name, kind in IDENTIFIER_TYPES.items()))


def span(kind: Column, start: Column, end: Column) -> Column:
    """The struct that stands for one identifier in a text."""
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def candidates(text: Column) -> Column:
    """``value``, ``start``, ``end`` and the text ``before`` and ``after`` of each token that may be an identifier."""
    return F.concat(
        _find_matches(text, "[0-9@]", CANDIDATE_PATTERN),
        _find_matches(text, " (?i:dot) ", OBFUSCATED_EMAIL_PATTERN),
    )


def find_all_tokens(text: Column, phrases: Sequence[str]) -> Column:
    """The ``candidates``, and in the same form every word and each of the ``phrases``, in any case."""
    literal = (
        rf"(?<![\p{{L}}0-9])(?iu:{re.escape(phrase)})(?![\p{{L}}0-9])"
        for phrase in sorted(phrases)[::-1]
    )
    tokens = _find_matches(
        text,
        r"\S",
        "|".join([*literal, OBFUSCATED_EMAIL_PATTERN, CANDIDATE_PATTERN, WORD_PATTERN]),
    )

    def in_context(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        # These tokens follow each other, so their contexts reach beyond the gaps between them.
        def widened(token: Column) -> Column:
            before = between(
                F.greatest(token["start"] - CONTEXT_CHARACTERS, F.lit(0)),
                token["start"],
            )
            after = between(token["end"], token["end"] + CONTEXT_CHARACTERS)
            return token.withField("before", before).withField("after", after)

        return F.transform(tokens, widened)

    return F.concat(candidates(text), let(F.split(text, ""), in_context))


def is_distinctive(value: Column) -> Column:
    """Whether a token means the same wherever it stands, unlike a word or a short number."""
    return (F.length(value) >= MIN_DISTINCTIVE_LENGTH) & value.rlike("[0-9@]")


def classify_identifier(value: Column) -> Column:
    """The kind of the first well-formed identifier within a candidate, or null."""
    return F.get(find_identifier_spans(value), 0)["kind"]


def has_identifier_format(value: Column) -> Column:
    """Whether a candidate has the full form of some kind, so that failing the kind's check settles it."""
    return value.rlike(
        f"^(?:{'|'.join(kind.lookalike for kind in IDENTIFIER_TYPES.values())})$"
    )


def _find_matches(text: Column, sign: str, pattern: str) -> Column:
    """All matches with their places, which follow from the lengths of the matches and of the gaps between them."""

    def located(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]
        ends = prefix_scan(
            F.transform(
                values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
            )
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.get(values, i).alias("value"),
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.right(F.get(gaps, i), F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def search(within: Column) -> Column:
        values = F.regexp_extract_all(within, F.lit(pattern), 0)
        return let(
            F.struct(values.alias("values"), F.split(within, pattern).alias("gaps")),
            located,
        )

    return let(F.when(text.rlike(sign), text).otherwise(""), search)
