"""Find and mask personal data by bootstrapping from its contexts (Brin 1998; Agichtein and Gravano 2000).

Well-formed identifiers are the seeds. The words around a token make its patterns, such as ``tel: _``. Patterns and
distinct tokens form a graph, on which confidence is passed back and forth: a pattern is trusted for a kind if most of
its tokens are of that kind, and lends its confidence to its unknown tokens, which then vouch for their other patterns.
That finds, say, phone numbers without a country code. Only SQL functions are used.

A distinctive token, one of six or more characters with a digit or an at sign, is then found wherever it stands, and so
is a given seed of any form. Shorter tokens, words and addresses like ``jo at example dot org`` are found only in the
slot of a trusted pattern: ``tel: 112`` says nothing about ``page 112``. A pattern is trusted for plain words only if
given seeds show that words in its slot are identifiers, so ``tel: none`` stays.

A null text counts as empty, and texts of any length are searched whole. Each row gets its own result, also if its id
is null or repeated. Copies of a text add no evidence. Columns other than ``doc_id`` and ``text`` play no part.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.documents import apply_text_edits, text_key
from venuelake.llm.expressions import let, prefix_scan
from venuelake.llm.identifiers import (
    CANDIDATE_PATTERN,
    IDENTIFIER_TYPES,
    PREFILTER_PATTERN,
    OBFUSCATED_EMAIL_PATTERN,
    WORD_PATTERN,
    find_all_tokens,
    find_identifier_spans,
    candidates,
    is_distinctive,
    has_identifier_format,
    classify_identifier,
    span,
)
from venuelake.operators.joins import skew_aware_join
from venuelake.sources.workspace import materialize

# A token of unknown kind counts this much against a pattern; a lookalike or one of another kind counts fully.
UNKNOWN_WEIGHT = 0.5
# A pattern's confidence is the lower end of the 95% Wilson interval of its precision.
WILSON_Z = 1.96
# The scores have settled when a step changes the discoveries' total confidence by less than this.
CONVERGENCE_TOLERANCE = 0.01

_LOOKALIKE = "(lookalike)"


@dataclass(frozen=True)
class PersonalDataFinder:
    """How sure a pattern must be, and how many steps away from the seeds a discovery may lie.

    ``seeds`` may name further known identifiers by ``value`` and ``kind``, also of new kinds such as customer numbers.
    Those that are not one token, like a full name, become part of the search pattern, so each of them costs time.
    """

    min_confidence: float = 0.6
    max_steps: int = 5
    seeds: DataFrame | None = None

    def find(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``base_spans`` (the well-formed identifiers) and ``spans`` (these and the discovered ones).

        Spans are structs of ``kind``, ``start`` and ``end``, sorted by kind (email, ip, card, phone, others) and start.
        """
        return self._spans(docs).select("key.doc_id", "base_spans", "spans")

    def mask(self, docs: DataFrame) -> DataFrame:
        """All rows with all columns, each span replaced by its kind, like ``<EMAIL>``, and ``n_chars`` to match.

        Overlapping spans get one mask, that of the first. A null text stays null.
        """
        edits = (
            self._spans(docs)
            .filter(F.size("spans") > 0)
            .select("key", F.col("spans").alias("edit"))
        )
        return apply_text_edits(docs, edits.distinct(), _mask_spans)

    def _spans(self, docs: DataFrame) -> DataFrame:
        sign, tokens = self._search()
        # Most texts lack the sign, and one cheap look settles them.
        searched = F.when(F.col("text").rlike(sign), F.col("text")).otherwise("")
        found = let(
            searched,
            lambda text: F.struct(
                find_identifier_spans(text).alias("base"), tokens(text).alias("tokens")
            ),
        )
        scanned = materialize(
            docs.select(text_key().alias("key"), found.alias("found"))
        )

        mentions = scanned.select("key", F.inline("found.tokens")).withColumn(
            "token", F.lower("value")
        )
        labels, trusted = self._bootstrap(mentions)
        anywhere = skew_aware_join(
            mentions, labels.filter(~F.col("by_form")), ["token"]
        ).select("key", "start", "end", "kind")
        discovered = anywhere.unionByName(
            _match_trusted_patterns(mentions, labels, trusted)
        ).groupBy("key")
        discovered = discovered.agg(
            F.collect_set(span(F.col("kind"), F.col("start"), F.col("end"))).alias(
                "more"
            )
        )
        joined = scanned.select("key", F.col("found.base").alias("base_spans")).join(
            discovered, "key", "left"
        )
        spans = F.coalesce(_sort_spans(F.concat("base_spans", "more")), "base_spans")
        return joined.select("key", "base_spans", spans.alias("spans"))

    def _search(self) -> tuple[str, Callable[[Column], Column]]:
        """The sign of a text worth searching, and how to get its tokens. Only given seeds can make words matter."""
        if self.seeds is not None:
            value = F.col("value")
            others = self.seeds.filter(
                value.rlike(r"\S")
                & ~value.rlike(
                    rf"^(?:{CANDIDATE_PATTERN}|{OBFUSCATED_EMAIL_PATTERN})\z"
                )
            )
            if not others.isEmpty():
                rows = (
                    others.filter(~value.rlike(rf"^{WORD_PATTERN}\z"))
                    .select(value.cast("string"))
                    .distinct()
                    .collect()
                )
                return r"\S", lambda text: find_all_tokens(
                    text, [row[0] for row in rows]
                )
        return PREFILTER_PATTERN, candidates

    def _bootstrap(self, mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``token``, ``kind``, ``confidence`` and ``by_form`` of seeds, lookalikes and discoveries; trusted patterns.

        All sums are taken before their shuffles and all joins can split a hot key, so neither a ubiquitous pattern
        nor a ubiquitous token burdens one task.
        """
        edges = materialize(
            mentions.select("token", F.explode(_context_patterns()).alias("pattern"))
            .dropna()
            .distinct()
        )
        known = materialize(self._known_tokens(mentions))
        labels, total = known, 0.0
        trusted = self._trusted_patterns(
            skew_aware_join(edges, known, ["token"])
        ).limit(0)
        for _ in range(self.max_steps):
            trusted = materialize(
                self._trusted_patterns(
                    skew_aware_join(edges, labels, ["token"], "left")
                )
            )
            offers = skew_aware_join(
                edges.filter(is_distinctive(F.col("token"))), trusted, ["pattern"]
            )
            best = offers.groupBy("token").agg(
                F.max(F.struct("confidence", "kind")).alias("best")
            )
            discoveries = materialize(
                best.join(known, "token", "left_anti").select("token", "best.*")
            )
            labels = known.unionByName(discoveries.withColumn("by_form", F.lit(False)))
            previous = total
            total = discoveries.agg(F.sum("confidence")).first()[0] or 0.0
            if abs(total - previous) < CONVERGENCE_TOLERANCE:
                break
        return labels, trusted

    def _known_tokens(self, mentions: DataFrame) -> DataFrame:
        token = F.col("token")
        tokens = (
            mentions.select("token")
            .distinct()
            .withColumn("given", F.lit(None).cast("string"))
        )
        if self.seeds is not None:
            given = self.seeds.groupBy(F.lower("value").alias("token")).agg(
                F.min("kind").alias("given")
            )
            tokens = tokens.drop("given").join(given, "token", "left")
        tokens = tokens.withColumn("form", classify_identifier(token))
        kind = F.coalesce(
            "form", "given", F.when(has_identifier_format(token), _LOOKALIKE)
        )
        by_form = F.isnotnull("form") | F.isnull("given")
        labels = tokens.select(
            "token",
            kind.alias("kind"),
            F.lit(1.0).alias("confidence"),
            by_form.alias("by_form"),
        )
        return labels.dropna()

    def _trusted_patterns(self, graph: DataFrame) -> DataFrame:
        weight = F.when(F.isnull("kind"), UNKNOWN_WEIGHT).otherwise(1)
        support = F.when(F.col("kind") != _LOOKALIKE, F.col("confidence")).otherwise(0)
        # Decimal sums do not depend on the order of their terms, so a repeated task decides alike.
        support = F.sum(support.cast("decimal(10, 9)")).cast("double")
        per_kind = graph.groupBy("pattern", "kind").agg(
            support.alias("support"), F.sum(weight).alias("weight")
        )
        best = F.max(F.struct("support", "kind"))
        confidence = _wilson_lower_bound(best["support"], F.sum("weight"))
        patterns = per_kind.groupBy("pattern").agg(
            best["kind"].alias("kind"), confidence.alias("confidence")
        )
        return patterns.filter(F.col("confidence") >= self.min_confidence)


def _match_trusted_patterns(
    mentions: DataFrame, labels: DataFrame, trusted: DataFrame
) -> DataFrame:
    """``key``, ``start``, ``end`` and ``kind`` of the unlabelled mentions that a pattern of their own vouches for."""
    slots = mentions.filter(~is_distinctive(F.col("token"))).withColumn(
        "pattern", F.explode(_context_patterns())
    )
    offers = skew_aware_join(slots.filter("pattern IS NOT NULL"), trusted, ["pattern"])
    offers = skew_aware_join(
        offers, labels.select("token", "by_form"), ["token"], "left"
    ).filter("by_form IS NULL")
    return offers.groupBy("key", "start", "end").agg(
        F.max(F.struct("confidence", "kind"))["kind"].alias("kind")
    )


def _context_patterns() -> Column:
    """A mention's patterns within its line: the word before it, the two words before, and the words on both sides.

    Each earns its trust apart for distinctive tokens, for candidates of any length and for plain words. So many
    harmless short numbers or words in a slot do not hide the long identifiers in it.
    """

    def words(side: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(F.lower(side), pattern, 1), F.lit(""))

    one = words("before", r"(?<!\S)(\S++)\h*+\z")
    two = words("before", r"(?<!\S)(\S++\h++\S++)\h*+\z")
    token = F.col("token")
    following = words("after", r"^\h*+(\S++)")
    slots = F.when(is_distinctive(token), " _ "), F.when(
        token.rlike(PREFILTER_PATTERN), " ANY "
    ).otherwise(" WORD ")
    around = (one, F.lit("")), (two, F.lit("")), (one, following)
    return F.array(
        *(F.concat(left, slot, right) for slot in slots for left, right in around)
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    spread = WILSON_Z * F.sqrt(
        successes * F.greatest(trials - successes, F.lit(0)) / trials + WILSON_Z**2 / 4
    )
    return (successes + WILSON_Z**2 / 2 - spread) / (trials + WILSON_Z**2)


def _sort_spans(spans: Column) -> Column:
    def ranked(found: Column) -> Column:
        listed = F.nullif(
            F.array_position(F.lit(list(IDENTIFIER_TYPES)), found["kind"]), F.lit(0)
        )
        return F.struct(
            F.coalesce(listed, F.lit(len(IDENTIFIER_TYPES) + 1)), found.alias("span")
        )

    return F.sort_array(F.transform(spans, ranked))["span"]


def _mask_spans(text: Column, spans: Column) -> Column:
    """Cutting from an array of characters keeps the work linear; each substring would walk from the text's start."""

    def pieces(bound: Column) -> Column:
        characters = bound["characters"]
        ordered = bound["ordered"]

        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def up_to_mask(covered: Column, found: Column) -> Column:
            mask = F.concat(F.lit("<"), F.upper(found["kind"]), F.lit(">"))
            rest = F.when(F.isnull(found), between(covered, F.array_size(characters)))
            return rest.when(
                found["start"] >= covered,
                F.concat(between(covered, found["start"]), mask),
            )

        return F.zip_with(
            F.array_prepend(prefix_scan(ordered["end"], F.greatest), 0),
            ordered,
            up_to_mask,
        )

    by_start = F.transform(
        spans,
        lambda at: F.struct(
            *(at[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    bound = F.struct(
        F.split(text, "").alias("characters"), F.sort_array(by_start).alias("ordered")
    )
    return F.array_join(let(bound, pieces), "")
