"""Filter URLs by host and path rules and by a URL blocklist, using only built-in SQL functions.

Either list may be far too large to broadcast, so a blocked Bloom filter of its entries is broadcast instead. Only the
candidate matches go through an exact hash join, which removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.bloom import MAX_BLOCKS, BloomFilter
from venuelake.operators.joins import skew_aware_join
from venuelake.sources.workspace import materialize_with_count

ALLOW, BLOCK = "allow", "block"

URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"(?i)^(utm_\w*|fbclid|gclid|msclkid)(=|$)"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, and repeated and trailing
    slashes. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", ""
    )
    path = F.regexp_replace(extract_path(url), r"/\.?(?=/|$)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the page's path. The longest rule takes precedence, then the one with the longer host, then the one that blocks.
    A page with no matching rule is blocked if it is ``listed``: a ``url`` in ``blocklist`` has the same canonical form.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Rows with a null or duplicate id
    are evaluated normally. Rules without a host or verdict, invalid blocklist URLs and extra columns are ignored.
    """
    url_parts = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "canonical_url": canonicalize_url("url"),
    }
    pages = pages.select(
        "page_id", *(part.alias(name) for name, part in url_parts.items())
    )
    blocked_urls = (
        pages.select("canonical_url").limit(0)
        if blocklist is None
        else blocklist.select(canonicalize_url("url"))
    )
    flagged = _flag_blocklisted(
        pages, blocked_urls.toDF("canonical_url"), max_filter_blocks
    )
    with_rules = skew_aware_join(
        flagged,
        _best_matching_rules(pages, rules, max_filter_blocks),
        ["host", "path"],
        "left",
    )
    verdict = F.coalesce("verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW))
    return with_rules.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "canonical_url",
        "listed",
    )


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, group_index)


def _flag_blocklisted(
    pages: DataFrame, blocked_urls: DataFrame, max_blocks: int
) -> DataFrame:
    blocked_urls, n_blocked = materialize_with_count(
        blocked_urls.dropna().distinct().withColumn("listed", F.lit(True))
    )
    candidates, unlisted = BloomFilter.of(
        blocked_urls, "canonical_url", n_blocked, max_blocks
    ).split(pages, "canonical_url")
    checked = skew_aware_join(
        candidates, blocked_urls.hint("shuffle_hash"), ["canonical_url"], "left"
    ).fillna(False, "listed")
    return checked.unionByName(unlisted.withColumn("listed", F.lit(False)))


def _best_matching_rules(
    pages: DataFrame, rules: DataFrame, max_blocks: int
) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each host and path that has a match.

    Each page is exploded into (domain suffix, path prefix) join keys, using only the domain depths and prefix lengths
    that occur in the rules.
    """
    domain = F.translate("host", _UPPER, _UPPER.lower())
    path_prefix = F.coalesce("path", F.lit(""))
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    rules = rules.groupBy(domain.alias("domain"), path_prefix.alias("start")).agg(
        F.max("verdict").alias("verdict")
    )
    rules, n_rules = materialize_with_count(rules)
    # Safe to collect: lengths that sum to N have at most sqrt(2N) distinct values.
    depths, lengths = rules.agg(
        *map(F.collect_set, (F.size(F.split("domain", r"\.")), F.length("start")))
    ).first()

    domains = F.transform(
        F.lit(depths).cast("array<int>"),
        lambda depth: _last_labels(F.col("host"), depth),
    )
    path_prefixes = F.transform(
        F.lit(lengths).cast("array<int>"), lambda length: F.left("path", length)
    )
    page_keys = pages.select(
        "host", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    page_keys = page_keys.withColumn(
        "start", F.explode(F.array_distinct(path_prefixes))
    )
    rule_key = F.concat("domain", "start")
    candidates, _ = BloomFilter.of(rules, rule_key, n_rules, max_blocks).split(
        page_keys, rule_key
    )
    matches = skew_aware_join(
        candidates, rules.hint("shuffle_hash"), ["domain", "start"]
    )
    best_match = F.max(
        F.struct(
            F.length(rule_key), F.length("domain"), rule_key.alias("rule"), "verdict"
        )
    )
    return (
        matches.groupBy("host", "path")
        .agg(best_match.alias("won"))
        .select("host", "path", "won.rule", "won.verdict")
    )


def _last_labels(host: Column, count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -count)
