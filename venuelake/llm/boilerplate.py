"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.documents import apply_text_edits, text_key
from venuelake.llm.expressions import let
from venuelake.operators.joins import skew_aware_join
from venuelake.sources.workspace import scratch_folder, store

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3
PADDING = " \t\r"


def drop_boilerplate(
    docs_df: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove each host's boilerplate lines from its documents, preserving all rows and columns.

    A line is boilerplate if the fraction of the host's pages that contain it exceeds ``ratio``. It must also appear
    on at least ``min_pages`` pages, since every line of a small site would exceed the ratio. For pages with a URL,
    pass ``urls.extract_host("url")`` as the host. If ``count_copies`` is false, a host's pages with identical text
    count once, so that a heavily duplicated article is not mistaken for boilerplate.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are
    kept. A line counts once per page, but all of its occurrences are removed. Every row counts as a page, including
    duplicate rows and null texts, and pages with a null host are grouped as one site. Null text stays null, and a
    page containing only boilerplate becomes empty. ``n_chars``, if present, is updated to match the new text.
    """
    line_hashes = F.transform(_lines(F.col("text")), _line_hash)
    site_hash = F.xxhash64(host, F.isnull(host))
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        pages_df = store(
            docs_df.select(
                text_key().alias("key"),
                site_hash.alias("site"),
                line_hashes.alias("lines"),
            ),
            scratch_dir,
        )
        lines_df = pages_df.select(
            "key", "site", F.posexplode("lines").alias("place", "line")
        ).dropna(subset="line")
        pages_to_count_df = (
            pages_df
            if count_copies
            else pages_df.select("site", "key.text_hash", "lines").distinct()
        )
        boilerplate_df = skew_aware_join(
            lines_df,
            _frequent_lines(pages_to_count_df, ratio, min_pages),
            ["site", "line"],
        )
        return apply_text_edits(
            docs_df,
            boilerplate_df.groupBy("key").agg(F.collect_set("place").alias("edit")),
            _remove_lines,
        )


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(PADDING))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _frequent_lines(pages_df: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Find each site's boilerplate. Both counts aggregate map-side, so large sites and common lines cause no skew."""
    lines_df = pages_df.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    ).dropna()
    repeated_df = (
        lines_df.groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    counts_df = skew_aware_join(
        repeated_df,
        pages_df.groupBy("site").agg(F.count("*").alias("site_pages")),
        ["site"],
    )
    return counts_df.filter(F.col("pages") / F.col("site_pages") > ratio).select(
        "site", "line"
    )


def _remove_lines(text: Column, places: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), places
        )
        return F.transform(remaining_indices, lambda index: F.get(lines, index))

    return F.array_join(let(_lines(text), get_remaining_lines), "\n")
