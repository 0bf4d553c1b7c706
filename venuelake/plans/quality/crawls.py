"""Check crawl completeness by following pagination links through the stored responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.functions.scalars import as_integer
from venuelake.operators.chains import add_chain_depth
from venuelake.operators.ranking import latest_per_key
from venuelake.plans.lake.pages import parse_pages
from venuelake.sources.workspace import materialize

# Runs of consecutive pages are split every 2 ** RUN_BITS pages to bound the window partition size.
RUN_BITS = 12


def page_number(url: Column) -> Column:
    """Parse the first query parameter named exactly ``page`` as an integer, or return null."""
    query = F.concat(
        F.lit("&"), F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), F.lit("&")
    )
    return as_integer(
        F.try_url_decode(F.regexp_extract(query, "&page(?:=([^&]*))?&", 1))
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the ``locations`` count (null for a bad page) and ``next_page`` of the latest response per crawl and page."""
    location_count = F.array_size("locations")
    next_page = as_integer(F.col("next_page"))
    links = parse_pages(pages).select(
        *("crawl_id", "fetched_at", "fetch_id"),
        page_number(F.col("url")).alias("page"),
        location_count.alias("locations"),
        F.when(location_count.isNotNull() & (next_page > 0), next_page).alias(
            "next_page"
        ),
    )
    latest = latest_per_key(
        links.filter(F.isnotnull("page")),
        ["crawl_id", "page"],
        ["fetched_at", "fetch_id"],
    )
    return latest.drop("fetched_at", "fetch_id")


def _collapse_consecutive_pages(links: DataFrame) -> DataFrame:
    """Collapse each run of sequentially linked pages into one node, starting a new run at every jump target."""
    page = F.col("page")
    jumps = links.filter(F.col("next_page") - 1 != page)
    jump_targets = jumps.select(
        "crawl_id", F.col("next_page").alias("page"), F.lit(True).alias("entered")
    ).distinct()
    flagged = links.join(jump_targets, ["crawl_id", "page"], "left").withColumn(
        "block", F.shiftright(page, RUN_BITS)
    )
    window = Window.partitionBy("crawl_id", "block").orderBy(page)
    is_run_start = (
        (page == 1)
        | F.isnotnull("entered")
        | ~F.lag("next_page").over(window).eqNullSafe(page)
    )
    with_run_head = flagged.withColumn("start", F.when(is_run_start, page)).withColumn(
        "head", F.max("start").over(window)
    )
    return with_run_head.groupBy("crawl_id", "block", "head").agg(
        F.count("*").alias("pages"),
        F.sum("locations").alias("locations"),
        F.max(page).alias("last_page"),
        F.max_by("next_page", page).alias("next_page"),
        F.bool_or(F.isnull("locations")).alias("ends_badly"),
    )


def page_chains(pages: DataFrame) -> DataFrame:
    """Follow each crawl's pagination from page 1 and report its outcome with page and location counts."""
    runs = add_chain_depth(
        _collapse_consecutive_pages(materialize(extract_page_links(pages))),
        "crawl_id",
        "head",
        "next_page",
        start=1,
    )
    is_reachable = F.isnotnull("step")
    crawls = runs.groupBy("crawl_id").agg(
        F.sum("pages").alias("pages_fetched"),
        total("pages", where=is_reachable).alias("pages_reached"),
        total("locations", where=is_reachable).alias("locations"),
        *(
            F.max_by(column, "step").alias(column)
            for column in ("last_page", "next_page", "ends_badly")
        ),
    )
    fetched = runs.select(
        "crawl_id", F.col("head").alias("next_page"), F.lit(True).alias("next_fetched")
    )
    chain_ends = crawls.join(fetched, ["crawl_id", "next_page"], "left")
    outcome = (
        F.when(F.col("ends_badly"), "bad_page")
        .when(F.isnotnull("last_page") & F.isnull("next_page"), "complete")
        .when(F.col("next_fetched"), "loop")
        .otherwise("missing_page")
    )
    all_crawls = (
        pages.select("crawl_id").distinct().join(chain_ends, "crawl_id", "left")
    )
    return all_crawls.fillna(0, ["pages_fetched", "pages_reached", "locations"]).select(
        "crawl_id",
        outcome.alias("outcome"),
        "pages_fetched",
        "pages_reached",
        "last_page",
        "locations",
    )
