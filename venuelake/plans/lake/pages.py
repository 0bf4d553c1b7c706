"""Parse API pages into raw records and serialize them as topic messages. Only large partitions trigger a shuffle."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from venuelake.concurrency import run_concurrently
from venuelake.functions.json_text import (
    may_have_json_like_strings,
    pad_json_like_strings,
    parse_json,
)
from venuelake.functions.scalars import format_iso_timestamp
from venuelake.operators.decoding import decode_objects
from venuelake.schemas import (
    COLLECTION_FIELDS,
    LOCATION_SCHEMA,
    PAGE_SCHEMA,
    RAW_FIELDS,
)
from venuelake.sources.tables import split_large_partitions
from venuelake.sources.topic import Topic
from venuelake.sources.workspace import cached

# Source paths of the raw fields that are named or nested differently in the API's location object.
RENAMED_FIELDS = {
    "location_id": "id",
    "club_name": "name",
    "address_first_line": "address.first_line",
    "address_second_line": "address.second_line",
    "city_state": "address.third_line",
    "latitude": "address.position.latitude",
    "longitude": "address.position.longitude",
    "source_url": "url",
}

EMPTY_COLLECTIONS = {
    name: {} if isinstance(dtype, MapType) else []
    for name, dtype in COLLECTION_FIELDS.items()
}


def publish_pages(pages: DataFrame, topic: Topic, report_path: str) -> None:
    """Publish every record in ``pages``, appending unreadable pages to the report instead of failing."""
    with messages_and_report(pages) as (messages, unreadable_df):
        writer = unreadable_df.hint("rebalance").write.mode("append")
        run_concurrently(
            pages.sparkSession,
            lambda: topic.publish(messages),
            lambda: writer.parquet(report_path),
        )


@contextmanager
def messages_and_report(pages: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the messages and unreadable pages. Both share a cache within the context, so each page is parsed once."""
    with cached(
        _parse_location_lists(
            split_large_partitions(pages, "payload", ["fetched_at", "fetch_id"])
        )
    ) as parsed:
        yield serialize_records(_explode_records(parsed)), _filter_unreadable(parsed)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each payload, adding ``is_record``, ``next_page`` and ``locations`` (an array of JSON strings)."""
    return decode_objects(pages, F.col("payload"), PAGE_SCHEMA)


def find_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the responses that have no locations array, each with its failure ``reason``."""
    return _filter_unreadable(_parse_location_lists(pages))


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Extract one raw record per location object, with ``fetch_id``, ``list_index`` and ``fetched_at``.

    Missing array and map fields default to empty collections; null or malformed ones are returned as null.
    """
    return _explode_records(_parse_location_lists(pages))


def serialize_records(records: DataFrame) -> DataFrame:
    """Serialize each page record as a keyless UTF-8 JSON message, preserving null fields.

    Each page maps to one partition of a folder topic, which preserves page order and record order within a page.
    """
    return records.select(
        F.col("fetch_id").alias("msg_partition"),
        F.col("list_index").cast("bigint").alias("msg_offset"),
        F.col("fetched_at").alias("produced_at"),
        F.to_json(F.struct(*RAW_FIELDS), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def _parse_location_lists(pages: DataFrame) -> DataFrame:
    """Parse each page's locations into ``elements`` (JSON strings), or set ``reason`` if it has no locations array."""
    padded = parse_json(pad_json_like_strings("payload"), PAGE_SCHEMA)["locations"]
    json_objects = F.zip_with(
        "locations",
        padded,
        lambda text, padded_text: F.when(padded_text.startswith("{"), text),
    )
    elements = F.when(
        may_have_json_like_strings(F.col("payload")), json_objects
    ).otherwise(F.col("locations"))
    reason = (
        F.when(F.isnotnull("locations"), None)
        .when(F.isnull("payload"), "no_payload")
        .when(F.col("is_record"), "no_locations_list")
        .otherwise("not_a_json_object")
    )
    metadata_columns = "fetch_id", "crawl_id", "url", "fetched_at"
    return parse_pages(pages).select(
        *metadata_columns, reason.alias("reason"), elements.alias("elements")
    )


def _filter_unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").drop("elements")


def _explode_records(parsed: DataFrame) -> DataFrame:
    listings = parsed.select(
        "fetch_id",
        "url",
        "fetched_at",
        F.posexplode("elements").alias("list_index", "listing"),
    )
    objects = listings.filter(F.col("listing").startswith("{")).withColumn(
        "completed", _with_defaults(F.col("listing"))
    )
    locations = decode_objects(objects, F.col("completed"), LOCATION_SCHEMA)
    locations = locations.withColumn(
        "scraped_at", format_iso_timestamp(F.col("fetched_at"))
    )
    fields = [f"{RENAMED_FIELDS.get(name, name)} AS {name}" for name in RAW_FIELDS]
    return locations.selectExpr("fetch_id", "list_index", "fetched_at", *fields)


def _with_defaults(listing: Column) -> Column:
    """Prepend empty collection defaults to a JSON object. For duplicate keys, the last value takes precedence."""
    defaults = F.lit(json.dumps(EMPTY_COLLECTIONS).removesuffix("}"))
    separator = F.when(listing.contains('"'), ",").otherwise("")
    return F.concat(defaults, separator, F.substr(listing, F.lit(2)))
