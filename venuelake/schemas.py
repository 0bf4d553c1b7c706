"""Explicit schemas and domain constants for the catalogue.

Schemas are never inferred, so a day that lacks a price tier, a weekday or all promotions has the same
columns as any other. Raw scalars are declared as strings so that invalid values can be reported instead of lost.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The network's business day follows this time zone; all stored timestamps are UTC.
LOCAL_ZONE = "Africa/Casablanca"

# The column that holds a record's Bronze partition date.
DAY_COLUMN = "ingest_date"

# Maps each price tier to its key in the source's ``prices`` map.
PRICE_TIERS = {
    "smart": "smart",
    "black": "black",
    "fit": "fit",
    "black_no_commitment": "black_sin_permanencia",
}

PRICE_COLUMNS = [f"price_{tier}" for tier in PRICE_TIERS]

# Maps each key of the source's ``schedules`` map to its English day name.
WEEKDAYS = {
    "Lun": "Monday",
    "Mar": "Tuesday",
    "Mie": "Wednesday",
    "Jue": "Thursday",
    "Vie": "Friday",
    "Sáb": "Saturday",
    "Dom": "Sunday",
}

# Maps each service kind to the name of its raw array field and Silver dataset.
SERVICE_KINDS = {
    "activity": "activities",
    "facility": "facilities",
    "feature": "features",
}

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
FLAG = BooleanType()
DATE, INSTANT = DateType(), TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_SERVICES_TYPE = ArrayType(
    struct_of(id=INTEGER, name=TEXT, description=TEXT, icon_svg_slug=TEXT)
)

COLLECTION_FIELDS = {
    "prices": MapType(TEXT, struct_of(value=TEXT)),
    "plan_names": ArrayType(TEXT),
    "schedules": MapType(
        TEXT, ArrayType(struct_of(table=struct_of(weekday=TEXT, time=TEXT)))
    ),
    "facilities": _SERVICES_TYPE,
    "features": _SERVICES_TYPE,
    "activities": _SERVICES_TYPE,
}

# Fields shared by API page locations and raw records.
LISTING_FIELDS = {
    "distance": TEXT,
    **COLLECTION_FIELDS,
    "promotion": struct_of(id=TEXT, name=TEXT, title=TEXT, kind=TEXT),
    "opened": TEXT,
    "franchise": TEXT,
    "sales_available": TEXT,
    "picture_url": TEXT,
    "permalink": TEXT,
}

# Locations are first read as JSON strings so that one malformed element cannot invalidate the whole page.
PAGE_SCHEMA = struct_of(locations=ArrayType(TEXT), next_page=TEXT)

LOCATION_SCHEMA = struct_of(
    id=TEXT,
    name=TEXT,
    address=struct_of(
        first_line=TEXT,
        second_line=TEXT,
        third_line=TEXT,
        position=struct_of(latitude=TEXT, longitude=TEXT),
    ),
    **LISTING_FIELDS,
)

RAW_FIELDS = {
    "location_id": TEXT,
    "club_name": TEXT,
    "address_first_line": TEXT,
    "address_second_line": TEXT,
    "city_state": TEXT,
    "latitude": TEXT,
    "longitude": TEXT,
    **LISTING_FIELDS,
    "source_url": TEXT,
    "scraped_at": TEXT,
}

NESTED_FIELDS = [name for name, data_type in RAW_FIELDS.items() if data_type != TEXT]


def service_columns(kind: str) -> list[str]:
    """Return the id, name, description and icon slug column names for a service kind."""
    return [f"{kind}_{suffix}" for suffix in ("id", "name", "description", "icon_slug")]


def _service_schema(kind: str) -> StructType:
    return struct_of(
        location_id=INTEGER,
        **dict(zip(service_columns(kind), (INTEGER, TEXT, TEXT, TEXT))),
    )


SILVER_SCHEMAS = {
    "clubs": struct_of(
        location_id=INTEGER,
        club_name=TEXT,
        address_first_line=TEXT,
        address_second_line=TEXT,
        city_state=TEXT,
        latitude=NUMBER,
        longitude=NUMBER,
        distance=TEXT,
        opened=FLAG,
        franchise=FLAG,
        sales_available=FLAG,
        permalink=TEXT,
        picture_url=TEXT,
        **{f"price_{tier}": NUMBER for tier in PRICE_TIERS},
        promotion_id=INTEGER,
        promotion_name=TEXT,
        promotion_title=TEXT,
        promotion_kind=TEXT,
        scraped_at=INSTANT,
        source_url=TEXT,
    ),
    "facilities": _service_schema("facility"),
    "features": _service_schema("feature"),
    "activities": _service_schema("activity"),
    "club_plans": struct_of(location_id=INTEGER, plan_name=TEXT),
    "schedules": struct_of(
        location_id=INTEGER, day_name=TEXT, weekday_original=TEXT, opening_hours=TEXT
    ),
}

SILVER_KEYS = {
    "clubs": ["location_id"],
    "facilities": ["location_id", "facility_id"],
    "features": ["location_id", "feature_id"],
    "activities": ["location_id", "activity_id"],
    "club_plans": ["location_id", "plan_name"],
    "schedules": ["location_id", "day_name", "opening_hours"],
}

MESSAGE_SCHEMA = struct_of(
    msg_partition=INTEGER,
    msg_offset=INTEGER,
    produced_at=INSTANT,
    msg_value=BinaryType(),
)

# Schemas of the Parquet tables in an input directory.
TABLE_SCHEMAS = {
    "api_pages": struct_of(
        fetch_id=INTEGER, crawl_id=INTEGER, url=TEXT, fetched_at=INSTANT, payload=TEXT
    ),
    "bronze_lines": struct_of(
        line_id=INTEGER, ingest_date=DATE, file_name=TEXT, line_text=TEXT
    ),
    "bronze_records": struct_of(record_id=INTEGER, ingest_date=DATE, **RAW_FIELDS),
    **{f"silver_{dataset}": schema for dataset, schema in SILVER_SCHEMAS.items()},
    "manual_listings": struct_of(
        location_id=INTEGER,
        club_name=TEXT,
        address_first_line=TEXT,
        city_state=TEXT,
        latitude=TEXT,
        longitude=TEXT,
    ),
    "manual_schedules": struct_of(
        location_id=INTEGER, day_name=TEXT, opening_hours=TEXT
    ),
}
