"""Parse and trim raw records, and deduplicate them to the latest record per club."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.scalars import as_flag, as_instant, as_integer, as_number
from venuelake.operators.ranking import latest_per_key
from venuelake.schemas import DAY_COLUMN, PRICE_COLUMNS, PRICE_TIERS

TRIMMED_FIELDS = (
    "club_name",
    "address_first_line",
    "address_second_line",
    "city_state",
    "distance",
    "permalink",
    "picture_url",
    "source_url",
)

# Parser for each non-string column of the clubs dataset.
FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys(("location_id", "promotion_id"), as_integer),
    **dict.fromkeys(("latitude", "longitude", *PRICE_COLUMNS), as_number),
    **dict.fromkeys(("opened", "franchise", "sales_available"), as_flag),
    "scraped_at": as_instant,
}

# Source path for each clubs column that is extracted from a nested raw field.
NESTED_PATHS = {
    **{f"price_{tier}": f"prices['{key}'].value" for tier, key in PRICE_TIERS.items()},
    **{
        f"promotion_{field}": f"promotion.{field}"
        for field in ("id", "name", "title", "kind")
    },
}


def raw_text(name: str) -> Column:
    """Return the raw source field for a clubs column. Any other name resolves to the column of that name."""
    return F.expr(NESTED_PATHS.get(name, name))


def _clean_field(name: str, raw_value: Column) -> Column:
    if name in FIELD_PARSERS:
        return FIELD_PARSERS[name](raw_value)
    return F.trim(raw_value) if name in TRIMMED_FIELDS else raw_value


@cache
def typed(name: str) -> Column:
    """Parse or trim ``raw_text`` to match the clubs schema. Unparseable values become null."""
    return _clean_field(name, raw_text(name)).alias(name)


def rejection_reason(*required: str, decoded: bool = False) -> Column:
    """Return a rejection reason naming the first missing or unparseable ``required`` column, or null if valid.

    If ``decoded`` is set, rows also have an ``is_record`` column, which is checked first.
    """
    reasons = [F.when(~F.col("is_record"), "not_a_json_object")] if decoded else []
    reasons += [F.when(F.isnull(typed(name)), f"unusable_{name}") for name in required]
    return F.coalesce(*reasons).alias("reason")


def get_typed_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``location_id`` and the given ``typed`` columns, dropping records without a valid id."""
    output_columns = dict.fromkeys(["location_id", *columns])
    return records.select(*map(typed, output_columns)).filter("location_id IS NOT NULL")


def get_latest_records(
    records: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    place: Sequence[str] = ("record_id",),
    tasks: int | None = None,
) -> DataFrame:
    """Return the latest record per club and ``by`` group, with the given ``typed`` columns.

    Timestamp ties go to the highest ``place``. The id and timestamp are parsed before deduplication, so ``7`` and
    ``07`` are the same club. Other columns are parsed afterwards, for the retained rows only. If set, ``tasks`` is the
    number of partitions to shuffle into before sorting, which suits wide rows with few duplicates.
    """
    keys = ["location_id", *by]
    order_by = ["scraped_at", *place]
    value_columns = [name for name in columns if name not in (*keys, *order_by)]
    flattened = records.select(
        *map(typed, (*keys, *order_by)),
        *(raw_text(name).alias(name) for name in value_columns),
    )
    valid = flattened.filter("location_id IS NOT NULL")
    latest = latest_per_key(
        valid.repartition(tasks, *keys) if tasks else valid, keys, order_by
    )
    return latest.withColumns(
        {name: _clean_field(name, F.col(name)) for name in value_columns}
    )


def get_daily_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest record per club and ``ingest_date``, with the given ``typed`` columns."""
    return get_latest_records(records, columns, by=[DAY_COLUMN])
