"""Build structs and maps, and deduplicate arrays and maps within a row without a shuffle.

Spark interprets lambdas instead of compiling them, so they run only on the few arrays that contain duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_with(**fields: object) -> Column:
    """Build a struct from named fields. Any value that is not a ``Column`` becomes a literal."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def constant_map(entries: Mapping[str, object]) -> Column:
    """Build a map literal from a small lookup table."""
    return F.create_map(*(F.lit(part) for entry in entries.items() for part in entry))


def has_duplicates(values: Column) -> Column:
    """Check whether an array contains duplicates, treating nulls as equal."""
    size = F.array_size(values)
    return (size > 1) & (F.array_size(F.array_distinct(values)) < size)


def deduplicate_by_field(
    items: Column, field: str, preferred: Column | None = None
) -> Column:
    """Keep the first struct for each value of ``field``. ``preferred`` is a subset of items that takes priority."""
    prioritized = items if preferred is None else F.concat(preferred, items)
    return F.when(
        has_duplicates(items[field]), _first_occurrences(prioritized, field)
    ).otherwise(items)


def deduplicate_map_keys(mapping: Column) -> Column:
    """Keep the last entry for each key of a map parsed from JSON, which allows duplicate keys."""
    deduplicated = F.map_from_entries(
        _first_occurrences(F.reverse(F.map_entries(mapping)), "key")
    )
    return F.when(has_duplicates(F.map_keys(mapping)), deduplicated).otherwise(mapping)


def _first_occurrences(items: Column, field: str) -> Column:
    """Sort by ``field`` and original position, then keep the first item for each value of ``field``."""

    def drop_adjacent_duplicates(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: (i == 0)
            | ~F.equal_null(entry["key"], F.get(entries, i - 1)["key"]),
        )

    indexed = F.transform(
        items, lambda item, i: struct_with(key=item[field], place=i, item=item)
    )
    # The one-element array binds the sorted array to a lambda variable, so it is evaluated once, not per element.
    return F.get(
        F.transform(F.array(F.sort_array(indexed)), drop_adjacent_duplicates), 0
    )["item"]
