"""Entity resolution for clubs relisted under new ids with the same permalink or address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.operators.components import with_component
from venuelake.operators.joins import skew_aware_join
from venuelake.plans.lake.cleaning import get_typed_records
from venuelake.sources.workspace import materialize


def resolve_club_identities(records: DataFrame) -> DataFrame:
    """Map each id to ``identity_id``, the smallest id connected to it through shared permalinks or addresses.

    Each id gets an edge to the smallest id with the same link key. This yields the same connected components as
    linking every pair, but a key shared by many ids produces a star graph instead of a clique.
    """
    link_keys = materialize(_extract_link_keys(records))
    non_null_keys = link_keys.filter("link IS NOT NULL")
    representatives = non_null_keys.groupBy("link").agg(
        F.min("location_id").alias("a"), F.count("*").alias("ids")
    )
    edges = skew_aware_join(
        non_null_keys, representatives.filter("ids > 1"), ["link"]
    ).select("a", F.col("location_id").alias("b"))

    ids = with_component(
        link_keys.select("location_id").distinct(), "location_id", edges
    )
    identities = ids.groupBy("component").agg(
        F.min("location_id").alias("identity_id"), F.count("*").alias("identity_size")
    )
    return skew_aware_join(ids, identities, ["component"]).drop("component")


def _extract_link_keys(records: DataFrame) -> DataFrame:
    """Return the distinct ``link`` keys of each id: a permalink, a full address, or null where one is missing."""

    def build_link_key(*fields: str) -> Column:
        min_length = F.array_min(
            F.array(*(F.coalesce(F.octet_length(field), F.lit(0)) for field in fields))
        )
        return F.when(min_length > 0, F.array(*fields))

    typed_records = get_typed_records(
        records, ["permalink", "address_first_line", "city_state"]
    )
    link_keys = F.array(
        build_link_key("permalink"), build_link_key("address_first_line", "city_state")
    )
    return typed_records.select(
        "location_id", F.explode_outer(link_keys).alias("link")
    ).distinct()
