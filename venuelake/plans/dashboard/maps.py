"""Geospatial club metrics: map cells, nearest neighbours and contiguous market areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.geo import (
    chord_to_arc_km,
    arc_to_chord_km,
    is_valid_position,
    to_cartesian,
)
from venuelake.operators.joins import skew_aware_join
from venuelake.operators.proximity import (
    find_nearest_site,
    sum_weight_within_radius,
    with_spatial_component,
)
from venuelake.plans.lake.snapshot import POSITION_COLUMNS, club_positions
from venuelake.sources.workspace import materialize

# Cells per degree at each zoom level. Each value must evenly divide the highest resolution.
ZOOM_LEVELS = (1, 8, 64)

NEIGHBOUR_KM = 1.0


def map_grid(clubs: DataFrame) -> DataFrame:
    """Aggregate rows with a valid position into map cells. Coarser zoom levels are rolled up from the finest."""
    max_zoom = max(ZOOM_LEVELS)
    axes = {"cell_y": "latitude", "cell_x": "longitude"}
    valid_df = clubs.filter(is_valid_position(*POSITION_COLUMNS))
    base_grid = valid_df.groupBy(
        *(F.floor(F.col(coord) * max_zoom).alias(cell) for cell, coord in axes.items())
    ).agg(
        F.count("*").alias("clubs"),
        F.count_if("sales_available").alias("on_sale"),
        *(F.sum(coord).alias(coord) for coord in POSITION_COLUMNS),
    )
    levels = base_grid.withColumn(
        "cells_per_degree", F.explode(F.lit(list(ZOOM_LEVELS)))
    )
    cells = [
        F.floor(F.col(cell) * F.col("cells_per_degree") / max_zoom)
        .cast("int")
        .alias(cell)
        for cell in axes
    ]
    return levels.groupBy("cells_per_degree", *cells).agg(
        F.sum("clubs").alias("clubs"),
        F.sum("on_sale").alias("clubs_on_sale"),
        *(
            (F.sum(coord) / F.sum("clubs")).alias(f"mean_{coord}")
            for coord in POSITION_COLUMNS
        ),
    )


def _group_into_sites(positions: DataFrame) -> DataFrame:
    """Group co-located clubs into sites, identified by their smallest club id and weighted by club count."""
    sites = positions.groupBy(*POSITION_COLUMNS).agg(
        F.min("location_id").alias("site"), F.count("*").alias("weight")
    )
    return materialize(sites.withColumn("point", to_cartesian(*POSITION_COLUMNS)))


def nearest_clubs(clubs: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Return each club's nearest neighbour at any distance and its number of neighbours within ``radius_km``."""
    positions = club_positions(clubs)
    sites = _group_into_sites(positions)
    club_sites = skew_aware_join(
        positions, sites.select(*POSITION_COLUMNS, "site"), POSITION_COLUMNS
    )
    is_representative = F.col("location_id") == F.col("site")
    second_ids = (
        club_sites.filter(~is_representative)
        .groupBy("site")
        .agg(F.min("location_id").alias("second"))
    )
    neighbours = sum_weight_within_radius(sites, arc_to_chord_km(radius_km)).join(
        find_nearest_site(sites), "site"
    )
    site_stats = neighbours.join(second_ids, "site", "left")

    colocated_id = F.when(is_representative, F.col("second")).otherwise(F.col("site"))
    return skew_aware_join(club_sites, site_stats, ["site"]).select(
        "location_id",
        F.coalesce(colocated_id, "other").alias("nearest_id"),
        F.when(colocated_id.isNull(), chord_to_arc_km(F.col("chord")))
        .otherwise(0.0)
        .alias("distance_km"),
        (F.col("nearby_weight") - 1).alias("neighbours"),
    )


def market_areas(clubs: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Assign each club to a market area, identified by its smallest club id.

    An area is a connected component of the graph that links clubs at most ``radius_km`` apart.
    """
    positions = club_positions(clubs)
    sites = materialize(
        with_spatial_component(_group_into_sites(positions), arc_to_chord_km(radius_km))
    )
    weight = F.col("weight")
    areas = sites.groupBy("component").agg(
        F.min("site").alias("area_id"),
        F.sum(weight).alias("area_clubs"),
        *(
            (F.sum(F.col(coord) * weight) / F.sum(weight)).alias(f"centre_{coord}")
            for coord in POSITION_COLUMNS
        ),
    )
    site_areas = skew_aware_join(
        sites.select(*POSITION_COLUMNS, "component"), areas, ["component"]
    )
    return skew_aware_join(positions, site_areas, POSITION_COLUMNS).drop(
        *POSITION_COLUMNS, "component"
    )
