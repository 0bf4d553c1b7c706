"""Exact neighbour searches over sites of any spatial density.

``sites`` has one row per position: a unique bigint ``site``, its ``point`` (see ``functions.geo``) and a
``weight``. It is read several times, so pass a materialized DataFrame. Distances are chord lengths in km.
"""

import math
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_distance,
    grid_cell,
    grid_index,
    vector_norm,
)
from venuelake.operators.components import with_component
from venuelake.operators.joins import skew_aware_join, union_all
from venuelake.sources.workspace import materialize, materialize_with_count

# Side length of a cube that encloses the Earth.
WORLD_KM = 16384.0
MILLIMETRE_KM = 1e-6

# The Z-order key uses twice this many bits per coordinate, giving sub-millimetre resolution.
Z_ORDER_BITS = 18

# The sites of two cells are compared pairwise only if that takes at most this many comparisons.
LEAF_COMPARISONS = 16_384


def find_nearest_site(sites: DataFrame) -> DataFrame:
    """Return each site's nearest ``other`` site and the ``chord`` distance to it, breaking ties by smallest site id.

    A site's Z-order neighbours give an upper bound on the distance. The site then probes only the few cells
    within that bound, in a grid whose cell size is close to the bound. Only isolated sites probe coarse
    cells, so each cell is probed by a bounded number of sites.
    """
    bounded = materialize(_with_z_order_neighbour(sites))
    radius = F.coalesce("beside.chord", F.lit(WORLD_KM))
    queries = bounded.filter(radius >= MILLIMETRE_KM).withColumn(
        "level", F.floor(F.log(4.0, WORLD_KM / radius))
    )
    cell_size = WORLD_KM / F.pow(4.0, "level")
    probes = _explode_nearby_cells(
        queries, F.col("point"), F.col("point"), radius, cell_size
    )

    targets = sites.withColumn("levels", queries.agg(F.collect_set("level")).scalar())
    targets = targets.withColumn("level", F.explode("levels")).select(
        "level",
        grid_cell(F.col("point"), cell_size).alias("cell"),
        F.struct("site", "point").alias("target"),
    )
    matches = probes.join(targets.hint("merge"), ["level", "cell"]).filter(
        F.col("site") != F.col("target.site")
    )
    candidates = matches.select(
        "site", _neighbour_candidate(F.col("target")).alias("beside")
    )
    candidates = candidates.unionByName(bounded.select("site", "beside"))
    return (
        candidates.groupBy("site")
        .agg(F.min("beside").alias("best"))
        .select("site", "best.other", "best.chord")
    )


def sum_weight_within_radius(
    sites: DataFrame, radius: float, leaf: int = LEAF_COMPARISONS
) -> DataFrame:
    """Return each site's ``nearby_weight``: the total weight of sites within ``radius``, including itself.

    Cell pairs entirely in range are aggregated at cell level, and those entirely out of range are pruned.
    The remaining pairs are compared site by site if they are small, and otherwise split into finer cells.
    """
    fully_in_range = _max_box_distance() <= radius
    needs_scan = ~fully_in_range & _is_leaf_pair(leaf)
    needs_split = ~fully_in_range & ~_is_leaf_pair(leaf)
    cell_size, weights = 2 * radius, []
    pairs = _find_cell_pairs(sites, cell_size, radius)
    while True:
        pairs, num_unresolved = materialize_with_count(pairs, needs_split)
        cell_weights = (
            pairs.filter(fully_in_range)
            .groupBy("a.cell")
            .agg(F.sum("b.weight").alias("weight"))
        )
        site_cells = sites.select(
            "site", grid_cell(F.col("point"), cell_size).alias("cell")
        )
        weights.append(skew_aware_join(site_cells, cell_weights, ["cell"]).drop("cell"))
        weights.append(
            _find_site_pairs(pairs.filter(needs_scan), sites, cell_size, radius).select(
                "a.site", "b.weight"
            )
        )
        if not num_unresolved:
            return (
                union_all(weights)
                .groupBy("site")
                .agg(F.sum("weight").alias("nearby_weight"))
            )
        cell_size /= 2
        pairs = _subdivide_cell_pairs(
            pairs.filter(needs_split), sites, cell_size, radius
        )


def with_spatial_component(
    sites: DataFrame, radius: float, leaf: int = LEAF_COMPARISONS
) -> DataFrame:
    """Add a connected ``component`` id, treating sites at most ``radius`` apart as adjacent.

    All sites in a cell whose diagonal is below the radius are connected, so such cells are the nodes of the
    graph. One site pair in range adds an edge between two nodes, so the search between them stops there.
    """
    node_size = 0.999 * radius / math.sqrt(3)
    cells_per_axis = math.ceil(2 * EARTH_RADIUS_KM / node_size) + 1
    if cells_per_axis**3 >= 2**63:
        raise ValueError(f"a radius of {radius} km is too small to number the cells")

    def to_node_id(point_col: str) -> Column:
        x, y, z = (grid_index(F.col(point_col)[axis], node_size) for axis in AXES)
        return (x * cells_per_axis + y) * cells_per_axis + z

    endpoints = to_node_id("a.point").alias("node_a"), to_node_id("b.point").alias(
        "node_b"
    )
    cell_size, edge_dfs = 4 * node_size, []
    pairs = _find_cell_pairs(sites, cell_size, radius).filter(
        F.col("a.cell") <= F.col("b.cell")
    )
    while True:
        pairs, num_unresolved = materialize_with_count(pairs, ~_is_leaf_pair(leaf))
        leaf_edges = _find_site_pairs(
            pairs.filter(_is_leaf_pair(leaf)), sites, cell_size, radius
        ).select(*endpoints)
        if not num_unresolved:
            edge_dfs.append(leaf_edges)
            break
        dense = pairs.filter(~_is_leaf_pair(leaf))
        sample_edges = dense.filter(
            chord_distance(F.col("a.point"), F.col("b.point")) <= radius
        ).select(*endpoints)
        edge_dfs.append(materialize(leaf_edges.union(sample_edges).distinct()))
        if cell_size <= node_size:
            # Each cell now lies within one node, so cell pairs between already connected nodes can be pruned.
            dense = skew_aware_join(
                dense.select("*", *endpoints),
                edge_dfs[-1],
                ["node_a", "node_b"],
                "left_anti",
            )
        cell_size /= 2
        pairs = _subdivide_cell_pairs(dense, sites, cell_size, radius)
    edges = union_all(edge_dfs).toDF("a", "b")
    return with_component(
        sites.withColumn("_node", to_node_id("point")), "_node", edges
    ).drop("_node")


def _neighbour_candidate(other: Column) -> Column:
    """Return a struct for ``other`` that sorts by distance and then site id, or null if ``other`` is null."""
    candidate = F.struct(
        chord_distance(F.col("point"), other["point"]).alias("chord"),
        other["site"].alias("other"),
    )
    return F.when(other.isNotNull(), candidate)


def _interleave_bits(indexes: Iterable[Column]) -> Column:
    """Interleave the bits of three integers. Parsing binary digits as octal leaves two zero bits between them."""
    return sum(
        F.shiftleft(F.conv(F.bin(index), 8, 10).cast("bigint"), bit)
        for bit, index in enumerate(indexes)
    )


def _with_z_order_neighbour(sites: DataFrame) -> DataFrame:
    """Return each site with the nearer of its two Z-order neighbours in ``beside``."""
    indexes = [
        grid_index(F.col(f"point.{axis}"), WORLD_KM / 4**Z_ORDER_BITS) for axis in AXES
    ]
    z_order = {
        "coarse": _interleave_bits(
            F.shiftright(index, Z_ORDER_BITS) for index in indexes
        ),
        "fine": _interleave_bits(index % 2**Z_ORDER_BITS for index in indexes),
    }
    # Any other site gives a valid upper bound, so partition boundaries do not affect correctness.
    df = (
        sites.withColumns(z_order)
        .repartitionByRange(*z_order, "site")
        .withColumn("range", F.spark_partition_id())
    )
    window = Window.partitionBy("range").orderBy(*z_order, "site")
    site_struct = F.struct("site", "point")
    df = df.withColumns(
        {
            "before": F.lag(site_struct).over(window),
            "after": F.lead(site_struct).over(window),
        }
    )
    nearest = F.least(
        _neighbour_candidate(F.col("before")), _neighbour_candidate(F.col("after"))
    )
    return df.select("site", "point", nearest.alias("beside"))


def _explode_nearby_cells(
    df: DataFrame,
    low: Column,
    high: Column,
    margin: Column | float,
    cell_size: Column | float,
) -> DataFrame:
    """Return one row per ``cell`` intersecting the bounding box from ``low`` to ``high``, expanded by ``margin``."""
    margin = margin + MILLIMETRE_KM / 100
    for axis in AXES:
        indexes = F.sequence(
            grid_index(low[axis] - margin, cell_size),
            grid_index(high[axis] + margin, cell_size),
        )
        df = df.withColumn(axis, F.explode(indexes))
    return df.withColumn("cell", F.struct(*AXES)).drop(*AXES)


def _compute_bounding_boxes(sites: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty cell's site count, total weight, representative point and bounding box."""

    def agg_per_axis(agg_func: Callable[[str], Column]) -> Column:
        return F.struct(*(agg_func(f"point.{axis}").alias(axis) for axis in AXES))

    return sites.groupBy(grid_cell(F.col("point"), cell_size).alias("cell")).agg(
        F.count("*").alias("sites"),
        F.sum("weight").alias("weight"),
        agg_per_axis(lambda coordinate: F.min_by(coordinate, "site")).alias("point"),
        agg_per_axis(F.min).alias("low"),
        agg_per_axis(F.max).alias("high"),
    )


@cache
def _min_box_distance() -> Column:
    """Return the minimum distance between bounding boxes ``a`` and ``b``."""
    a, b = F.col("a"), F.col("b")
    return vector_norm(
        *(
            F.greatest(a.low[i] - b.high[i], b.low[i] - a.high[i], F.lit(0.0))
            for i in AXES
        )
    )


@cache
def _max_box_distance() -> Column:
    """Return the maximum distance between bounding boxes ``a`` and ``b``."""
    a, b = F.col("a"), F.col("b")
    return vector_norm(
        *(F.greatest(a.high[i] - b.low[i], b.high[i] - a.low[i]) for i in AXES)
    )


def _is_leaf_pair(leaf: int) -> Column:
    """Check whether two cells produce at most ``leaf`` site pairs."""
    return F.col("a.sites") <= leaf / F.col("b.sites")


def _find_cell_pairs(sites: DataFrame, cell_size: float, radius: float) -> DataFrame:
    """Return all cell pairs ``a`` and ``b`` whose bounding boxes are within ``radius`` of each other."""
    boxes = _compute_bounding_boxes(sites, cell_size)
    probes = _explode_nearby_cells(
        boxes.select(F.struct("*").alias("a")),
        F.col("a.low"),
        F.col("a.high"),
        radius,
        cell_size,
    )
    targets = boxes.select("cell", F.struct("*").alias("b"))
    return (
        probes.join(targets.hint("merge"), "cell")
        .select("a", "b")
        .filter(_min_box_distance() <= radius)
    )


def _expand_cell_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each cell pair into the Cartesian product of its cells' ``children``, given as (cell, child) rows."""
    pairs = pairs.select(
        F.col("a.cell").alias("cell_a"), F.col("b.cell").alias("cell_b")
    )
    for side in "ab":
        pairs = pairs.join(
            children.toDF(f"cell_{side}", side).hint("merge"), f"cell_{side}"
        )
    return pairs.select("a", "b")


def _subdivide_cell_pairs(
    pairs: DataFrame, sites: DataFrame, child_size: float, radius: float
) -> DataFrame:
    """Split cell pairs into pairs of half-sized cells, keeping those still within ``radius``."""
    parent = F.struct(
        *(F.shiftright(F.col("cell")[axis], 1).alias(axis) for axis in AXES)
    )
    return _expand_cell_pairs(
        pairs, _compute_bounding_boxes(sites, child_size).select(parent, F.struct("*"))
    ).filter(_min_box_distance() <= radius)


def _find_site_pairs(
    pairs: DataFrame, sites: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Expand leaf cell pairs into site pairs, keeping those within ``radius``."""
    cell_sites = sites.select(
        grid_cell(F.col("point"), cell_size), F.struct("site", "point", "weight")
    )
    return _expand_cell_pairs(pairs, cell_sites).filter(
        chord_distance(F.col("a.point"), F.col("b.point")) <= radius
    )
