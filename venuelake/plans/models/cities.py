"""Infer a club's city from its coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.geo import grid_cell, to_cartesian
from venuelake.operators.joins import skew_aware_join
from venuelake.operators.ranking import first_per_key
from venuelake.plans.lake.snapshot import POSITION_COLUMNS, club_positions
from venuelake.plans.models.features import data_role
from venuelake.sources.workspace import materialize

# Cell side lengths in km, from street level to global scale.
CELL_SIDES = [0.25 * 2**level for level in range(18)]

# Cells of 128 km or more can be hot keys, but fewer than 70,000 intersect the Earth's surface, few enough to broadcast.
FIRST_COARSE_GRID = CELL_SIDES.index(128)

# Offset each grid from the previous one so that no cell boundary is shared by all grids.
SHIFT_PER_GRID = 0.381966


def infer_cities(clubs_df: DataFrame) -> DataFrame:
    """Return ``data_role``, ``actual_city`` and ``inferred_city`` for each club with valid coordinates.

    Each cell of a multi-resolution grid is labelled with the most frequent city among its training clubs. A club's
    city is a weighted vote of the cells containing it, with smaller cells weighted higher. This approximates
    nearest-neighbour classification without a neighbour search and is robust to a single misspelled city.
    """
    labels_df = (
        clubs_df.filter(F.col("city_state") != "")
        .groupBy("location_id")
        .agg(F.min("city_state").alias("actual_city"))
    )
    examples_df = club_positions(clubs_df).join(labels_df, "location_id", "left")
    examples_df = materialize(
        examples_df.withColumn("data_role", data_role("actual_city", "unknown"))
    )

    gridded_df = examples_df.select("*", to_cartesian(*POSITION_COLUMNS).alias("point"))
    gridded_df = gridded_df.select(
        "*", F.posexplode(F.lit(CELL_SIDES)).alias("grid", "side")
    )
    gridded_df = gridded_df.withColumn(
        "cell",
        grid_cell(F.col("point"), F.col("side"), F.col("grid") * SHIFT_PER_GRID % 1),
    )
    city_counts_df = (
        gridded_df.filter("data_role = 'train'")
        .groupBy("grid", "cell", F.col("actual_city").alias("city"))
        .count()
    )
    cell_labels_df = materialize(
        first_per_key(city_counts_df, ["grid", "cell"], [F.desc("count"), "city"])
    )

    club_cells_df = gridded_df.select("location_id", "grid", "side", "cell")
    is_coarse = F.col("grid") >= FIRST_COARSE_GRID
    coarse_df = club_cells_df.filter(is_coarse).join(
        F.broadcast(cell_labels_df.filter(is_coarse)), ["grid", "cell"]
    )
    # Force a sort-merge join: Spark's size estimate ignores that both sides were exploded, so it would broadcast one.
    fine_df = skew_aware_join(
        club_cells_df.filter(~is_coarse),
        cell_labels_df.filter(~is_coarse).hint("merge"),
        ["grid", "cell"],
    )
    votes_df = coarse_df.unionByName(fine_df)
    scores_df = votes_df.groupBy("location_id", "city").agg(
        F.sum(F.col("count") / F.col("side") ** 2).alias("support")
    )
    top_city_df = first_per_key(scores_df, ["location_id"], [F.desc("support"), "city"])
    inferred_city = F.col("city").alias("inferred_city")
    return examples_df.join(top_city_df, "location_id", "left").select(
        "location_id", "data_role", "actual_city", inferred_city
    )


def inference_accuracy(inferences: DataFrame) -> DataFrame:
    """Compute the fraction of test clubs whose inferred city matches their actual city."""
    is_correct = F.col("inferred_city").eqNullSafe(F.col("actual_city")).cast("int")
    test_df = inferences.filter(F.col("data_role") == "test")
    return test_df.agg(
        F.count("*").alias("test_clubs"), F.avg(is_correct).alias("accuracy")
    )
