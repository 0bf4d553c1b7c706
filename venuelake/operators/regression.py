"""Ridge regression on any number of 0/1 features. The weights are a table, and no task holds more than its share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.aggregates import STABLE_DECIMAL_TYPE, steady_sum
from venuelake.operators.joins import skew_aware_join
from venuelake.sources.workspace import (
    delete_checkpoints,
    materialize,
    materialize_with_metrics,
)

MAX_PASSES = 200


def fit_ridge(design: DataFrame, labels: DataFrame, tolerance: float) -> DataFrame:
    """The ``weight`` of each ``feature`` that a labelled example has, by preconditioned conjugate gradients.

    ``design`` has one row per ``example`` and ``feature`` that it has, with the feature's ``penalty``: how many
    examples' worth of evidence for a weight of zero it starts with. ``labels`` has ``example`` and ``label``. Each pass
    costs two joins and two sums, and they end when the gradient has shrunk to ``tolerance`` of its first length.
    The result does not depend on how the rows are laid out.
    """
    train = materialize(skew_aware_join(design, labels, ["example"]))
    features = train.groupBy("feature", "penalty")
    features = features.agg(
        F.count("*").alias("examples"), steady_sum(F.col("label")).alias("gradient")
    )
    weight, gradient, direction, curvature = map(
        F.col, ("weight", "gradient", "direction", "curvature")
    )
    scaled, scaled_curvature = (
        value / (F.col("examples") + F.col("penalty"))
        for value in (gradient, curvature)
    )
    products = (
        gradient * scaled,
        direction * curvature,
        gradient * scaled_curvature,
        curvature * scaled_curvature,
    )
    state = features.withColumns({"weight": F.lit(0.0), "direction": scaled})
    stored, target = None, None
    for _ in range(MAX_PASSES):
        earlier = stored
        bent_state = _with_hessian_product(state, train)
        stored, sums = materialize_with_metrics(bent_state, *map(steady_sum, products))
        if earlier is not None:
            delete_checkpoints(earlier)
        (size, along, mixed, bent), state = sums, stored
        if not along:
            break
        # The sums also give the size of the next gradient, which saves a job per pass.
        step = size / along
        target = target or size * tolerance**2
        next_size = size - 2 * step * mixed + step**2 * bent
        state = state.withColumns(
            {
                "weight": weight + step * direction,
                "gradient": gradient - step * curvature,
            }
        )
        state = state.withColumn(
            "direction", scaled + next_size / size * direction
        ).drop("curvature")
        if next_size <= target:
            break
    delete_checkpoints(train)
    return state.select("feature", "weight")


def predict(design: DataFrame, weights: DataFrame) -> DataFrame:
    """The ``prediction``, a decimal, for each ``example`` that has a feature with a weight."""
    weights = weights.withColumn("weight", F.col("weight").cast(STABLE_DECIMAL_TYPE))
    return (
        skew_aware_join(design, weights, ["feature"])
        .groupBy("example")
        .agg(F.sum("weight").alias("prediction"))
    )


def _with_hessian_product(state: DataFrame, train: DataFrame) -> DataFrame:
    """Add how much a unit step along ``direction`` changes each feature's gradient."""
    moved = predict(train, state.select("feature", F.col("direction").alias("weight")))
    sums = (
        skew_aware_join(train, moved, ["example"])
        .groupBy("feature")
        .agg(F.sum("prediction").alias("curvature"))
    )
    curvature = F.col("curvature") + F.col("penalty") * F.col("direction")
    return state.join(sums, "feature").withColumn("curvature", curvature)
