"""Estimate each club's black-tier price from its services, flags and city."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.aggregates import steady_sum, total
from venuelake.functions.nested import struct_with
from venuelake.functions.scalars import finite_positive
from venuelake.operators.medians import median_per_key
from venuelake.operators.regression import fit_ridge, predict
from venuelake.plans.lake.snapshot import service_baskets
from venuelake.plans.models.features import data_role
from venuelake.sources.tables import Datasets
from venuelake.sources.workspace import materialize

FLAGS = ("opened", "franchise", "sales_available")

# A price is an outlier if, on a log scale, it is closer to 10x (or 0.1x) its estimate than to the estimate itself.
LOG_OUTLIER_THRESHOLD = math.log(10) / 2

# Ridge penalties for services or flags, and for cities, as pseudo-counts of clubs showing no effect.
SERVICE_PRIOR = 0.5
CITY_PRIOR = 3.0

# A coarse fit is enough to detect outliers.
COARSE_TOLERANCE = 0.3
FINE_TOLERANCE = 0.01


def estimate_prices(silver: Datasets) -> DataFrame:
    """Return each club's ``data_role``, ``actual_price`` and ``estimated_price``, fitting on training clubs only.

    The model is a ridge regression on log price, with one coefficient per service, city and flag value. It is fitted
    twice: the first fit detects order-of-magnitude price errors, and the second excludes those outliers.
    """
    clubs_df = _prepare_clubs(silver)
    output_columns = ["location_id", "data_role", "actual_price"]
    train_df = clubs_df.filter(F.col("data_role") == "train")
    price = F.col("actual_price")
    mean_log_price, min_price, max_price = train_df.agg(
        steady_sum(F.log(price)) / F.count("*"), F.min(price), F.max(price)
    ).first()
    if mean_log_price is None:
        return clubs_df.select(
            *output_columns, F.lit(None).cast("double").alias("estimated_price")
        )

    design_df = materialize(_build_design_matrix(clubs_df, service_baskets(silver)))
    labels_df = train_df.select(
        F.col("location_id").alias("example"),
        (F.log(price) - mean_log_price).alias("label"),
    )
    coarse_fit_df = labels_df.join(
        predict(design_df, fit_ridge(design_df, labels_df, COARSE_TOLERANCE)), "example"
    )
    inliers_df = coarse_fit_df.filter(
        F.abs(F.col("label") - F.col("prediction")) < LOG_OUTLIER_THRESHOLD
    ).drop("prediction")
    predictions_df = predict(
        design_df, fit_ridge(design_df, inliers_df, FINE_TOLERANCE)
    ).withColumnRenamed("example", "location_id")
    estimate = F.round(F.exp(mean_log_price + F.zeroifnull("prediction")), 2)
    clipped_estimate = F.least(F.greatest(estimate, F.lit(min_price)), F.lit(max_price))
    return clubs_df.join(predictions_df, "location_id", "left").select(
        *output_columns, clipped_estimate.alias("estimated_price")
    )


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Compute median absolute error on test clubs for the model and a baseline predicting the median training price."""
    role = F.col("data_role")
    actual = F.col("actual_price")
    method = F.col("method")
    baseline = (
        median_per_key(estimates.filter(role == "train"), ["data_role"], "actual_price")
        .select("median")
        .scalar()
    )
    errors_df = (
        estimates.filter((role == "test") & F.isnotnull("estimated_price"))
        .select(
            F.abs(actual - F.col("estimated_price")).alias("model"),
            F.abs(actual - baseline).alias("baseline"),
        )
        .unpivot([], ["model", "baseline"], "method", "error")
    )

    def get_median_error(method_name: str) -> Column:
        return F.max(F.when(method == method_name, F.col("median"))).alias(
            f"{method_name}_error"
        )

    num_test_clubs = total("row_count", where=method == "model").alias("test_clubs")
    return median_per_key(errors_df, ["method"], "error").agg(
        num_test_clubs, get_median_error("model"), get_median_error("baseline")
    )


def _prepare_clubs(silver: Datasets) -> DataFrame:
    """Aggregate to one row per club with its ``data_role``, price, city and flags."""
    clubs = silver["clubs"].filter("location_id IS NOT NULL").groupBy("location_id")
    clubs = clubs.agg(
        F.max(finite_positive(F.col("price_black"))).alias("actual_price"),
        F.min("city_state").alias("city_state"),
        *(F.max(flag).alias(flag) for flag in FLAGS),
    )
    return materialize(
        clubs.withColumn("data_role", data_role("actual_price", "unpriced"))
    )


def _build_design_matrix(clubs_df: DataFrame, services_df: DataFrame) -> DataFrame:
    """Build one row per club and feature, with its ridge penalty. A null city or flag is a separate category."""
    priors = {"city_state": CITY_PRIOR} | dict.fromkeys(FLAGS, SERVICE_PRIOR)
    club_features = [
        struct_with(feature=F.concat_ws("=", F.lit(name), name), penalty=prior)
        for name, prior in priors.items()
    ]
    service_features_df = services_df.select("basket", "item", F.lit(SERVICE_PRIOR))
    return (
        clubs_df.select("location_id", F.inline(F.array(*club_features)))
        .union(service_features_df)
        .toDF("example", "feature", "penalty")
    )
