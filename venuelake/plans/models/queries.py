"""Run the models on a directory of input tables and publish their ``results`` and ``quality`` metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.operators.similarity import find_most_similar
from venuelake.plans.lake.snapshot import CLUBS_AND_SERVICES, service_baskets
from venuelake.plans.models import cities, prices, recommendations, segments
from venuelake.sources.releases import Release
from venuelake.sources.tables import (
    Datasets,
    read_silver,
    read_table,
    materialize_report,
)
from venuelake.sources.workspace import materialize, new_work_path

logger = logging.getLogger(__name__)

MIN_SIMILARITY = 0.7


def _read_clubs_and_services(spark: SparkSession, data_dir: str) -> Datasets:
    return read_silver(spark, data_dir, *CLUBS_AND_SERVICES)


def _publish(
    results: DataFrame, evaluate: Callable[[DataFrame], DataFrame], model_name: str
) -> Release:
    spark = results.sparkSession
    draft = Release.current(spark, new_work_path(spark, model_name)).replace(
        {"results": results}
    )
    metrics_df = materialize_report(evaluate(draft.read("results")))
    logger.info(
        "The %s in %s, measured on held-out clubs: %s",
        model_name,
        draft.root,
        metrics_df.first().asDict(),
    )
    return draft.replace({"quality": metrics_df}).publish()


def _run_price_model(spark: SparkSession, data_dir: str) -> Release:
    return _publish(
        prices.estimate_prices(_read_clubs_and_services(spark, data_dir)),
        prices.estimate_errors,
        "prices",
    )


def _run_activity_model(spark: SparkSession, data_dir: str) -> Release:
    pairs_df = recommendations.hold_out(
        read_table(spark, data_dir, "silver_activities")
    )
    recommendations_df = recommendations.recommend(
        pairs_df.filter(~F.col("hidden")).drop("hidden")
    )
    return _publish(
        recommendations_df,
        lambda df: recommendations.hit_rates(pairs_df, df),
        "recommendations",
    )


def _run_city_model(spark: SparkSession, data_dir: str) -> Release:
    inferences_df = cities.infer_cities(read_table(spark, data_dir, "silver_clubs"))
    return _publish(inferences_df, cities.inference_accuracy, "cities")


def approx_similar_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each club's approximate nearest neighbour by service similarity, across all clubs."""
    basket_items_df = materialize(
        service_baskets(_read_clubs_and_services(spark, data_dir))
    )
    return find_most_similar(basket_items_df, MIN_SIMILARITY).toDF(
        "location_id", "similar_id", "similarity"
    )


def club_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clubs into six segments by the services they offer."""
    return segments.club_segments(
        _read_clubs_and_services(spark, data_dir), new_work_path(spark, "segments")
    )


def price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the black-tier price of every club, including those with no listed price."""
    return _run_price_model(spark, data_dir).read("results")


def price_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price model's error on held-out clubs with a median-price baseline."""
    return _run_price_model(spark, data_dir).read("quality")


def activity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new activities for each club."""
    recommendations_df = (
        _run_activity_model(spark, data_dir)
        .read("results")
        .filter(F.col("method") == "model")
    )
    return recommendations_df.select("basket", "place", "item", "score").toDF(
        "location_id", "place", "activity_id", "score"
    )


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's hit rate on held-out activities with a popularity baseline."""
    return _run_activity_model(spark, data_dir).read("quality")


def city_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a city from nearby clubs for every club with valid coordinates."""
    return _run_city_model(spark, data_dir).read("results")


def city_inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of held-out clubs whose city is inferred correctly."""
    return _run_city_model(spark, data_dir).read("quality")
