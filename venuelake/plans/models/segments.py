"""Segment clubs by k-means clustering on the services they offer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.clustering import cluster_sets
from venuelake.operators.joins import skew_aware_join
from venuelake.plans.lake.snapshot import service_baskets
from venuelake.sources.releases import Release
from venuelake.sources.tables import Datasets
from venuelake.sources.workspace import materialize

NUM_SEGMENTS = 6


def club_segments(
    silver: Datasets, output_root: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each club's ``segment``, the segment size and the club's squared distance to the centroid.

    Centroids are published under ``output_root`` as ``profiles``: the fraction of each segment's clubs offering each
    service. All services are included, regardless of frequency. Clubs without services are not assigned a segment.
    """
    basket_items_df = materialize(service_baskets(silver))
    assignments_df = cluster_sets(basket_items_df, num_segments).withColumnRenamed(
        "cluster", "segment"
    )
    # Safe to broadcast: the sizes, like the norms below, have one row per segment.
    segment_sizes_df = F.broadcast(
        assignments_df.groupBy("segment").agg(F.count("*").alias("segment_clubs"))
    )
    segment_items_df = skew_aware_join(basket_items_df, assignments_df, ["basket"])
    service_counts_df = (
        segment_items_df.groupBy("segment", F.col("item").alias("service"))
        .count()
        .join(segment_sizes_df, "segment")
    )
    centroids_df = service_counts_df.withColumn(
        "share", F.col("count") / F.col("segment_clubs")
    ).drop("count")
    centroids_df = (
        Release.current(basket_items_df.sparkSession, output_root)
        .replace({"profiles": centroids_df})
        .publish()
        .read("profiles")
    )

    # For a binary vector v and a centroid m: |v - m|^2 = |v| - 2 v.m + |m|^2.
    shares_df = centroids_df.select("segment", F.col("service").alias("item"), "share")
    club_stats = skew_aware_join(
        segment_items_df, shares_df, ["segment", "item"]
    ).groupBy("basket", "segment")
    club_stats = club_stats.agg(
        F.count("*").alias("services"), F.sum("share").alias("overlap")
    )
    squared_norms_df = centroids_df.groupBy("segment", "segment_clubs").agg(
        F.sum(F.col("share") ** 2).alias("norm")
    )
    squared_distance = F.greatest(
        F.col("services") - 2 * F.col("overlap") + F.col("norm"), F.lit(0.0)
    )
    return club_stats.join(F.broadcast(squared_norms_df), "segment").select(
        F.col("basket").alias("location_id"),
        "segment",
        "services",
        "segment_clubs",
        squared_distance.alias("squared_distance"),
    )
