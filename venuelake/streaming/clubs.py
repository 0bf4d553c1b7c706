"""Incrementally maintain each club's latest record and the city KPIs from a stream of Bronze records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.operators.joins import union_all
from venuelake.plans.lake.cleaning import get_typed_records
from venuelake.sources.releases import Release
from venuelake.sources.upserts import CLUB_KEYED_TABLES, KeyedTables
from venuelake.streaming.batches import for_each_batch

TRACKED = (
    "record_id",
    "scraped_at",
    "club_name",
    "city_state",
    "sales_available",
    "price_black",
)

SUMS = ("clubs", "clubs_on_sale", "priced", "units")

ORDERED_CLUBS = KeyedTables(["location_id"], ordered=True)


def get_latest_clubs(records: DataFrame) -> DataFrame:
    """Return each club's latest values and ``records_seen`` count, for streaming or batch input.

    Streaming state is one small row per club. No watermark is needed, so late records are never dropped, and
    hot keys are partially aggregated before the shuffle.
    """
    latest_record = F.max_by(F.struct(*TRACKED), F.struct("scraped_at", "record_id"))
    return (
        get_typed_records(records, TRACKED)
        .groupBy("location_id")
        .agg(latest_record.alias("latest"), F.count("*").alias("records_seen"))
        .select("location_id", "latest.*", "records_seen")
    )


def compute_city_deltas(clubs: DataFrame, sign: int = 1) -> DataFrame:
    """Return each club's contribution to its city's sums, or its retraction if ``sign`` is -1.

    Prices are encoded as integer ``units`` of ``2 ** scale``, so retracting a price leaves no floating-point
    rounding error, even for extreme values.
    """
    price = F.col("price_black")
    scale = F.greatest(F.floor(F.log2(F.abs(price))) - 53, F.lit(-1074))
    measures = (
        F.lit(1),
        F.col("sales_available"),
        F.isnotnull(price),
        price / F.pow(2, scale),
    )
    deltas = (
        (sign * measure.cast("bigint")).cast("decimal(38)").alias(name)
        for name, measure in zip(SUMS, measures)
    )
    return clubs.select("city_state", scale.alias("scale"), *deltas)


def compute_city_kpis(sums: DataFrame) -> DataFrame:
    """Compute the club count, on-sale count and mean black-tier price per city. Null cities form their own group."""
    return sums.groupBy("city_state").agg(
        *(
            total(name).cast("bigint").alias(name)
            for name in ("clubs", "clubs_on_sale")
        ),
        F.try_divide(F.sum(F.col("units") * F.pow(2, "scale")), F.sum("priced")).alias(
            "avg_price_black"
        ),
    )


def track_clubs(records: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Upsert each micro-batch's updated clubs into the ``clubs`` table, and return its current rows."""
    spark = records.sparkSession
    updates_df = get_latest_clubs(records)

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        CLUB_KEYED_TABLES.upsert(
            Release.current(spark, root), batch_df, {"clubs": batch_df}
        ).publish()

    for_each_batch(updates_df, checkpoint, upsert_batch, "update")
    return CLUB_KEYED_TABLES.read(
        Release.current(spark, root).declare(clubs=updates_df.schema), "clubs"
    )


def track_cities(records: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Atomically publish ``clubs`` and ``cities`` after each micro-batch, and return the current cities.

    The previous rows of updated clubs are retracted from the stored sums and their new rows are added. This removes
    a relocated club from its previous city, makes batch replays idempotent and avoids re-aggregating other clubs.
    """
    spark = records.sparkSession
    updates_df = get_latest_clubs(records)
    schemas = {
        "clubs": updates_df.schema,
        "sums": compute_city_deltas(updates_df).schema,
    }

    def apply_updates(batch_df: DataFrame, _: str) -> None:
        release = Release.current(spark, root).declare(**schemas)
        previous_df = ORDERED_CLUBS.look_up(release, "clubs", batch_df)
        contributions_df = union_all(
            [
                release.read("sums"),
                compute_city_deltas(previous_df, -1),
                compute_city_deltas(batch_df),
            ]
        )
        sums_df = (
            contributions_df.groupBy("city_state", "scale")
            .agg(*(F.sum(name).alias(name) for name in SUMS))
            .filter("clubs > 0")
        )
        draft = ORDERED_CLUBS.upsert(release, batch_df, {"clubs": batch_df}).replace(
            {"sums": sums_df}
        )
        draft.replace({"cities": compute_city_kpis(draft.read("sums"))}).publish()

    for_each_batch(updates_df, checkpoint, apply_updates, "update")
    return (
        Release.current(spark, root)
        .declare(cities=compute_city_kpis(compute_city_deltas(updates_df)).schema)
        .read("cities")
    )
