"""Recommend new activities for a club based on activity co-occurrence at other clubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.aggregates import STABLE_DECIMAL_TYPE, total
from venuelake.operators.itemsets import count_pairs
from venuelake.operators.joins import skew_aware_join, union_all
from venuelake.operators.ranking import number_rows, top_per_key
from venuelake.plans.models.features import HOLDOUT_DIVISOR, is_held_out
from venuelake.sources.workspace import materialize, materialize_with_count

NUM_SUGGESTIONS = 3

METHODS = ["model", "baseline"]

MIN_ACTIVITIES_FOR_HOLDOUT = 3

# Smoothing pseudo-count, in clubs, that shrinks each activity pair towards independence.
PAIR_PRIOR = 5

# Keep an association rule only if its antecedent raises the probability of its consequent by at least this much.
MIN_GAIN = 0.02


def hold_out(activities_df: DataFrame) -> DataFrame:
    """Return distinct ``basket`` (club) and ``item`` (activity) pairs, marking one ``hidden`` per eligible test club."""
    pairs_df = (
        activities_df.select("location_id", "activity_id")
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )
    club_id = F.col("basket")
    numbered_df = number_rows(
        pairs_df.filter(is_held_out(club_id)), ["basket", "item"], "position"
    )
    basket_sizes_df = numbered_df.groupBy(club_id).agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    hidden_position = F.col("first") + F.abs(
        F.expr(f"basket div {HOLDOUT_DIVISOR}")
    ) % F.col("size")
    eligible_df = basket_sizes_df.filter(F.col("size") >= MIN_ACTIVITIES_FOR_HOLDOUT)
    hidden_df = eligible_df.select(
        hidden_position.alias("position"), F.lit(True).alias("hidden")
    )
    test_pairs_df = numbered_df.join(hidden_df, "position", "left").drop("position")
    return materialize(
        union_all([test_pairs_df, pairs_df.filter(~is_held_out(club_id))]).fillna(False)
    )


def recommend(basket_items_df: DataFrame) -> DataFrame:
    """Return the top three new items per basket and ``method`` (``model`` or the popularity ``baseline``).

    The baseline scores an item by the fraction of baskets containing it. The model adds the probability gain that
    each item in the basket gives the candidate. It is a table of pairwise association rules, built and applied with
    joins, so there is no cap on the number of items.
    """
    basket_sizes_df, num_baskets = materialize_with_count(
        basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    )
    item_stats_df = basket_items_df.groupBy("item").agg(F.count("*").alias("support"))
    item_stats_df = materialize(
        number_rows(item_stats_df, [F.desc("support"), "item"], "rank")
    )
    item_stats_df = item_stats_df.withColumn(
        "share", F.col("support") / max(num_baskets, 1)
    )

    matched_rules_df = skew_aware_join(
        basket_items_df.withColumnRenamed("item", "given"),
        _mine_association_rules(basket_items_df, item_stats_df, num_baskets),
        ["given"],
    )
    # A basket with n items lacks at least three of the n + 3 most popular items, if that many exist.
    ranks_df = basket_sizes_df.select(
        "basket",
        F.explode(F.sequence(F.lit(0), F.col("size") + NUM_SUGGESTIONS - 1)).alias(
            "rank"
        ),
    )
    candidates_df = union_all(
        [
            matched_rules_df,
            skew_aware_join(ranks_df, item_stats_df, ["rank"]),
            basket_items_df.withColumn("owned", F.lit(True)),
        ]
    )
    total_gain = total("gain").cast("double").alias("gain")
    candidate_stats_df = candidates_df.groupBy("basket", "item").agg(
        total_gain, F.max("share").alias("share"), F.max("owned").alias("owned")
    )
    scores = F.map_from_arrays(
        F.lit(METHODS), F.array(F.col("share") + F.col("gain"), "share")
    )
    scored_df = candidate_stats_df.filter(F.isnull("owned")).select(
        "basket", "item", F.explode(scores).alias("method", "score")
    )
    return top_per_key(
        scored_df, ["basket", "method"], [F.desc("score"), "item"], NUM_SUGGESTIONS
    )


def _mine_association_rules(
    basket_items_df: DataFrame, item_stats_df: DataFrame, num_baskets: int
) -> DataFrame:
    """Compute the probability ``gain`` of ``item`` in baskets containing ``given``, for pairs seen more than once.

    Regardless of popularity, an item has at most (average size of its baskets) / MIN_GAIN rules.
    """
    frequent_df = materialize(
        skew_aware_join(
            basket_items_df, item_stats_df.filter("support > 1"), ["item"], "left_semi"
        )
    )
    directed_pairs = F.explode(
        F.create_map("item_a", "item_b", "item_b", "item_a")
    ).alias("given", "item")
    pairs_df = (
        count_pairs(frequent_df, num_baskets)
        .filter("baskets > 1")
        .select(directed_pairs, "baskets")
    )
    pairs_df = skew_aware_join(
        pairs_df,
        item_stats_df.select(F.col("item").alias("given"), "support"),
        ["given"],
    )
    pairs_df = skew_aware_join(
        pairs_df, item_stats_df.select("item", "share"), ["item"]
    )
    gain = (F.col("baskets") - F.col("support") * F.col("share")) / (
        F.col("support") + PAIR_PRIOR
    )
    return pairs_df.select(
        "given", "item", "share", gain.cast(STABLE_DECIMAL_TYPE).alias("gain")
    ).filter(F.col("gain") >= MIN_GAIN)


def hit_rates(pairs_df: DataFrame, recommendations_df: DataFrame) -> DataFrame:
    """Compute how often the model and the baseline each recommend a club's held-out activity."""
    evaluation_df = pairs_df.filter("hidden").join(
        recommendations_df, ["basket", "item"], "left"
    )
    num_test_clubs = F.count_distinct("basket")
    rates = [
        F.try_divide(F.count_if(F.col("method") == method), num_test_clubs).alias(
            f"{method}_hit_rate"
        )
        for method in METHODS
    ]
    return evaluation_df.agg(num_test_clubs.alias("test_clubs"), *rates)
