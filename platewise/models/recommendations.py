"""Recommend dishes that a customer has not ordered yet, from the sites they order from."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.dates import days_between, timestamp_literal
from platewise.functions.numbers import zero_if_null, ratio
from platewise.operators.running import SlicedWindow
from platewise.session import materialize
from platewise.sources.chain import Chain, order_headers

# Half-life of an order's contribution to the customer's affinity for a site.
AFFINITY_HALF_LIFE_DAYS = 30


def recommend_dishes(chain: Chain, cutoff: date, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` dishes each customer has not yet ordered, based on orders before ``cutoff``.

    The score is the customer's time-decayed site affinity times the dish's share of that site's buyers.
    All customers therefore share one ranking within a site, so a customer who has ordered n of its dishes
    only needs its top n + ``top_k`` as candidates. This is exact and avoids joining customers to full menus.
    """
    customer_site_key = ["customer_id", "restaurant_id"]
    orders = order_headers(
        chain.orders.where(F.col("order_time") < timestamp_literal(cutoff)),
        "customer_id",
        "order_time",
    )
    dishes = chain.menu_items.select(F.col("id").alias("menu_item_id"), "restaurant_id")
    customer_items = (
        chain.order_items.join(orders, "order_id")
        .select("customer_id", "menu_item_id")
        .distinct()
    )
    interactions = materialize(customer_items.join(dishes, "menu_item_id"))
    ranked_dishes = materialize(_rank_dishes_by_site(dishes, interactions))

    recency_weight = F.pow(
        0.5,
        days_between("order_time", timestamp_literal(cutoff)) / AFFINITY_HALF_LIFE_DAYS,
    )
    affinities = materialize(
        orders.join(
            chain.order_items.select("order_id").distinct(), "order_id", "left_semi"
        )
        .groupBy(*customer_site_key)
        .agg(F.sum(recency_weight).alias("affinity"))
        .join(
            interactions.groupBy(*customer_site_key).agg(F.count("*").alias("tried")),
            customer_site_key,
            "left",
        )
        .join(
            ranked_dishes.where(F.col("position") == 0).select(
                "restaurant_id", "menu_size"
            ),
            "restaurant_id",
        )
        .withColumn("tried", zero_if_null("tried"))
    )
    candidate_limit = F.least(F.col("tried") + top_k, "menu_size")
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "menu_item_id"
    )
    recommendations = (
        affinities.withColumn(
            "position", F.explode(F.sequence(F.lit(0), candidate_limit - 1))
        )
        .join(ranked_dishes.drop("menu_size"), ["restaurant_id", "position"])
        .join(interactions, ["customer_id", "menu_item_id"], "left_anti")
        .withColumn("score", F.col("affinity") * F.col("appeal"))
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .where(F.col("suggestion_rank") <= top_k)
    )
    candidate_counts = affinities.groupBy("customer_id").agg(
        F.sum(F.col("menu_size") - F.col("tried")).alias("candidate_count")
    )
    return recommendations.join(candidate_counts, "customer_id").select(
        "customer_id", "suggestion_rank", "candidate_count", "menu_item_id", "score"
    )


def _rank_dishes_by_site(dishes: DataFrame, interactions: DataFrame) -> DataFrame:
    """Rank each site's dishes by buyer count, adding a zero-based ``position``, ``appeal`` and ``menu_size``."""
    buyer_counts = dishes.join(
        interactions.groupBy("menu_item_id").count(), "menu_item_id", "left"
    )
    # Add-one smoothing gives unsold dishes a small nonzero score.
    buyer_counts = buyer_counts.select(
        *dishes.columns, (-1 - zero_if_null("count")).alias("minus_buyers")
    )
    return (
        SlicedWindow(buyer_counts, ["restaurant_id"], ["minus_buyers", "menu_item_id"])
        .sums(
            {"position": F.lit(1)},
            {"menu_size": F.lit(1), "minus_site_buyers": F.col("minus_buyers")},
        )
        .select(
            *dishes.columns,
            "position",
            "menu_size",
            ratio("minus_buyers", "minus_site_buyers").alias("appeal"),
        )
    )
