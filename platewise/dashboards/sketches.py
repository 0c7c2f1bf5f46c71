"""Approximate aggregations using bounded-size sketches, for dashboards that trade accuracy for speed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import has_status
from platewise.functions.dates import minutes_between, utc_month
from platewise.sources.chain import Chain

# 2^14 registers: at most 16 kB per sketch, with a standard error below 1%.
CUSTOMER_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

MERGE_GROUPS = 512


def customer_sketches(chain: Chain) -> DataFrame:
    """Return the delivered order count and a HyperLogLog ``sketch`` of customer IDs per site and month."""
    return chain.delivered_orders.groupBy(
        "restaurant_id", utc_month("order_time").alias("month")
    ).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("sketch"),
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at every level of the site and month cube, using only the sketches."""
    grain = F.get(
        F.lit(["site_month", "site", "month", "total"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("restaurant_id", "month")
        .agg(
            grain.alias("grain"),
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
        .select("grain", "restaurant_id", "month", "order_count", "approx_customers")
    )


def preparation_percentiles(chain: Chain) -> DataFrame:
    """Estimate p50, p90 and p99 preparation minutes of completed order lines, per site and category."""
    dishes = chain.menu_items.select(
        F.col("id").alias("menu_item_id"), "restaurant_id", "category"
    )
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "minutes", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        chain.order_items.where(has_status("completed"))
        .dropna(subset=["created_at", "updated_at"])
        .select(
            "menu_item_id", minutes_between("created_at", "updated_at").alias("minutes")
        )
        .join(dishes, "menu_item_id")
        .groupBy("restaurant_id", "category")
        .agg(
            F.count("*").alias("line_count"),
            *(estimates[i].alias(f"p{p}_minutes") for i, p in enumerate(percentiles)),
        )
    )


def best_sellers(chain: Chain, min_share: float = 0.001) -> DataFrame:
    """Find dishes with at least ``min_share`` of a month's order lines, using a frequent-items sketch.

    The sketch is sized to keep the count error below a quarter of that threshold. Every dish that
    reaches the threshold is returned, and none below half of it. Each scan task produces a sketch,
    so they are merged in two stages rather than in a single task per month.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(12 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("menu_item_id"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        chain.order_items.where(
            ~has_status("cancelled") & F.col("created_at").isNotNull()
        )
        .select(
            "menu_item_id",
            "created_at",
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy(utc_month("created_at").alias("month"), "merge_group")
        .agg(F.count("*").alias("lines"), partial_sketch.alias("sketch"))
        .groupBy("month")
        .agg(F.sum("lines").alias("month_lines"), merged_sketch.alias("sketch"))
        .select(
            "month",
            "month_lines",
            F.inline(top_items).alias("menu_item_id", "approx_lines"),
        )
        .where(F.col("approx_lines") >= F.col("month_lines") * min_share * 0.75)
        .select("month", "menu_item_id", "month_lines", "approx_lines")
    )
