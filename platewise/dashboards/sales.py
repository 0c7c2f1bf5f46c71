"""Sales dashboard datasets: breakdowns, rankings and trends. Revenue includes delivered orders only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.business import line_revenue
from platewise.functions.dates import explode_date_range, utc_hour, utc_month
from platewise.functions.numbers import (
    TOTAL_TYPE,
    WIDE_TOTAL_TYPE,
    growth_percent,
    zero_if_null,
    percent,
    ratio,
    total,
)
from platewise.operators.accounts import daily_sales, monthly_sales, aggregate_sales
from platewise.session import materialize
from platewise.sources.chain import Chain, order_headers

# The anomaly baseline is the same weekday in prior weeks, and needs enough of those days to have sales.
BASELINE_WEEKS = 8
MIN_TRADING_WEEKS = 4

# Lower bound on the baseline standard deviation, as a fraction of the baseline mean.
MIN_SPREAD = 0.1


def sales_breakdown(chain: Chain) -> DataFrame:
    """Aggregate line revenue by month, site and menu category, with the subtotal level in ``grain``.

    An order may span categories but has one site and month. Lines are therefore pre-aggregated both
    per (order, category) and per order, which makes the order counts additive.
    """
    categories = chain.menu_items.select(F.col("id").alias("menu_item_id"), "category")
    sum_exprs = [
        total("revenue", WIDE_TOTAL_TYPE).alias("revenue"),
        F.sum("quantity_sold").alias("quantity_sold"),
    ]
    base_aggregates = (
        chain.order_items.join(categories, "menu_item_id")
        .select(
            "order_id",
            "category",
            line_revenue().alias("revenue"),
            F.col("quantity").alias("quantity_sold"),
        )
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg((F.grouping("category") == 1).alias("is_whole_order"), *sum_exprs)
        .join(
            order_headers(
                chain.delivered_orders, utc_month("order_time").alias("month")
            ),
            "order_id",
        )
        .groupBy("month", "restaurant_id", "category", "is_whole_order")
        .agg(*sum_exprs, F.count("*").alias("order_count"))
    )
    grains = F.when(
        F.col("is_whole_order"), F.lit(["site", "month", "total"])
    ).otherwise(F.lit(["category"]))
    return (
        base_aggregates.withColumn("grain", F.explode(grains))
        .groupBy(
            "grain",
            F.when(F.col("grain") != "total", F.col("month")).alias("month"),
            F.when(
                F.col("grain").isin("site", "category"), F.col("restaurant_id")
            ).alias("restaurant_id"),
            "category",
        )
        .agg(*sum_exprs, F.sum("order_count").alias("order_count"))
    )


def top_sites(chain: Chain, top_n: int = 10) -> DataFrame:
    """Return the top sites by revenue per month, with their share of that month's chain-wide revenue."""
    monthly_site_sales = materialize(
        monthly_sales(chain.delivered_orders).join(chain.site_names, "restaurant_id")
    )
    monthly_totals = monthly_site_sales.groupBy("month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    return (
        select_top_by_revenue(monthly_site_sales, "month", "restaurant_id", top_n)
        .join(monthly_totals, "month")
        .select(
            "month",
            F.col("rank").alias("site_rank"),
            "restaurant_id",
            "restaurant_name",
            "revenue",
            "order_count",
            percent("revenue", "month_revenue").alias("revenue_share_percent"),
        )
    )


def top_dishes_per_site(chain: Chain, top_n: int = 5) -> DataFrame:
    """Return the top dishes by revenue for each selling site."""
    dish_sales = (
        chain.order_items.join(order_headers(chain.delivered_orders), "order_id")
        .groupBy("restaurant_id", "menu_item_id")
        .agg(
            total(line_revenue(), WIDE_TOTAL_TYPE).alias("revenue"),
            F.sum("quantity").alias("quantity_sold"),
        )
        .join(
            chain.menu_items.select(F.col("id").alias("menu_item_id"), "name"),
            "menu_item_id",
        )
    )
    return select_top_by_revenue(
        dish_sales, "restaurant_id", "menu_item_id", top_n
    ).select(
        "restaurant_id",
        F.col("rank").alias("dish_rank"),
        "menu_item_id",
        F.col("name").alias("item_name"),
        "revenue",
        "quantity_sold",
    )


def top_hours_per_site(chain: Chain, top_n: int = 3) -> DataFrame:
    """Return the top hours of the day by revenue per site, with their share of the site's revenue."""
    hourly_sales = aggregate_sales(
        chain.delivered_orders,
        "restaurant_id",
        utc_hour("order_time").alias("hour_of_day"),
    )
    share = percent(
        "revenue", F.sum("revenue").over(Window.partitionBy("restaurant_id"))
    )
    return select_top_by_revenue(
        hourly_sales.withColumn("share", share), "restaurant_id", "hour_of_day", top_n
    ).select(
        "restaurant_id",
        F.col("rank").alias("hour_rank"),
        "hour_of_day",
        "revenue",
        "order_count",
        F.col("share").alias("revenue_share_percent"),
    )


def select_top_by_revenue(
    df: DataFrame, partition_col: str, tie_breaker: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows by ``revenue`` in each group, with a 1-based ``rank`` column.

    Spark also applies the rank limit before the shuffle, so a large group shuffles only a few rows per task.
    """
    rank_window = Window.partitionBy(partition_col).orderBy(
        F.desc("revenue"), tie_breaker
    )
    return df.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= top_n
    )


def revenue_trend(chain: Chain) -> DataFrame:
    """Return gap-filled daily revenue from each site's first sale to its last, with rolling totals."""
    site_window = Window.partitionBy("restaurant_id").orderBy("order_date")
    month_window = Window.partitionBy(
        "restaurant_id", F.trunc("order_date", "month")
    ).orderBy("order_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("order_date").over(site_window), 1), "order_date"
    )
    return (
        daily_sales(chain.delivered_orders)
        .withColumn("until", fill_end_date)
        .withColumn("day", explode_date_range(F.col("order_date"), F.col("until")))
        .select(
            "restaurant_id",
            F.col("day").alias("order_date"),
            zero_if_null(
                F.when(F.col("day") == F.col("order_date"), F.col("revenue")),
                TOTAL_TYPE,
            ).alias("revenue"),
        )
        .withColumns(
            {
                "revenue_7d": F.sum("revenue")
                .over(site_window.rowsBetween(-6, 0))
                .cast(TOTAL_TYPE),
                "revenue_prev_7d": zero_if_null(
                    F.sum("revenue").over(site_window.rowsBetween(-13, -7)), TOTAL_TYPE
                ),
                "revenue_month_to_date": F.sum("revenue")
                .over(month_window)
                .cast(TOTAL_TYPE),
            }
        )
        .withColumn(
            "weekly_growth_percent", growth_percent("revenue_7d", "revenue_prev_7d")
        )
    )


def revenue_anomalies(chain: Chain, min_z_score: float = 4) -> DataFrame:
    """Detect daily revenue outliers per site by z-score against the same weekday in prior weeks."""
    weekday_window = Window.partitionBy(
        "restaurant_id", F.weekday("order_date")
    ).orderBy("order_date")
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    revenue = F.col("revenue").cast("double")
    baseline_mean = F.avg(revenue).over(baseline_window)
    baseline_stddev = F.greatest(
        F.stddev_samp(revenue).over(baseline_window), F.abs(baseline_mean) * MIN_SPREAD
    )
    has_baseline = F.count_if(revenue > 0).over(baseline_window) >= MIN_TRADING_WEEKS
    return (
        revenue_trend(chain)
        .select(
            "restaurant_id",
            "order_date",
            "revenue",
            baseline_mean.alias("expected_revenue"),
            F.when(has_baseline, ratio(revenue - baseline_mean, baseline_stddev)).alias(
                "deviations"
            ),
        )
        .where(F.round(F.abs("deviations"), 6) >= min_z_score)
        .withColumn(
            "direction", F.when(F.col("deviations") > 0, "spike").otherwise("slump")
        )
    )
