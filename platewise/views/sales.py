"""Sales views by day, month, hour, menu item and customer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import customer_segment, line_revenue
from platewise.functions.dates import (
    days_between,
    timestamp_literal,
    start_of_day,
    utc_date,
    utc_hour,
)
from platewise.functions.numbers import (
    WIDE_TOTAL_TYPE,
    zero_if_null,
    percent,
    ratio,
    total,
)
from platewise.operators.accounts import (
    monthly_profit,
    purchases_per_customer,
    with_daily_growth,
)
from platewise.operators.kitchen import mean_preparation_minutes
from platewise.sources.chain import Chain


def daily_revenue(chain: Chain) -> DataFrame:
    """Compute delivered revenue, orders and customers per site and day, with growth over the previous trading day."""
    daily_totals = chain.delivered_orders.groupBy(
        "restaurant_id", utc_date("order_time").alias("order_date")
    ).agg(
        F.count("*").alias("total_orders"),
        total("total_amount").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return (
        with_daily_growth(daily_totals)
        .join(chain.site_names, "restaurant_id")
        .select(
            "restaurant_id",
            "restaurant_name",
            "order_date",
            "total_orders",
            "total_revenue",
            "unique_customers",
            "prev_day_revenue",
            "revenue_growth_percent",
        )
    )


def financial_performance(chain: Chain) -> DataFrame:
    """Compute profit and loss per site for each month with a delivered order.

    Staff costs are included in expenses and are not deducted again. The margin is 0 when revenue is zero.
    """
    return (
        monthly_profit(chain.delivered_orders, chain.expenses)
        .join(chain.site_names, "restaurant_id")
        .select(
            "restaurant_id",
            "restaurant_name",
            start_of_day("month").alias("month"),
            F.col("revenue").alias("total_revenue"),
            F.col("expenses").alias("total_expenses"),
            "staff_costs",
            "net_profit",
            zero_if_null(percent("net_profit", "revenue"), "double").alias(
                "profit_margin_percent"
            ),
        )
    )


def peak_hours_analysis(chain: Chain, order_stats: DataFrame) -> DataFrame:
    """Compute demand and preparation time per site name, day and hour from ``orders_with_prep_stats``.

    ``total_revenue`` counts each order once. ``line_weighted_revenue`` counts it once per line, for
    compatibility with dashboards calibrated on that legacy metric.
    """
    return (
        order_stats.join(chain.site_names, "restaurant_id")
        .groupBy(
            "restaurant_name",
            utc_date("order_time").alias("order_date"),
            utc_hour("order_time").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("total_orders"),
            total("total_amount").alias("total_revenue"),
            total(F.col("total_amount") * F.col("line_count"), WIDE_TOTAL_TYPE).alias(
                "line_weighted_revenue"
            ),
            F.count_distinct("customer_id").alias("unique_customers"),
            mean_preparation_minutes().alias("avg_preparation_time"),
        )
    )


def menu_performance(chain: Chain) -> DataFrame:
    """Compute sales and margin per menu item over order lines of any status. Unsold items have null measures.

    Revenue uses the price charged on each line; cost uses the menu item's current cost.
    """
    item_sales = chain.order_items.groupBy("menu_item_id").agg(
        F.count_distinct("order_id").alias("times_ordered"),
        F.sum("quantity").alias("total_quantity_sold"),
        total(line_revenue(), WIDE_TOTAL_TYPE).alias("total_revenue"),
    )
    cost = (F.col("total_quantity_sold") * F.col("cost")).cast(WIDE_TOTAL_TYPE)
    profit = (F.col("total_revenue") - cost).cast(WIDE_TOTAL_TYPE)
    return (
        chain.menu_items.withColumnRenamed("id", "menu_item_id")
        .join(chain.site_names, "restaurant_id")
        .join(item_sales, "menu_item_id", "left")
        .select(
            "menu_item_id",
            F.col("name").alias("item_name"),
            "restaurant_name",
            zero_if_null("times_ordered").alias("times_ordered"),
            "total_quantity_sold",
            "total_revenue",
            cost.alias("total_cost"),
            profit.alias("total_profit"),
            percent(profit, "total_revenue").alias("profit_margin_percent"),
        )
    )


def customer_insights(chain: Chain, as_of: datetime) -> DataFrame:
    """Compute spend, recency and segment for every customer with a delivered order."""
    customer_names = chain.customers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name")
    )
    return (
        purchases_per_customer(chain.delivered_orders)
        .join(customer_names, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            F.col("order_count").alias("total_orders"),
            "total_spent",
            ratio("total_spent", "order_count").alias("avg_order_value"),
            F.col("last_order_time").alias("last_order_date"),
            F.col("first_order_time").alias("first_order_date"),
            days_between("last_order_time", timestamp_literal(as_of)).alias(
                "days_since_last_order"
            ),
            customer_segment("total_spent").alias("customer_segment"),
        )
    )
