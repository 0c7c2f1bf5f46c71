"""Revenue and cost aggregations by site, day, month and customer, used by most financial reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.dates import utc_date, utc_month
from platewise.functions.numbers import (
    TOTAL_TYPE,
    growth_percent,
    zero_if_null,
    total,
    sum_where,
)
from platewise.operators.versions import get_valid_expenses


def aggregate_sales(orders: DataFrame, *group_cols) -> DataFrame:
    """Aggregate orders into ``revenue`` and ``order_count`` per group."""
    return orders.groupBy(*group_cols).agg(
        total("total_amount").alias("revenue"), F.count("*").alias("order_count")
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    return aggregate_sales(
        orders, "restaurant_id", utc_date("order_time").alias("order_date")
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    return aggregate_sales(
        orders, "restaurant_id", utc_month("order_time").alias("month")
    )


def monthly_profit(orders: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return ``monthly_sales`` with ``expenses``, their ``staff_costs`` subtotal and ``net_profit``."""
    monthly_costs = (
        get_valid_expenses(expenses)
        .groupBy("restaurant_id", F.trunc("expense_date", "month").alias("month"))
        .agg(
            total("amount").alias("expenses"),
            sum_where(F.col("category") == "staff", "amount").alias("staff_costs"),
        )
    )
    return (
        monthly_sales(orders)
        .join(monthly_costs, ["restaurant_id", "month"], "left")
        .withColumns(
            {
                col_name: zero_if_null(col_name, TOTAL_TYPE)
                for col_name in ("expenses", "staff_costs")
            }
        )
        .withColumn(
            "net_profit", (F.col("revenue") - F.col("expenses")).cast(TOTAL_TYPE)
        )
    )


def with_daily_growth(daily_revenue: DataFrame) -> DataFrame:
    """Add the growth in ``total_revenue`` over the site's previous trading day.

    Each window partition has one row per day, so high-volume sites do not cause skew.
    """
    prev_revenue = F.lag("total_revenue").over(
        Window.partitionBy("restaurant_id").orderBy("order_date")
    )
    return daily_revenue.withColumn("prev_day_revenue", prev_revenue).withColumn(
        "revenue_growth_percent", growth_percent("total_revenue", "prev_day_revenue")
    )


def purchases_per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        total("total_amount").alias("total_spent"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
    )
