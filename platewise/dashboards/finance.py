"""Monthly metrics for financial analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.business import has_status
from platewise.functions.dates import utc_month
from platewise.functions.numbers import (
    WIDE_TOTAL_TYPE,
    zero_if_null,
    percent,
    sum_where,
)
from platewise.operators.joins import union_all
from platewise.operators.versions import get_valid_expenses
from platewise.sources.chain import Chain, order_headers

_SITE_MONTH_KEYS = ["restaurant_id", "month"]


def financial_metrics(chain: Chain) -> DataFrame:
    """Compute revenue, losses, costs and profit for each site and month with any order or expense.

    Unlike the profit and loss view, this includes months in which a site had expenses but no sales.
    ``food_cost`` values delivered portions at current dish costs. It is the theoretical counterpart of
    ``inventory_costs``, so it is not deducted from profit, to avoid double counting.
    """
    month = utc_month("order_time").alias("month")
    sales = chain.orders.groupBy("restaurant_id", month).agg(
        sum_where(has_status("delivered"), "total_amount").alias("revenue"),
        sum_where(has_status("cancelled"), "total_amount").alias("cancelled_value"),
        sum_where(F.col("payment_status") == "refunded", "total_amount").alias(
            "refunds"
        ),
    )
    food_costs = (
        chain.order_items.join(order_headers(chain.delivered_orders, month), "order_id")
        .groupBy(*_SITE_MONTH_KEYS, "menu_item_id")
        .agg(F.sum("quantity").alias("portions"))
        .join(
            chain.menu_items.select(F.col("id").alias("menu_item_id"), "cost"),
            "menu_item_id",
        )
        .select(
            *_SITE_MONTH_KEYS, (F.col("portions") * F.col("cost")).alias("food_cost")
        )
    )
    expenses = (
        get_valid_expenses(chain.expenses.dropna(subset="restaurant_id"))
        .groupBy("restaurant_id", F.trunc("expense_date", "month").alias("month"))
        .agg(
            sum_where(F.col("category") == "staff", "amount").alias("staff_costs"),
            sum_where(F.col("category") == "inventory", "amount").alias(
                "inventory_costs"
            ),
            F.sum("amount").alias("total_expenses"),
        )
    )
    combined = union_all([sales, food_costs, expenses])
    ytd_window = Window.partitionBy("restaurant_id", F.year("month")).orderBy("month")
    return (
        combined.groupBy(*_SITE_MONTH_KEYS)
        .agg(
            *(
                zero_if_null(F.sum(name), WIDE_TOTAL_TYPE).alias(name)
                for name in combined.drop(*_SITE_MONTH_KEYS).columns
            )
        )
        .withColumn(
            "net_profit",
            (F.col("revenue") - F.col("total_expenses")).cast(WIDE_TOTAL_TYPE),
        )
        .withColumns(
            {
                "profit_year_to_date": F.sum("net_profit")
                .over(ytd_window)
                .cast(WIDE_TOTAL_TYPE),
                "food_cost_percent": percent("food_cost", "revenue"),
                "staff_cost_percent": percent("staff_costs", "revenue"),
            }
        )
    )
