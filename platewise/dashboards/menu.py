"""Menu dashboard datasets: dish popularity, profitability and price sensitivity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import has_status, line_revenue
from platewise.functions.numbers import WIDE_TOTAL_TYPE, zero_if_null, ratio, total
from platewise.operators.joins import join_on_groups
from platewise.session import materialize
from platewise.sources.chain import Chain, order_headers

# A dish is popular if its quantity sold is at least this percentage of the menu average.
POPULARITY_THRESHOLD_PERCENT = 70


def menu_engineering(chain: Chain) -> DataFrame:
    """Classify each dish within its site's menu by popularity and profit per portion.

    A 'star' is popular and profitable, a 'plowhorse' only popular, a 'puzzle' only profitable, and a
    'dog' neither. Both comparisons are cross-multiplied to avoid rounding errors, so a dish exactly
    on a threshold passes.
    """
    dish_sales = (
        chain.order_items.join(
            order_headers(chain.delivered_orders), "order_id", "left_semi"
        )
        .groupBy("menu_item_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            total(line_revenue(), WIDE_TOTAL_TYPE).alias("revenue"),
        )
    )
    dishes = materialize(
        chain.menu_items.withColumnRenamed("id", "menu_item_id")
        .join(dish_sales, "menu_item_id", "left")
        .select(
            "menu_item_id",
            "restaurant_id",
            zero_if_null("quantity").alias("quantity_sold"),
            zero_if_null(
                F.col("revenue") - F.col("quantity") * F.col("cost"), WIDE_TOTAL_TYPE
            ).alias("profit"),
        )
    )
    menu_totals = dishes.groupBy("restaurant_id").agg(
        F.count("*").cast("decimal(20,0)").alias("menu_size"),
        F.sum("quantity_sold").cast("decimal(20,0)").alias("menu_quantity"),
        F.sum("profit").alias("menu_profit"),
    )
    quantity = F.col("quantity_sold")
    menu_quantity = F.col("menu_quantity")
    is_popular = (
        quantity * F.col("menu_size") * 100
        >= menu_quantity * POPULARITY_THRESHOLD_PERCENT
    )
    scaled_margin_diff = (
        F.col("profit") * menu_quantity - F.col("menu_profit") * quantity
    )
    is_profitable = F.when(menu_quantity > 0, scaled_margin_diff >= 0).when(
        menu_quantity < 0, scaled_margin_diff <= 0
    )
    menu_class = (
        F.when(quantity <= 0, "unsold")
        .when(is_popular & is_profitable, "star")
        .when(is_popular, "plowhorse")
        .when(is_profitable, "puzzle")
        .otherwise("dog")
    )
    return join_on_groups(dishes, menu_totals, ["restaurant_id"]).select(
        *dishes.columns, menu_class.alias("menu_class")
    )


def price_sensitivity(chain: Chain, min_lines: int = 20) -> DataFrame:
    """Compute the least-squares slope of quantity on unit price for each dish sold at multiple prices.

    The sums use exact decimal arithmetic, so the fit does not depend on row order.
    """
    price = F.col("unit_price")
    quantity = F.col("quantity")
    regression_sums = (
        chain.order_items.where(~has_status("cancelled"))
        .groupBy("menu_item_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(price).alias("prices"),
            F.sum(quantity).alias("quantities"),
            F.sum(price * price).alias("squares"),
            F.sum(price * quantity).alias("products"),
        )
    )
    line_count = F.col("line_count")
    price_sum = F.col("prices")
    scaled_variance = line_count * F.col("squares") - price_sum * price_sum
    slope = ratio(
        line_count * F.col("products") - price_sum * F.col("quantities"),
        scaled_variance,
    )
    return (
        regression_sums.where((line_count >= min_lines) & (scaled_variance > 0))
        .join(
            chain.menu_items.select(F.col("id").alias("menu_item_id"), "restaurant_id"),
            "menu_item_id",
        )
        .select(
            "menu_item_id",
            "restaurant_id",
            "line_count",
            ratio(price_sum, line_count).alias("avg_price"),
            ratio("quantities", line_count).alias("avg_quantity"),
            slope.alias("slope"),
            (slope * ratio(price_sum, "quantities")).alias("elasticity"),
        )
    )
