"""Stock dashboard datasets: ingredient usage, days of cover, supplier exposure and dish availability."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import documents
from platewise.functions.business import (
    needs_reorder,
    reorder_quantity,
    normalize_label,
)
from platewise.functions.dates import timestamp_literal, utc_week
from platewise.functions.numbers import (
    WIDE_TOTAL_TYPE,
    zero_if_null,
    ratio,
    rounded_quotient,
    total,
    sum_where,
)
from platewise.operators.joins import spread_by
from platewise.operators.stock import (
    ITEM_KEY,
    non_cancelled_lines,
    dish_recipes,
    explode_ingredients,
    stock_items,
    units_used,
    with_recipes,
)
from platewise.sources.chain import Chain

USAGE_LOOKBACK_DAYS = 28

_STOCK_VALUE_TYPE = "decimal(31,4)"


def ingredient_usage(chain: Chain) -> DataFrame:
    """Compute units used, order count and cost at current prices per stock item and week.

    The distinct order count holds an entry per order and ingredient, so lines are first repartitioned
    by order to keep tasks small.
    """
    lines = non_cancelled_lines(chain, chain.orders).withColumn(
        "week_start", utc_week("order_time")
    )
    return (
        explode_ingredients(
            spread_by(
                with_recipes(chain, lines), "order_id", chain.row_count("order_items")
            )
        )
        .groupBy(*ITEM_KEY, "week_start")
        .agg(
            F.sum("quantity").alias("units_used"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .join(chain.lookup("inventory_items", stock_items(chain)), ITEM_KEY)
        .select(
            "inventory_item_id",
            "week_start",
            "restaurant_id",
            F.col("name").alias("item_name"),
            "units_used",
            "order_count",
            (F.col("units_used") * F.col("unit_cost"))
            .cast(WIDE_TOTAL_TYPE)
            .alias("usage_cost"),
        )
    )


def stock_cover(chain: Chain, today: date) -> DataFrame:
    """Project each item's days of cover and the stock that will expire unused, from the last 28 days of usage."""
    order_time = F.col("order_time")
    recent_orders = chain.orders.where(
        (order_time >= timestamp_literal(today - timedelta(USAGE_LOOKBACK_DAYS)))
        & (order_time < timestamp_literal(today))
    )
    usage = units_used(chain, recent_orders)

    units = zero_if_null("units")
    # Scale stock and daily usage by the 28-day lookback so both stay exact until the final rounding.
    scaled_on_hand = F.greatest("quantity", F.lit(0)) * USAGE_LOOKBACK_DAYS
    days_to_expiry = F.greatest(F.datediff("expiry_date", F.lit(today)), F.lit(0))
    scaled_surplus = F.greatest(
        scaled_on_hand - units.cast("decimal(20,0)") * days_to_expiry, F.lit(0)
    )
    expiring_units = F.when(
        F.col("expiry_date").isNotNull(),
        rounded_quotient(scaled_surplus, F.lit(USAGE_LOOKBACK_DAYS)),
    )
    return (
        stock_items(chain)
        .join(usage, ITEM_KEY, "left")
        .withColumn("expiring_units", expiring_units)
        .select(
            *ITEM_KEY,
            units.alias("units_28d"),
            ratio(scaled_on_hand, units).alias("days_of_cover"),
            "expiring_units",
            (F.col("expiring_units") * F.col("unit_cost")).alias("expiring_value"),
        )
    )


def supplier_exposure(chain: Chain, today: date) -> DataFrame:
    """Aggregate stock value, expired value and reorders due per supplier, across all sites.

    Sites reorder independently, so this shows purchasing which orders could be consolidated.
    """
    supplier = normalize_label(documents.as_string("supplier_info.name"))
    stock_value = F.greatest("quantity", F.lit(0)) * F.col("unit_cost")
    return (
        chain.inventory_items.withColumn(
            "supplier_info", documents.extract_json_fields("supplier_info", "name")
        )
        .groupBy(supplier.alias("supplier"))
        .agg(
            F.count_distinct("restaurant_id").alias("site_count"),
            F.count("*").alias("item_count"),
            total(stock_value, _STOCK_VALUE_TYPE).alias("stock_value"),
            sum_where(
                F.col("expiry_date") < today, stock_value, _STOCK_VALUE_TYPE
            ).alias("expired_value"),
            F.count_if(needs_reorder()).alias("items_to_reorder"),
            sum_where(
                needs_reorder(),
                reorder_quantity() * F.col("unit_cost"),
                _STOCK_VALUE_TYPE,
            ).alias("reorder_cost"),
        )
    )


def dish_availability(chain: Chain, today: date) -> DataFrame:
    """Compute the portions of each dish its site can make from unexpired stock, and the limiting item.

    Order placement checks neither stock nor availability, so ``advice`` recommends a menu correction:
    'withdraw' an offered dish that cannot be made, 'offer' an unavailable one that can, otherwise 'keep'.
    """
    dishes = chain.menu_items.select(
        F.col("id").alias("menu_item_id"),
        "restaurant_id",
        F.col("name").alias("item_name"),
        "availability",
    )
    usable_units = F.when(F.col("expiry_date") < today, 0).otherwise(
        F.floor(F.greatest("quantity", F.lit(0)))
    )
    portion_limit = F.struct(
        usable_units.cast("long").alias("portions_possible"),
        F.col("inventory_item_id").alias("limiting_item_id"),
        F.col("name").alias("limiting_item_name"),
    )
    dish_limits = (
        explode_ingredients(dish_recipes(chain))
        .join(stock_items(chain), ITEM_KEY)
        .groupBy("menu_item_id")
        .agg(F.min(portion_limit).alias("limit"))
    )
    is_offered = F.col("availability")
    is_in_stock = F.col("limit.portions_possible") > 0
    advice = (
        F.when(is_offered & ~is_in_stock, "withdraw")
        .when(~is_offered & is_in_stock, "offer")
        .otherwise("keep")
    )
    return dishes.join(dish_limits, "menu_item_id", "left").select(
        "menu_item_id", "restaurant_id", "item_name", "limit.*", advice.alias("advice")
    )
