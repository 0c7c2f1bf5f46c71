"""Stock movements from orders, and inventory replenishment.

Recipes have no quantities: each portion consumes one unit of each distinct ingredient, and only from
the stock of the site that prepares it. Stock levels can go negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import (
    has_status,
    needs_reorder,
    reorder_quantity,
    stock_status,
)
from platewise.functions.numbers import TOTAL_TYPE, zero_if_null
from platewise.operators.joins import (
    as_lookup,
    flag_known_keys,
    join_on_groups,
    union_all,
)
from platewise.operators.running import SlicedWindow
from platewise.operators.updates import apply_updates
from platewise.operators.versions import REQUEST_ORDER
from platewise.sources.chain import Chain, order_headers

ITEM_KEY = ["inventory_item_id", "restaurant_id"]

# Purchase order lead time in days, and the note logged with each reorder.
SUPPLIER_LEAD_DAYS = 2
REORDER_NOTE = "Automatic reorder triggered"


def stock_items(chain: Chain) -> DataFrame:
    return chain.inventory_items.withColumnRenamed("id", "inventory_item_id")


def filter_stocked_items(chain: Chain, df: DataFrame) -> DataFrame:
    """Keep the rows whose ``ITEM_KEY`` exists in the inventory table."""
    return df.join(
        chain.lookup("inventory_items", stock_items(chain)), ITEM_KEY, "left_semi"
    )


def dish_recipes(chain: Chain) -> DataFrame:
    """Return each dish with its site and its deduplicated ingredient ids as ``recipe``."""
    recipe = F.array_distinct("ingredient_ids").alias("recipe")
    return chain.menu_items.select(
        F.col("id").alias("menu_item_id"), "restaurant_id", recipe
    )


def with_recipes(chain: Chain, lines: DataFrame) -> DataFrame:
    """Join each line to its ``recipe``, dropping lines for unknown dishes."""
    return lines.join(
        chain.lookup("menu_items", dish_recipes(chain).drop("restaurant_id")),
        "menu_item_id",
    )


def explode_ingredients(lines: DataFrame) -> DataFrame:
    """Explode ``recipe`` into one row per line and ``inventory_item_id``.

    Ingredients may reference unknown items or another site's stock. Callers aggregate first and then
    drop those by joining the inventory table on ``ITEM_KEY``, which keeps the join small.
    """
    return lines.withColumn("inventory_item_id", F.explode("recipe")).drop("recipe")


def non_cancelled_lines(chain: Chain, orders: DataFrame) -> DataFrame:
    """Return the lines of ``orders`` with their site and ``order_time``, excluding cancelled orders and lines."""
    not_cancelled = ~has_status("cancelled")
    lines = chain.order_items.where(not_cancelled).select(
        "order_id", "menu_item_id", "quantity"
    )
    headers = order_headers(orders.where(not_cancelled), "order_time")
    return lines.join(as_lookup(headers, orders.count()), "order_id")


def units_used(chain: Chain, orders: DataFrame, *periods: Column) -> DataFrame:
    """Sum ``units`` used by ``non_cancelled_lines`` per ``ITEM_KEY`` and any ``periods`` derived from ``order_time``.

    Quantities are pre-aggregated by dish, so recipes are exploded once per dish instead of once per line.
    """
    by_dish = non_cancelled_lines(chain, orders).groupBy(
        "restaurant_id", "menu_item_id", *periods
    )
    consumption = explode_ingredients(
        with_recipes(chain, by_dish.agg(F.sum("quantity").alias("units")))
    )
    return consumption.groupBy(*consumption.drop("menu_item_id", "units").columns).agg(
        F.sum("units").alias("units")
    )


def aggregate_consumption(chain: Chain, basket_lines: DataFrame) -> DataFrame:
    """Return the units ``consumed`` by new baskets and the latest request time (``changed_at``) per ``ITEM_KEY``."""
    dish_totals = basket_lines.groupBy("restaurant_id", "menu_item_id").agg(
        F.sum("quantity").alias("quantity"), F.max("requested_at").alias("requested_at")
    )
    return (
        explode_ingredients(with_recipes(chain, dish_totals))
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum("quantity").alias("consumed"),
            F.max("requested_at").alias("changed_at"),
        )
    )


def consumption_per_request(chain: Chain, basket_lines: DataFrame) -> DataFrame:
    """Return the ``units`` each request consumes of each stock item at its site."""
    return (
        filter_stocked_items(
            chain, explode_ingredients(with_recipes(chain, basket_lines))
        )
        .groupBy(*ITEM_KEY, *REQUEST_ORDER)
        .agg(F.sum("quantity").alias("units"))
    )


def units_per_basket(chain: Chain, accepted_baskets: DataFrame) -> DataFrame:
    """Return the total ``stock_units`` consumed by each accepted basket. Recipes are exploded once per dish."""
    stocked_ingredients = filter_stocked_items(
        chain, explode_ingredients(dish_recipes(chain))
    )
    ingredient_counts = chain.lookup(
        "menu_items", stocked_ingredients.groupBy("menu_item_id").count()
    )
    return (
        join_on_groups(
            accepted_baskets.select("request_id", F.inline_outer("lines")),
            ingredient_counts,
            ["menu_item_id"],
            "left",
        )
        .groupBy("request_id")
        .agg(
            zero_if_null(F.sum(F.col("quantity") * F.col("count"))).alias("stock_units")
        )
    )


def aggregate_returns(chain: Chain, cancelled_lines: DataFrame) -> DataFrame:
    """Aggregate units ``returned``, the ``cancelled_orders`` count and the latest ``changed_at`` per ``ITEM_KEY``.

    Every line is restocked regardless of status, so cancelling an order exactly reverses its consumption.
    """
    return (
        explode_ingredients(with_recipes(chain, cancelled_lines))
        .groupBy(*ITEM_KEY)
        .agg(
            F.count_distinct("order_id").alias("cancelled_orders"),
            F.sum("quantity").alias("returned"),
            F.max("changed_at").alias("changed_at"),
        )
    )


def adjust_stock(
    inventory: DataFrame, movements: DataFrame, delta: Column
) -> DataFrame:
    """Return the inventory table with ``delta`` added and ``updated_at`` set for the items in ``movements``.

    The quantity is widened to decimal(20,2), since orders may consume far more than a site holds.
    """
    stock = inventory.withColumn("quantity", F.col("quantity").cast(TOTAL_TYPE))
    updates = movements.withColumnRenamed("inventory_item_id", "id")
    new_quantity = (F.col("quantity") + delta).cast(TOTAL_TYPE)
    return apply_updates(
        stock, updates, {"quantity": new_quantity}, key=["id", "restaurant_id"]
    )


def purchase_orders(
    chain: Chain, reorders: DataFrame, movements: DataFrame | None = None
) -> DataFrame:
    """Build a pending purchase order for each reorder and each of its site's items at or below the reorder level.

    ``reorders`` has ``restaurant_id``, ``ordered_on`` and a trigger: a ``request_id`` or the
    ``business_date`` being closed. Open purchase orders are ignored, so every reorder creates new ones.
    For a request, the stock level also includes the signed ``units`` of earlier requests in ``movements``.
    """
    trigger_types = {"request_id": "long", "business_date": "date"}
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in trigger_types.items()
        if name not in reorders.columns
    }
    stock_levels = chain.lookup(
        "inventory_items",
        stock_items(chain).select(*ITEM_KEY, "quantity", "reorder_level"),
    )
    items = reorders.withColumns(missing_cols).join(stock_levels, "restaurant_id")
    if movements is not None:
        events = union_all(
            [items, movements.join(reorders, "restaurant_id", "left_semi")]
        )
        running_totals = SlicedWindow(
            events, ["inventory_item_id"], REQUEST_ORDER
        ).sums({"moved": F.col("units")})
        items = running_totals.withColumn(
            "quantity", F.col("quantity") + F.col("moved")
        )
    return items.where(needs_reorder()).select(
        *trigger_types,
        *ITEM_KEY,
        reorder_quantity().alias("quantity"),
        F.lit("pending").alias("status"),
        F.date_add("ordered_on", SUPPLIER_LEAD_DAYS).alias("expected_delivery_date"),
    )


def build_reorder_log(purchase_orders: DataFrame) -> DataFrame:
    """Build one inventory log row per purchase order."""
    return purchase_orders.select(
        "request_id",
        "business_date",
        *ITEM_KEY,
        F.lit("reorder").alias("action"),
        "quantity",
        F.lit(REORDER_NOTE).alias("notes"),
    )


def closing_stock(
    chain: Chain, consumption: DataFrame, returns: DataFrame
) -> DataFrame:
    """Return each item's stock after a day's consumption and returns, with reorder amounts for active sites."""
    balances = (
        stock_items(chain)
        .join(consumption.select(*ITEM_KEY, "consumed"), ITEM_KEY, "left")
        .join(returns.select(*ITEM_KEY, "returned"), ITEM_KEY, "left")
        .withColumns({name: zero_if_null(name) for name in ("consumed", "returned")})
        .withColumn(
            "closing_quantity",
            (F.col("quantity") - F.col("consumed") + F.col("returned")).cast(
                TOTAL_TYPE
            ),
        )
    )
    order_quantity = F.when(
        F.col("is_active") & needs_reorder("closing_quantity"),
        reorder_quantity("closing_quantity"),
    )
    return flag_known_keys(
        balances,
        "restaurant_id",
        chain.restaurants.where(has_status("active")),
        "is_active",
    ).select(
        *ITEM_KEY,
        F.col("quantity").alias("opening_quantity"),
        "consumed",
        "returned",
        "closing_quantity",
        stock_status("closing_quantity").alias("stock_status"),
        order_quantity.alias("reorder_quantity"),
        (order_quantity * F.col("unit_cost")).alias("reorder_cost"),
    )


def low_stock_alerts(chain: Chain, consumption: DataFrame) -> DataFrame:
    """Find the request in ``consumption_per_request`` output that takes each item to or below its reorder level."""
    stock_levels = (
        stock_items(chain)
        .where(~needs_reorder())
        .select(*ITEM_KEY, "quantity", "reorder_level")
    )
    low_stock_items = (
        consumption.groupBy(*ITEM_KEY)
        .agg(F.sum("units").alias("all_units"))
        .join(stock_levels, ITEM_KEY)
        .where(needs_reorder(F.col("quantity") - F.col("all_units")))
    )
    item_window = SlicedWindow(
        join_on_groups(consumption, low_stock_items, ITEM_KEY),
        ["inventory_item_id"],
        REQUEST_ORDER,
    )
    quantity_before = F.col("quantity") - F.col("taken_before")
    quantity_after = (quantity_before - F.col("units")).cast(TOTAL_TYPE)
    return (
        item_window.sums({"taken_before": F.col("units")})
        .where(~needs_reorder(quantity_before) & needs_reorder(quantity_after))
        .select(
            *ITEM_KEY,
            "request_id",
            F.col("requested_at").alias("alerted_at"),
            quantity_after.alias("quantity_left"),
            reorder_quantity(quantity_after).alias("reorder_quantity"),
        )
    )


def consumption_before_alerts(consumption: DataFrame, alerts: DataFrame) -> DataFrame:
    """Keep the consumption rows that could trigger a new alert or move an existing one earlier."""
    alert_sort_key = F.struct(
        F.col("alerted_at").alias("requested_at"), "request_id"
    ).alias("raised")
    return (
        consumption.join(
            alerts.select("inventory_item_id", alert_sort_key),
            "inventory_item_id",
            "left",
        )
        .where(F.col("raised").isNull() | (F.struct(*REQUEST_ORDER) < F.col("raised")))
        .drop("raised")
    )
