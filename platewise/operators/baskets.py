"""Parse, price and validate JSON baskets, and build new orders from them.

An order request has ``request_id``, ``requested_at``, ``restaurant_id`` and a ``payload`` such as
``[{"menu_item_id": "...", "quantity": 2, "special_instructions": "..."}]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import documents
from platewise.functions.business import line_revenue
from platewise.functions.numbers import PRICE_TYPE, WIDE_TOTAL_TYPE, zero_if_null, total
from platewise.operators.joins import flag_known_keys, union_all
from platewise.operators.running import SlicedWindow
from platewise.operators.versions import REQUEST_ORDER, get_requests_by_kind
from platewise.session import spool
from platewise.sources.chain import Chain
from platewise.sources.schema import FOOD_ORDERS, ORDER_ITEMS

# The smallest total that overflows an order's amount column.
TOTAL_LIMIT = 100_000_000

_LINE_COLUMNS = [
    "line_no",
    "menu_item_id",
    "quantity",
    "special_instructions",
    "unit_price",
]


def order_requests(requests: DataFrame) -> DataFrame:
    return get_requests_by_kind(
        requests,
        "order",
        "restaurant_id",
        "customer_id",
        "special_instructions",
        "payload",
    )


def price_baskets(chain: Chain, requests: DataFrame) -> DataFrame:
    """Return one priced row per basket item. ``basket_total`` is null if any item in the basket is invalid."""
    basket_window = Window.partitionBy("request_id")
    all_priced = F.bool_and(F.col("line_total").isNotNull()).over(basket_window)
    return (
        _explode_and_price_items(chain, requests)
        .where(F.col("line_no").isNotNull())
        .select(
            "request_id",
            *_LINE_COLUMNS,
            line_revenue().cast(WIDE_TOTAL_TYPE).alias("line_total"),
        )
        .withColumn(
            "basket_total",
            F.when(all_priced, F.sum("line_total").over(basket_window)).cast(
                WIDE_TOTAL_TYPE
            ),
        )
    )


def validate_baskets(
    chain: Chain, requests: DataFrame, price_changes: DataFrame | None = None
) -> DataFrame:
    """Return each request with its ``outcome`` and, if accepted, its ``total_amount`` and priced ``lines``.

    One invalid item rejects the whole basket. Availability and stock never block an order. The size
    of the lines array is bounded by its source payload. If ``price_changes`` is given, each basket is
    priced from the point-in-time menu, with all earlier requests applied.
    """
    is_line = F.col("line_no").isNotNull()
    baskets = (
        _explode_and_price_items(chain, requests, price_changes)
        .groupBy("request_id", "is_basket")
        .agg(
            F.any_value("request", ignoreNulls=True).alias("request"),
            F.collect_list(F.when(is_line, F.struct(*_LINE_COLUMNS))).alias("lines"),
            F.bool_or(is_line & F.col("unit_price").isNull()).alias("has_unknown_dish"),
            F.bool_or(is_line & F.col("quantity").isNull()).alias("has_bad_quantity"),
            zero_if_null(total(line_revenue(), WIDE_TOTAL_TYPE), WIDE_TOTAL_TYPE).alias(
                "amount"
            ),
        )
        .select(
            "request.*",
            "is_basket",
            "lines",
            "has_unknown_dish",
            "has_bad_quantity",
            "amount",
        )
    )
    baskets = flag_known_keys(
        baskets,
        "customer_id",
        chain.lookup("customers", chain.customers),
        "is_known_customer",
    )
    baskets = flag_known_keys(
        baskets, "restaurant_id", chain.restaurants, "is_known_site"
    )
    outcome = (
        F.when(~F.col("is_basket"), "bad_basket")
        .when(F.col("has_unknown_dish"), "unknown_dish")
        .when(F.col("has_bad_quantity"), "bad_quantity")
        .when(F.abs("amount") >= TOTAL_LIMIT, "too_large")
        .when(~F.col("is_known_customer"), "unknown_customer")
        .when(~F.col("is_known_site"), "unknown_site")
        .otherwise("accepted")
    )
    return baskets.withColumn("outcome", outcome).select(
        *requests.columns,
        "outcome",
        F.when(is_accepted(), F.col("amount").try_cast(PRICE_TYPE)).alias(
            "total_amount"
        ),
        F.when(is_accepted(), F.col("lines")).alias("lines"),
    )


def is_accepted() -> Column:
    return F.col("outcome") == "accepted"


def accepted_lines(validated_baskets: DataFrame) -> DataFrame:
    """Explode accepted baskets into one row per line, with its request and site."""
    return validated_baskets.select(
        "request_id", "requested_at", "restaurant_id", F.inline("lines")
    )


def assign_order_ids(
    validated_baskets: DataFrame, last_order_id: int, last_line_id: int
) -> DataFrame:
    """Assign each accepted basket a new ``order_id`` and a ``line_id_base`` offset for its line IDs.

    IDs are consecutive in request order, so they are deterministic across reruns. The result is
    spooled, since orders, lines and outcomes are all written from it.
    """
    accepted = validated_baskets.where(is_accepted()).select(
        *REQUEST_ORDER, F.size("lines").alias("size")
    )
    offsets = SlicedWindow(accepted, [], REQUEST_ORDER).sums(
        {"orders_before": F.lit(1), "lines_before": F.col("size")}
    )
    ids = offsets.select(
        "request_id",
        (F.col("orders_before") + (last_order_id + 1)).alias("order_id"),
        (F.col("lines_before") + last_line_id).alias("line_id_base"),
    )
    return spool(validated_baskets.join(ids, "request_id", "left"))


def build_orders(baskets_with_ids: DataFrame) -> DataFrame:
    """Build ``food_orders`` rows from the accepted baskets."""
    return FOOD_ORDERS.rows_from(
        baskets_with_ids.where(is_accepted()),
        id="order_id",
        customer_id="customer_id",
        restaurant_id="restaurant_id",
        order_time="requested_at",
        status=F.lit("pending"),
        total_amount="total_amount",
        payment_status=F.lit("pending"),
        special_instructions="special_instructions",
        created_at="requested_at",
        updated_at="requested_at",
    )


def build_order_lines(baskets_with_ids: DataFrame) -> DataFrame:
    """Build one ``order_items`` row per basket item, at the current price. Duplicate items are not merged."""
    return ORDER_ITEMS.rows_from(
        baskets_with_ids.select(
            "order_id", "line_id_base", "requested_at", F.inline("lines")
        ),
        id=F.col("line_id_base") + F.col("line_no"),
        order_id="order_id",
        menu_item_id="menu_item_id",
        quantity="quantity",
        unit_price="unit_price",
        special_instructions="special_instructions",
        status=F.lit("pending"),
        created_at="requested_at",
        updated_at="requested_at",
    )


def _explode_and_price_items(
    chain: Chain, requests: DataFrame, price_changes: DataFrame | None = None
) -> DataFrame:
    """Return one priced row per item, or one row with a null ``line_no`` for a request with no items.

    The ``request`` struct is set on the first row only, to avoid copying a large payload for every item.
    """
    item_schema = documents.build_struct_ddl(
        "menu_item_id", "quantity", "special_instructions"
    )
    exploded = requests.withColumn(
        "items", documents.parse_json_as("payload", f"array<{item_schema}>")
    ).select(
        *requests.columns,
        (F.col("payload").isNull() | F.col("items").isNotNull()).alias("is_basket"),
        F.posexplode_outer("items").alias("position", "item"),
    )
    items = exploded.select(
        *REQUEST_ORDER,
        "restaurant_id",
        "is_basket",
        F.when(F.zeroifnull("position") == 0, F.struct(*requests.columns)).alias(
            "request"
        ),
        (F.col("position") + 1).alias("line_no"),
        F.lower(documents.as_string("item.menu_item_id")).alias("menu_item_id"),
        _parse_quantity(F.col("item.quantity")).alias("quantity"),
        documents.as_string("item.special_instructions").alias("special_instructions"),
    )
    prices = chain.menu_items.select(
        F.col("id").alias("menu_item_id"),
        "restaurant_id",
        F.col("price").alias("unit_price"),
    )
    priced_items = items.join(
        chain.lookup("menu_items", prices), ["menu_item_id", "restaurant_id"], "left"
    )
    if price_changes is None:
        return priced_items
    event_window = SlicedWindow(
        union_all([priced_items, price_changes]),
        ["menu_item_id"],
        [*REQUEST_ORDER, "line_no"],
    )
    price = F.when(F.col("latest").isNull(), F.col("unit_price"))
    price = price.when(
        F.col("latest.restaurant_id") == F.col("restaurant_id"), F.col("latest.price")
    )
    repriced_items = event_window.latest_before({"latest": F.col("offer")}).where(
        F.col("offer").isNull()
    )
    return repriced_items.withColumn("unit_price", price).select(*priced_items.columns)


def _parse_quantity(value: Column) -> Column:
    """Parse a positive 32-bit integer from a number or digit string, else null: "3" is valid, 2.0 is not."""
    text = documents.as_string(value)
    quantity = F.coalesce(
        documents.as_integer(value),
        F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int")),
    )
    return F.when(quantity > 0, quantity)
