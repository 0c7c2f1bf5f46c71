"""Order lifecycle jobs: order placement, status changes and driver dispatch."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import zero_if_null
from platewise.operators import baskets, dispatch, lifecycle, stock
from platewise.operators.joins import join_on_groups, get_parent_rows, union_all
from platewise.operators.updates import get_updated_rows
from platewise.operators.versions import driver_states
from platewise.plans.ledger import (
    get_high_water_marks,
    record_rejections,
    filter_unprocessed,
)
from platewise.session import materialize, spool
from platewise.sources.chain import Chain
from platewise.sources.warehouse import Append, Change, Replace, Upsert, Warehouse

ORDER_OUTCOMES = "order_outcomes"
STATUS_OUTCOMES = "status_outcomes"
DISPATCH_OUTCOMES = "dispatch_outcomes"
DRIVER_STATES = "driver_states"

# Tables that track deducted baskets, restocked orders and the resulting stock movements.
DEDUCTED_REQUESTS = "deducted_requests"
STOCK_DEDUCTIONS = "stock_deductions"
RESTOCKED_ORDERS = "restocked_orders"
STOCK_RETURNS = "stock_returns"


class StockMovement(NamedTuple):
    """Signed ``units`` and a ``changed_at`` timestamp per stock item, plus the changes that record them."""

    movements: DataFrame
    records: list[Change]


def place_orders(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Create pending orders and lines from the baskets in ``requests``, and deduct their ingredients from stock.

    Returns the outcome of every basket processed so far. Rejected baskets do not affect orders or stock.
    """
    chain = warehouse.chain()
    new_requests = filter_unprocessed(
        warehouse, ORDER_OUTCOMES, baskets.order_requests(requests)
    )
    validated = materialize(baskets.validate_baskets(chain, new_requests))
    warehouse.publish(
        lambda: order_changes(warehouse, chain, new_requests, validated),
        lambda: stock_changes(chain, deduct_stock(warehouse, chain, validated)),
    )
    return (
        warehouse.read(ORDER_OUTCOMES)
        .join(warehouse.read(DEDUCTED_REQUESTS), "request_id", "left")
        .withColumn("order_time", F.when(baskets.is_accepted(), F.col("requested_at")))
        .select(
            "request_id",
            "outcome",
            "order_time",
            "line_count",
            "total_amount",
            "stock_units",
        )
    )


def consume_stock(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Deduct stock for accepted baskets, such as those stored by the intake stream, without creating orders.

    Returns every stock item with its cumulative ``consumed`` quantity.
    """
    chain = warehouse.chain()
    new_requests = filter_unprocessed(
        warehouse, DEDUCTED_REQUESTS, baskets.order_requests(requests)
    )
    validated = materialize(baskets.validate_baskets(chain, new_requests))
    warehouse.publish(*stock_changes(chain, deduct_stock(warehouse, chain, validated)))
    return _stock_with_movement_totals(warehouse, STOCK_DEDUCTIONS, ["consumed"])


def order_changes(
    warehouse: Warehouse, chain: Chain, requests: DataFrame, validated: DataFrame
) -> list[Change]:
    """Build the changes that write the orders, lines, outcomes and rejections for validated baskets."""
    # Include the order ids of orphaned lines, so that a new order cannot reuse one and inherit its lines.
    line_keys = chain.order_items.select("order_id", "id").toDF("order", "line")
    max_order_id, max_line_id = get_high_water_marks(
        warehouse, chain.orders.select("id").toDF("order"), line_keys
    )
    with_ids = baskets.assign_order_ids(
        validated, max_order_id.value, max_line_id.value
    )
    outcomes = with_ids.withColumn(
        "line_count", F.array_size("lines").cast("long")
    ).select(
        "request_id",
        "requested_at",
        "restaurant_id",
        "outcome",
        "order_id",
        "line_count",
        "total_amount",
    )
    return [
        Append("food_orders", baskets.build_orders(with_ids)),
        Append("order_items", baskets.build_order_lines(with_ids)),
        Append(ORDER_OUTCOMES, outcomes),
        record_rejections("order", requests, validated),
        max_order_id,
        max_line_id,
    ]


def apply_status_changes(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply the requested status transitions. For cancelled orders, also cancel the lines and restock.

    Returns the outcome of every status request processed so far.
    """
    chain = warehouse.chain()
    new_requests = materialize(
        filter_unprocessed(
            warehouse, STATUS_OUTCOMES, lifecycle.status_requests(requests)
        )
    )
    orders = materialize(get_parent_rows(new_requests, "order_id", chain.food_orders))
    replayed = materialize(lifecycle.replay_status_requests(orders, new_requests))
    outcomes = lifecycle.get_status_outcomes(new_requests, replayed)
    warehouse.publish(
        build_status_upsert(orders, lifecycle.changed_orders(replayed)),
        lambda: stock_changes(
            chain, restocking(warehouse, chain, lifecycle.new_cancellations(replayed))
        ),
        Append(STATUS_OUTCOMES, outcomes.drop("requested_at")),
        record_rejections("status", new_requests, outcomes),
    )
    return warehouse.read(STATUS_OUTCOMES)


def restock_cancellations(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Cancel the lines of newly cancelled orders and restock. Order status is left to the status stream.

    Returns every stock item with its cumulative ``returned`` quantity and cancelled order count.
    """
    chain = warehouse.chain()
    replayed = lifecycle.replay_status_requests(
        chain.food_orders, lifecycle.status_requests(requests)
    )
    cancellations = materialize(lifecycle.new_cancellations(replayed))
    warehouse.publish(
        *stock_changes(chain, restocking(warehouse, chain, cancellations))
    )
    return _stock_with_movement_totals(
        warehouse, STOCK_RETURNS, ["cancelled_orders", "returned"]
    )


def dispatch_orders(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Assign the nearest available driver to each dispatch request and create the delivery.

    Dispatched orders become 'in_delivery' regardless of their previous status. A driver stays assigned
    until they report a newer state. Returns the outcome of every dispatch request processed so far.
    """
    chain = warehouse.chain()
    orders = spool(
        get_parent_rows(
            requests.where(F.col("kind") == "dispatch"), "order_id", chain.food_orders
        )
    )
    assignments, changes = dispatch_changes(
        warehouse, chain.with_tables(food_orders=orders), requests
    )
    status_changes = (
        assignments.where(dispatch.is_assigned())
        .groupBy("order_id")
        .agg(
            F.max("requested_at").alias("changed_at"),
            F.lit("in_delivery").alias("new_status"),
        )
    )
    warehouse.publish(*changes, build_status_upsert(orders, status_changes))
    return warehouse.read(DISPATCH_OUTCOMES)


def dispatch_changes(
    warehouse: Warehouse, chain: Chain, requests: DataFrame
) -> tuple[DataFrame, list[Change]]:
    """Return the assignments and changes for unprocessed dispatch requests, excluding order status updates."""
    new_requests = filter_unprocessed(
        warehouse, DISPATCH_OUTCOMES, dispatch.dispatch_requests(requests)
    )
    locations = chain.driver_locations
    states = spool(
        driver_states(
            locations.unionByName(warehouse.read_or_empty(DRIVER_STATES, locations))
        )
    )
    assignments = materialize(dispatch.assign_drivers(chain, new_requests, states))
    [max_delivery_id] = get_high_water_marks(
        warehouse, chain.deliveries.select("id").toDF("delivery")
    )
    outcomes = assignments.select(
        "request_id",
        "order_id",
        "outcome",
        "driver_id",
        "distance_m",
        "pickup_time",
        "estimated_delivery_time",
    )
    return assignments, [
        Append(
            "deliveries", dispatch.build_deliveries(assignments, max_delivery_id.value)
        ),
        Replace(DRIVER_STATES, dispatch.mark_drivers_assigned(states, assignments)),
        Append(DISPATCH_OUTCOMES, outcomes),
        record_rejections(
            "dispatch", new_requests, assignments, ~dispatch.is_assigned()
        ),
        max_delivery_id,
    ]


def build_status_upsert(orders: DataFrame, status_changes: DataFrame) -> Upsert:
    """Build an upsert that sets each order in ``status_changes`` to ``new_status``, timestamped ``changed_at``."""
    updates = status_changes.select(
        F.col("order_id").alias("id"), "new_status", "changed_at"
    )
    return Upsert(
        "food_orders",
        get_updated_rows(orders, updates, {"status": F.col("new_status")}),
        ["id"],
    )


def deduct_stock(
    warehouse: Warehouse, chain: Chain, validated: DataFrame
) -> StockMovement:
    """Build the stock deduction for accepted baskets, skipping those already deducted."""
    unprocessed = filter_unprocessed(
        warehouse, DEDUCTED_REQUESTS, validated.where(baskets.is_accepted())
    )
    consumed = stock.aggregate_consumption(chain, baskets.accepted_lines(unprocessed))
    mark_deducted = Append(
        DEDUCTED_REQUESTS, stock.units_per_basket(chain, unprocessed)
    )
    return _build_stock_movement(
        chain, STOCK_DEDUCTIONS, consumed, -F.col("consumed"), mark_deducted
    )


def restocking(
    warehouse: Warehouse,
    chain: Chain,
    cancellations: DataFrame,
    lines: DataFrame | None = None,
) -> StockMovement:
    """Build the line cancellations and stock returns for cancelled orders, skipping those already restocked.

    If the result of ``get_cancelled_lines`` is already materialized, pass it as ``lines`` to avoid a scan.
    """
    unprocessed = warehouse.missing_from(RESTOCKED_ORDERS, cancellations, ["order_id"])
    if lines is None:
        lines = materialize(
            lifecycle.get_cancelled_lines(unprocessed, chain.order_items)
        )
    else:
        lines = warehouse.missing_from(RESTOCKED_ORDERS, lines, ["order_id"])
    cancelled_lines = lines.withColumns(
        {"status": F.lit("cancelled"), "updated_at": F.col("changed_at")}
    )
    changes = [
        Upsert(
            "order_items", cancelled_lines.select(*chain.order_items.columns), ["id"]
        ),
        Append(RESTOCKED_ORDERS, unprocessed.select("order_id", "changed_at")),
    ]
    return _build_stock_movement(
        chain,
        STOCK_RETURNS,
        stock.aggregate_returns(chain, lines),
        F.col("returned"),
        *changes,
    )


def stock_changes(chain: Chain, *batches: StockMovement) -> list[Change]:
    """Build the changes that apply the net stock movements to the inventory table and record each batch."""
    deltas = union_all(batch.movements for batch in batches).groupBy(*stock.ITEM_KEY)
    deltas = deltas.agg(
        F.sum("units").alias("units"), F.max("changed_at").alias("changed_at")
    )
    adjusted = stock.adjust_stock(chain.inventory_items, deltas, F.col("units"))
    return [
        Replace("inventory_items", adjusted),
        *(change for batch in batches for change in batch.records),
    ]


def _build_stock_movement(
    chain: Chain, log_table: str, movements: DataFrame, units: Column, *changes: Change
) -> StockMovement:
    """Build a ``StockMovement`` that applies and logs only the movements matching an existing stock item."""
    movements = materialize(stock.filter_stocked_items(chain, movements))
    deltas = movements.select(*stock.ITEM_KEY, units.alias("units"), "changed_at")
    return StockMovement(deltas, [Append(log_table, movements), *changes])


def _stock_with_movement_totals(
    warehouse: Warehouse, log_table: str, measures: list[str]
) -> DataFrame:
    """Join the published stock items to their movement totals from ``log_table``."""
    totals = (
        warehouse.read(log_table)
        .groupBy(*stock.ITEM_KEY)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return join_on_groups(
        stock.stock_items(warehouse.chain()), totals, stock.ITEM_KEY, "left"
    ).select(
        *stock.ITEM_KEY,
        *(zero_if_null(name).alias(name) for name in measures),
        "quantity",
        "updated_at",
    )
