"""Stock replenishment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import utc_date
from platewise.operators import baskets, lifecycle, stock
from platewise.operators.versions import get_requests_by_kind
from platewise.plans.ledger import filter_unprocessed
from platewise.session import materialize
from platewise.sources.chain import Chain
from platewise.sources.warehouse import Append, Change, Warehouse

PURCHASE_ORDERS = "purchase_orders"
INVENTORY_LOGS = "inventory_logs"
PROCESSED_REORDERS = "served_reorders"


def reorder_inventory(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Create and log purchase orders for the low-stock items of each site with a reorder request.

    Returns all purchase orders created from requests so far.
    """
    warehouse.publish(*reorder_changes(warehouse, warehouse.chain(), requests))
    return (
        warehouse.read(PURCHASE_ORDERS)
        .where(F.col("request_id").isNotNull())
        .drop("business_date")
    )


def reorder_changes(
    warehouse: Warehouse,
    chain: Chain,
    requests: DataFrame,
    movements: DataFrame | None = None,
) -> list[Change]:
    """Build the changes for unprocessed reorder requests. For ``movements``, see ``stock.purchase_orders``."""
    new_requests = filter_unprocessed(
        warehouse,
        PROCESSED_REORDERS,
        get_requests_by_kind(requests, "reorder", "restaurant_id"),
    )
    reorders = materialize(
        new_requests.withColumn("ordered_on", utc_date("requested_at"))
    )
    return [
        *purchase_changes(warehouse, chain, reorders, movements),
        Append(PROCESSED_REORDERS, reorders),
    ]


def purchase_changes(
    warehouse: Warehouse,
    chain: Chain,
    reorders: DataFrame,
    movements: DataFrame | None = None,
) -> list[Change]:
    """Stage the purchase orders and build the log from the staged rows, so they are computed only once."""
    staged_orders = warehouse.stage(
        PURCHASE_ORDERS, stock.purchase_orders(chain, reorders, movements)
    )
    reorder_log = stock.build_reorder_log(warehouse.read_staged(staged_orders))
    return [Append(PURCHASE_ORDERS, staged_orders), Append(INVENTORY_LOGS, reorder_log)]


def trading_day_stock(chain: Chain, requests: DataFrame) -> DataFrame:
    """Return the closing stock and reorder needs from a dry run of a day's baskets and cancellations."""
    validated = baskets.validate_baskets(chain, baskets.order_requests(requests))
    replayed = lifecycle.replay_status_requests(
        chain.food_orders, lifecycle.status_requests(requests)
    )
    cancelled_lines = lifecycle.get_cancelled_lines(
        lifecycle.new_cancellations(replayed), chain.order_items
    )
    consumed = stock.aggregate_consumption(chain, baskets.accepted_lines(validated))
    return stock.closing_stock(
        chain, consumed, stock.aggregate_returns(chain, cancelled_lines)
    )
