"""Process a business day between two nightly closes. Each request sees the effects of all earlier requests.

Dependencies between request kinds are acyclic: baskets depend on dishes, status changes on dispatches,
and reorders on baskets and cancellations. Each kind is therefore validated as a batch after its
dependencies, using an as-of lookup to get their effects at each request's position in the queue.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import TOTAL_TYPE, WIDE_TOTAL_TYPE, zero_if_null
from platewise.operators import baskets, dispatch, lifecycle, menu, stock
from platewise.operators.joins import get_parent_rows, union_all
from platewise.operators.versions import REQUEST_ORDER
from platewise.plans import master_data, ordering, purchasing
from platewise.plans.closing import close_chain
from platewise.plans.ledger import record_rejections, filter_unprocessed
from platewise.session import materialize, run_concurrently, spool
from platewise.sources.chain import Chain, order_headers
from platewise.sources.warehouse import Append, Change, SetCounter, Upsert, Warehouse

_DAY_TOTALS = {
    "orders_placed": "long",
    "order_value": TOTAL_TYPE,
    "status_changes": "long",
    "dispatches": "long",
    "reordered_quantity": WIDE_TOTAL_TYPE,
    "closing_stock": WIDE_TOTAL_TYPE,
    "total_revenue": TOTAL_TYPE,
    "archived_orders": "long",
    "purchase_orders": "long",
    "report_revenue": TOTAL_TYPE,
}


def run_business_day(
    warehouse: Warehouse,
    requests: DataFrame,
    opening_time: datetime,
    closing_time: datetime,
) -> DataFrame:
    """Run the nightly close at ``opening_time``, process the requests, and close again at ``closing_time``.

    Each of the three steps is published atomically and is not reapplied on restart. Returns per-site
    totals for both closes and all recorded requests.
    """
    first_close = close_chain(warehouse, opening_time)
    process_in_time_order(warehouse, requests)
    return _site_totals(warehouse, [first_close, close_chain(warehouse, closing_time)])


def process_in_time_order(warehouse: Warehouse, requests: DataFrame) -> None:
    """Process dish, customer, order, status, dispatch and reorder requests as if they ran sequentially.

    Requests can only reference the snapshot of live orders from before this call, not orders it places.
    """
    chain = warehouse.chain()
    (
        (basket_outcomes, sales_changes),
        (cancellations, transition_changes),
        customer_changes,
    ) = run_concurrently(
        warehouse.spark,
        lambda task: task(),
        [
            lambda: _process_sales(warehouse, chain, requests),
            lambda: _process_order_transitions(warehouse, chain, requests),
            lambda: master_data.customer_changes(warehouse, requests),
        ],
    )
    cancelled_lines = materialize(
        lifecycle.get_cancelled_lines(cancellations, chain.order_items)
    )
    deducted_lines = baskets.accepted_lines(basket_outcomes).withColumn(
        "quantity", -F.col("quantity")
    )
    stock_movements = stock.consumption_per_request(
        chain, union_all([deducted_lines, cancelled_lines])
    )
    stock_updates = ordering.deduct_stock(
        warehouse, chain, basket_outcomes
    ), ordering.restocking(warehouse, chain, cancellations, cancelled_lines)
    reorder_changes = purchasing.reorder_changes(
        warehouse, chain, requests, stock_movements
    )
    warehouse.publish(
        *_merge_changes(
            [
                *sales_changes,
                *transition_changes,
                *customer_changes,
                *reorder_changes,
                *ordering.stock_changes(chain, *stock_updates),
            ]
        )
    )


def _process_sales(
    warehouse: Warehouse, chain: Chain, requests: DataFrame
) -> tuple[DataFrame, list[Change]]:
    """Return basket outcomes, priced as of request time, and the table changes for dish and order requests."""
    dish_outcomes, menu_changes = master_data.menu_changes(warehouse, requests)
    unprocessed = filter_unprocessed(
        warehouse, ordering.ORDER_OUTCOMES, baskets.order_requests(requests)
    )
    outcomes = spool(
        baskets.validate_baskets(chain, unprocessed, menu.price_changes(dish_outcomes))
    )
    return outcomes, [
        *menu_changes,
        *ordering.order_changes(warehouse, chain, unprocessed, outcomes),
    ]


def _process_order_transitions(
    warehouse: Warehouse, chain: Chain, requests: DataFrame
) -> tuple[DataFrame, list[Change]]:
    """Return accepted cancellations and the table changes for dispatch and status requests."""
    requests = requests.where(F.col("kind").isin("status", "dispatch"))
    requests = spool(
        requests.select("kind", *REQUEST_ORDER, "order_id", "new_status", "payload")
    )
    orders = spool(get_parent_rows(requests, "order_id", chain.food_orders))
    assignments, dispatch_changes = ordering.dispatch_changes(
        warehouse, chain.with_tables(food_orders=orders), requests
    )
    dispatched = assignments.where(dispatch.is_assigned()).select(
        "order_id", *REQUEST_ORDER
    )
    unprocessed = filter_unprocessed(
        warehouse, ordering.STATUS_OUTCOMES, lifecycle.status_requests(requests)
    )
    outcomes = spool(
        lifecycle.get_status_outcomes_with_dispatches(orders, unprocessed, dispatched)
    )

    accepted = outcomes.where(F.col("outcome") == "accepted").select(
        "order_id", *REQUEST_ORDER, "new_status"
    )
    transitions = accepted.unionByName(
        dispatched.withColumn("new_status", F.lit("in_delivery"))
    ).groupBy("order_id")
    latest_status = F.max_by("new_status", F.struct(*REQUEST_ORDER)).alias("new_status")
    cancellations = accepted.where(F.col("new_status") == "cancelled").join(
        order_headers(orders), "order_id"
    )
    return materialize(cancellations.withColumn("changed_at", F.col("requested_at"))), [
        *dispatch_changes,
        ordering.build_status_upsert(
            orders,
            transitions.agg(latest_status, F.max("requested_at").alias("changed_at")),
        ),
        Append(ordering.STATUS_OUTCOMES, outcomes.drop("requested_at")),
        record_rejections("status", unprocessed, outcomes),
    ]


def _merge_changes(changes: Sequence[Change]) -> list[Change]:
    """Merge into one change per table. Appends are folded into upserts, and rejections of all kinds are unioned."""
    counter_changes = [c for c in changes if isinstance(c, SetCounter)]
    by_table = defaultdict(list)
    for change in (c for c in changes if not isinstance(c, SetCounter)):
        by_table[change.table].append(change)

    def merge_table_changes(table_changes: list[Change]) -> Change:
        base_change = max(table_changes, key=lambda change: isinstance(change, Upsert))
        return replace(
            base_change, rows=union_all(change.rows for change in table_changes)
        )

    return [*map(merge_table_changes, by_table.values()), *counter_changes]


def _site_totals(
    warehouse: Warehouse, closing_records: Sequence[DataFrame]
) -> DataFrame:
    chain = warehouse.chain()
    orders = order_headers(chain.orders, "total_amount")

    def read_outcome_events(table: str, outcome: str, measure: str) -> DataFrame:
        return (
            warehouse.read(table)
            .where(F.col("outcome") == outcome)
            .select("order_id", F.lit(1).alias(measure))
        )

    events = [
        read_outcome_events(ordering.ORDER_OUTCOMES, "accepted", "orders_placed"),
        read_outcome_events(ordering.STATUS_OUTCOMES, "accepted", "status_changes"),
        read_outcome_events(ordering.DISPATCH_OUTCOMES, "assigned", "dispatches"),
    ]
    reorders = warehouse.read(purchasing.PURCHASE_ORDERS).where(
        F.col("request_id").isNotNull()
    )
    measure_dfs = [
        union_all(events)
        .join(orders, "order_id")
        .withColumn("order_value", F.expr("orders_placed * total_amount")),
        reorders.select("restaurant_id", F.col("quantity").alias("reordered_quantity")),
        chain.inventory_items.select(
            "restaurant_id", F.col("quantity").alias("closing_stock")
        ),
        *closing_records,
    ]
    totals = (
        union_all(measure_dfs)
        .groupBy("restaurant_id")
        .agg(*(F.sum(name).alias(name) for name in _DAY_TOTALS))
    )
    return chain.sites.join(totals, "restaurant_id", "left").select(
        "restaurant_id",
        *(zero_if_null(name, dtype).alias(name) for name, dtype in _DAY_TOTALS.items()),
    )
