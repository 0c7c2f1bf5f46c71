"""Structured Streaming jobs that process incoming requests.

Requests are applied in event-time order, so a late-arriving request can change the outcome of ones
already processed. These jobs therefore keep a log and replay it to recompute the orders, customers or
stock items affected by a micro-batch, using the same operators as the batch jobs. Orders and customers
are replayed only from the micro-batch's earliest request onward, regardless of history length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platewise.functions.dates import truncate_to_hour
from platewise.functions.numbers import TOTAL_TYPE, zero_if_null
from platewise.operators import baskets, customers, lifecycle, stock
from platewise.operators.joins import (
    flag_known_keys,
    id_ranges_predicate,
    get_parent_rows,
    union_all,
)
from platewise.plans.ledger import record_rejections, filter_unprocessed
from platewise.plans.master_data import CUSTOMER_AUDIT_LOG, CUSTOMER_OUTCOMES
from platewise.plans.ordering import ORDER_OUTCOMES, order_changes
from platewise.session import materialize, spool
from platewise.sources.chain import Chain
from platewise.sources.warehouse import Append, Change, Upsert, Warehouse
from platewise.streaming.feeds import union_with_history, publish_batches

STATUS_REQUEST_LOG = "status_request_log"
ORDER_STATUSES = "order_statuses"
STOCK_DRAWS = "stock_draws"
LOW_STOCK_ALERTS = "low_stock_alerts"
CUSTOMER_UPDATE_LOG = "customer_update_log"


def take_orders(warehouse: Warehouse, requests: DataFrame) -> DataStreamWriter:
    """Validate and price baskets, appending pending orders, their lines and the rejected requests."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        chain = _filter_chain_for_batch(batch_df, warehouse.chain())
        new_requests = filter_unprocessed(
            warehouse, ORDER_OUTCOMES, baskets.order_requests(batch_df)
        )
        return order_changes(
            warehouse,
            chain,
            new_requests,
            materialize(baskets.validate_baskets(chain, new_requests)),
        )

    return publish_batches(
        warehouse, "order_intake", _filter_by_kind(requests, "order"), build_changes
    )


def get_hourly_intake(warehouse: Warehouse) -> DataFrame:
    """Aggregate accepted and rejected baskets per requested site and hour from the published outcomes."""
    return (
        warehouse.read(ORDER_OUTCOMES)
        .groupBy("restaurant_id", truncate_to_hour("requested_at").alias("hour_start"))
        .agg(
            F.count_if(baskets.is_accepted()).alias("accepted_orders"),
            F.count_if(~baskets.is_accepted()).alias("rejected_requests"),
            zero_if_null(F.sum("line_count")).alias("line_count"),
            zero_if_null(F.sum("total_amount"), TOTAL_TYPE).alias("order_value"),
        )
    )


def track_statuses(warehouse: Warehouse, requests: DataFrame) -> DataStreamWriter:
    """Upsert the current status of every order that has requests. Requests for unknown orders are rejected."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        orders = materialize(
            get_parent_rows(batch_df, "order_id", warehouse.read("food_orders"))
        )
        new_requests = filter_unprocessed(
            warehouse, STATUS_REQUEST_LOG, lifecycle.status_requests(batch_df)
        )
        flagged = materialize(
            flag_known_keys(new_requests, "order_id", orders, "is_known")
        )
        replay_from = _min_requested_at(flagged)
        history = union_with_history(
            warehouse, STATUS_REQUEST_LOG, flagged, "order_id"
        ).where(F.col("requested_at") >= replay_from)
        history = history.where("is_known")
        counts = flagged.where("is_known").select("order_id", F.lit(1).alias("calls"))
        if warehouse.has(ORDER_STATUSES):
            existing = spool(
                warehouse.look_up(ORDER_STATUSES, flagged.select("order_id"))
            )
            prior_accepted = existing.select("order_id", F.inline("accepted")).where(
                F.col("requested_at") < replay_from
            )
            history = union_all([history, prior_accepted])
            counts = counts.union(existing.select("order_id", "calls"))
        statuses = lifecycle.replay_status_requests(orders, history).select(
            "order_id", "status", "accepted", "updated_at"
        )
        statuses = statuses.join(
            counts.groupBy("order_id").agg(F.sum("calls").alias("calls")), "order_id"
        )
        return [
            Upsert(ORDER_STATUSES, statuses, ["order_id"]),
            Append(STATUS_REQUEST_LOG, flagged),
            record_rejections(
                "status",
                new_requests,
                flagged.withColumn("outcome", F.lit("unknown_order")),
                ~F.col("is_known"),
            ),
        ]

    return publish_batches(
        warehouse, "order_status", _filter_by_kind(requests, "status"), build_changes
    )


def get_order_statuses(warehouse: Warehouse) -> DataFrame:
    """Return the published status of each order that has requests, with accepted and rejected request counts."""
    accepted_count = F.size("accepted").cast("long")
    count_cols = accepted_count.alias("accepted_changes"), (
        F.col("calls") - accepted_count
    ).alias("rejected_changes")
    return warehouse.read(ORDER_STATUSES).select(
        "order_id", "status", *count_cols, "updated_at"
    )


def watch_stock(warehouse: Warehouse, requests: DataFrame) -> DataStreamWriter:
    """Upsert one alert per stock item that incoming orders deplete to its reorder level.

    Stock only decreases here, so a late order can move an alert earlier but never retracts one. Consumption
    after an item's alert therefore need not be logged, which bounds the history of high-volume items.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        chain = _filter_chain_for_batch(batch_df, warehouse.chain())
        new_requests = filter_unprocessed(
            warehouse, STOCK_DRAWS, baskets.order_requests(batch_df)
        )
        consumption = stock.consumption_per_request(
            chain, baskets.accepted_lines(baskets.validate_baskets(chain, new_requests))
        )
        if warehouse.has(LOW_STOCK_ALERTS):
            consumption = stock.consumption_before_alerts(
                consumption,
                warehouse.look_up(LOW_STOCK_ALERTS, batch_df.select("restaurant_id")),
            )
        new_consumption = materialize(consumption)
        alerts = stock.low_stock_alerts(
            chain,
            union_with_history(
                warehouse, STOCK_DRAWS, new_consumption, *stock.ITEM_KEY
            ),
        )
        return [
            Upsert(LOW_STOCK_ALERTS, alerts, ["inventory_item_id"]),
            Append(STOCK_DRAWS, new_consumption),
        ]

    return publish_batches(
        warehouse, "low_stock_alerts", _filter_by_kind(requests, "order"), build_changes
    )


def merge_customer_updates(
    warehouse: Warehouse, requests: DataFrame
) -> DataStreamWriter:
    """Upsert accepted updates into the customer table and its audit log.

    The audit log is used to restore each customer's row as of just before the batch's earliest request. Replaying
    from there orders a late-arriving request correctly in the audit trail without overwriting a newer value.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        existing = materialize(
            get_parent_rows(batch_df, "customer_id", warehouse.read("customers"))
        )
        new_requests = filter_unprocessed(
            warehouse, CUSTOMER_OUTCOMES, customers.customer_requests(batch_df)
        )
        outcomes = materialize(customers.validate_updates(existing, new_requests))
        accepted = customers.accepted_updates(outcomes)
        replay_from = _min_requested_at(accepted)
        baselines = existing
        history = union_with_history(
            warehouse, CUSTOMER_UPDATE_LOG, accepted, "customer_id"
        )
        history = history.where(F.col("requested_at") >= replay_from)
        if warehouse.has(CUSTOMER_AUDIT_LOG):
            audit_rows = warehouse.look_up(
                CUSTOMER_AUDIT_LOG, accepted.select("customer_id")
            )
            to_revert = audit_rows.where(F.col("changed_at") >= replay_from).join(
                history, "request_id", "left_semi"
            )
            baselines = spool(customers.revert_updates(existing, to_revert))
        return [
            Upsert(
                "customers", customers.get_updated_customers(baselines, history), ["id"]
            ),
            Upsert(
                CUSTOMER_AUDIT_LOG,
                customers.build_audit_trail(baselines, history),
                ["request_id"],
            ),
            Append(CUSTOMER_UPDATE_LOG, accepted),
            Append(CUSTOMER_OUTCOMES, outcomes.select("request_id", "outcome")),
            record_rejections("customer", new_requests, outcomes),
        ]

    return publish_batches(
        warehouse,
        "customer_updates",
        _filter_by_kind(requests, "customer"),
        build_changes,
    )


def updated_customers(warehouse: Warehouse) -> DataFrame:
    """Return the published values and audit row count of each updated customer."""
    audit_counts = (
        warehouse.read(CUSTOMER_AUDIT_LOG)
        .groupBy("customer_id")
        .agg(F.count("*").alias("audit_rows"))
    )
    current = warehouse.read("customers").select(
        F.col("id").alias("customer_id"), *customers.EDITABLE_COLUMNS, "updated_at"
    )
    return current.join(audit_counts, "customer_id")


def _filter_chain_for_batch(batch_df: DataFrame, chain: Chain) -> Chain:
    """Prune the customers, menu items and inventory items that no basket in the batch can reference."""
    site_predicate = id_ranges_predicate(batch_df, "restaurant_id")
    return chain.with_tables(
        customers=get_parent_rows(batch_df, "customer_id", chain.customers),
        menu_items=chain.menu_items.where(site_predicate),
        inventory_items=chain.inventory_items.where(site_predicate),
    )


def _min_requested_at(requests: DataFrame) -> Column:
    """Return the earliest ``requested_at`` as a literal, so log scans can skip older data via predicate pushdown."""
    return F.timestamp_micros(
        F.lit(requests.agg(F.min(F.unix_micros("requested_at"))).first()[0]).cast(
            "long"
        )
    )


def _filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(F.col("kind") == kind)
