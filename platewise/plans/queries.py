"""Entry points that run each job on a directory of Parquet tables and process its ``requests`` table.

The input directory is never modified. Every call publishes to a new warehouse in the cluster's shared
directory and returns what it wrote there, so these are safe to use as dry runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import SNAPSHOT_TIME, timestamp_literal
from platewise.operators import baskets, dispatch
from platewise.plans import (
    business_day,
    closing,
    editing,
    loading,
    master_data,
    ordering,
    publishing,
    purchasing,
    reporting,
)
from platewise.reports.days import requested_days
from platewise.reports.periods import requested_periods
from platewise.sources.chain import Chain
from platewise.sources.warehouse import Warehouse

FIRST_TRADING_DAY = date(2024, 1, 1)
LAST_FULL_DAY = SNAPSHOT_TIME.date() - timedelta(days=1)

# The dates on which a new incremental load of orders or reviews begins.
LOAD_BOUNDARIES = (date(2024, 4, 1), date(2024, 4, 16))


def load_extracts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the ten business tables with schema validation and return row counts per table."""
    return loading.load_extracts(Warehouse.scratch(spark), data_dir, "parquet", as_of)


def refresh_views(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the ten views and return the row count and control total of each."""
    return publishing.refresh_views(Warehouse.scratch(spark, data_dir), as_of)


def order_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one denormalized row per order."""
    return publishing.publish_order_analytics(Warehouse.scratch(spark, data_dir))


def financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, costs and profit per site and month."""
    return publishing.publish_financial_metrics(Warehouse.scratch(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer sketches and return estimated distinct customers per site and month, with subtotals."""
    return publishing.publish_customer_sketches(Warehouse.scratch(spark, data_dir))


def incremental_revenue_refresh(
    spark: SparkSession, data_dir: str, boundaries: Sequence[date] = LOAD_BOUNDARIES
) -> DataFrame:
    """Build the daily revenue incrementally, loading orders in batches by arrival time."""
    warehouse = Warehouse.scratch(spark, data_dir)
    for load_index, predicate in enumerate(_load_predicates("created_at", boundaries)):
        publishing.add_revenue_load(
            warehouse, str(load_index), warehouse.base.food_orders.where(predicate)
        )
    return warehouse.read(publishing.RUNNING_DAILY_REVENUE)


def price_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every basket item without placing orders."""
    chain = Chain.open(spark, data_dir)
    return baskets.price_baskets(chain, baskets.order_requests(chain.requests))


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place the requested orders and return the outcome of each request."""
    return ordering.place_orders(*_load_warehouse_and_requests(spark, data_dir))


def consume_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduct the ingredients of the requested orders and return the resulting stock."""
    return ordering.consume_stock(*_load_warehouse_and_requests(spark, data_dir))


def apply_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested order status changes and return the outcome of each request."""
    return ordering.apply_status_changes(*_load_warehouse_and_requests(spark, data_dir))


def restock_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restock the ingredients of newly cancelled orders and return the resulting stock."""
    return ordering.restock_cancellations(
        *_load_warehouse_and_requests(spark, data_dir)
    )


def nearest_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest available driver for each site, without assigning them."""
    return dispatch.nearest_drivers(Chain.open(spark, data_dir)).drop("driver_rank")


def standby_drivers(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the ``count`` nearest available drivers for each site, ranked as fallbacks in case one declines."""
    return dispatch.nearest_drivers(Chain.open(spark, data_dir), count)


def dispatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign drivers to the requested orders and return the outcome of each request."""
    return ordering.dispatch_orders(*_load_warehouse_and_requests(spark, data_dir))


def reorder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder low-stock items for the requested sites and return the purchase orders."""
    return purchasing.reorder_inventory(*_load_warehouse_and_requests(spark, data_dir))


def trading_day_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected stock levels and reorder needs after all requested orders and cancellations."""
    chain = Chain.open(spark, data_dir)
    return purchasing.trading_day_stock(chain, chain.requests)


def performance_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Store a JSON report for each requested period and return the reports with their headline metrics."""
    warehouse, requests = _load_warehouse_and_requests(spark, data_dir)
    return reporting.store_reports(warehouse, requested_periods(requests), as_of)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a new report per report request, including earlier baskets, and return the versioned reports."""
    return reporting.answer_report_requests(
        *_load_warehouse_and_requests(spark, data_dir)
    )


def run_business_day(
    spark: SparkSession, data_dir: str, day_start: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Process all of a day's requests chronologically between two nightly closes and return totals per site."""
    return business_day.run_business_day(
        *_load_warehouse_and_requests(spark, data_dir),
        day_start,
        day_start + timedelta(days=1),
    )


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``row_updates`` to the business tables and return the outcome of each update."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return editing.update_rows(warehouse, warehouse.base.row_updates)


def close_day(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the daily close for each requested site and day, and return the recorded results."""
    warehouse, requests = _load_warehouse_and_requests(spark, data_dir)
    return closing.close_days(warehouse, requested_days(requests, "close"), as_of)


def nightly_chain_close(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Close the previous day for all active sites and return the recorded results."""
    return closing.close_chain(Warehouse.scratch(spark, data_dir), as_of)


def close_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_TRADING_DAY,
    last: date = LAST_FULL_DAY,
) -> DataFrame:
    """Summarize and archive a date range for all active sites, and return the summaries."""
    return closing.backfill(Warehouse.scratch(spark, data_dir), first, last)


def archive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive finished orders for the days in the close requests and return where each order is stored."""
    warehouse, requests = _load_warehouse_and_requests(spark, data_dir)
    return closing.archive_orders(warehouse, requested_days(requests, "close"))


def update_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested customer updates and return the resulting customers."""
    return master_data.update_customers(*_load_warehouse_and_requests(spark, data_dir))


def customer_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested customer updates and return the audit record for each."""
    warehouse, requests = _load_warehouse_and_requests(spark, data_dir)
    master_data.update_customers(warehouse, requests)
    return warehouse.read(master_data.CUSTOMER_AUDIT_LOG)


def upsert_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requested menu items and return the resulting menu."""
    menu_items = master_data.upsert_menu_items(
        *_load_warehouse_and_requests(spark, data_dir)
    )
    return menu_items.withColumnRenamed("id", "menu_item_id").drop(
        "description", "allergens", "ingredient_ids"
    )


def merge_reviews(
    spark: SparkSession, data_dir: str, boundaries: Sequence[date] = LOAD_BOUNDARIES
) -> DataFrame:
    """Merge all review versions incrementally and return the current reviews."""
    warehouse = Warehouse.scratch(spark, data_dir)
    for predicate in _load_predicates("updated_at", boundaries):
        master_data.merge_reviews(warehouse, warehouse.base.reviews.where(predicate))
    return (
        warehouse.read(master_data.CURRENT_REVIEWS)
        .withColumnRenamed("id", "review_id")
        .drop("created_at")
    )


def _load_warehouse_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.scratch(spark, data_dir)
    return warehouse, warehouse.base.requests


def _load_predicates(time_column: str, boundaries: Sequence[date]) -> list[Column]:
    """Build predicates that assign each row to exactly one load. Null timestamps go to the first load."""
    is_before = [
        F.col(time_column).isNull() | (F.col(time_column) < timestamp_literal(day))
        for day in boundaries
    ]
    return [
        ~before_start & before_end
        for before_start, before_end in zip(
            [F.lit(False), *is_before], [*is_before, F.lit(True)]
        )
    ]
