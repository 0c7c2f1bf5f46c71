"""Run each streaming job over all available data in a folder of Parquet tables and return its output.

Every call uses a new warehouse in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from platewise.sources.warehouse import Warehouse
from platewise.streaming import monitors, requests
from platewise.streaming.feeds import run_available_now, read_feed


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected order requests per site and hour."""
    return requests.get_hourly_intake(
        _run_streaming_job(spark, data_dir, requests.take_orders, "requests")
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each order that has status requests."""
    return requests.get_order_statuses(
        _run_streaming_job(spark, data_dir, requests.track_statuses, "requests")
    )


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order that reduced each inventory item to its reorder level."""
    return _run_streaming_job(spark, data_dir, requests.watch_stock, "requests").read(
        requests.LOW_STOCK_ALERTS
    )


def stream_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current values of each updated customer."""
    return requests.updated_customers(
        _run_streaming_job(spark, data_dir, requests.merge_customer_updates, "requests")
    )


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics per site and hour."""
    return _run_streaming_job(
        spark, data_dir, monitors.track_hourly_sales, "food_orders"
    ).read(monitors.HOURLY_SALES)


def stream_driver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's latest position and availability."""
    warehouse = _run_streaming_job(
        spark, data_dir, monitors.track_driver_positions, "driver_locations"
    )
    return warehouse.read(monitors.DRIVER_POSITIONS)


def stream_delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery punctuality metrics per site and order date."""
    return monitors.get_delivery_punctuality(
        _run_streaming_job(
            spark, data_dir, monitors.track_punctuality, "food_orders", "deliveries"
        )
    )


def stream_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating metrics and unanswered negative review counts per site."""
    return monitors.get_site_feedback(
        _run_streaming_job(spark, data_dir, monitors.track_feedback, "reviews")
    )


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *source_tables: str,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    run_available_now(
        job(warehouse, *(read_feed(spark, data_dir, table) for table in source_tables))
    )
    return warehouse
