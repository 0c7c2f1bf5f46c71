"""Entry points that build each view from a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.dates import SNAPSHOT_TIME
from platewise.operators.kitchen import orders_with_prep_stats
from platewise.sources.chain import Chain
from platewise.views import operations, sales


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue growth per site and day."""
    return sales.daily_revenue(Chain.open(spark, data_dir))


def financial_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit and loss per site and month."""
    return sales.financial_performance(Chain.open(spark, data_dir))


def peak_hours_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per site name, day and hour."""
    return sales.peak_hours_analysis(*_load_chain_and_workload(spark, data_dir))


def menu_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and margin per menu item."""
    return sales.menu_performance(Chain.open(spark, data_dir))


def customer_insights(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return spend, recency and segment per customer."""
    return sales.customer_insights(Chain.open(spark, data_dir), as_of)


def kitchen_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preparation time and utilization per kitchen and day."""
    return operations.kitchen_performance(*_load_chain_and_workload(spark, data_dir))


def staff_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workload per employee and day."""
    return operations.staff_performance(*_load_chain_and_workload(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and on-time rate per driver, site name and day."""
    return operations.delivery_performance(Chain.open(spark, data_dir))


def inventory_analysis(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return value, stock status and expiry per inventory item."""
    return operations.inventory_analysis(Chain.open(spark, data_dir), as_of)


def feedback_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings and response times per site name and day."""
    return operations.feedback_analysis(Chain.open(spark, data_dir))


def _load_chain_and_workload(
    spark: SparkSession, data_dir: str
) -> tuple[Chain, DataFrame]:
    chain = Chain.open(spark, data_dir)
    return chain, orders_with_prep_stats(chain.orders, chain.order_items)
