"""Entry points that run each data quality check on a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.dates import SNAPSHOT_TIME
from platewise.quality import constraints, orders, reconciliation
from platewise.sources.chain import Chain


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column rule violations."""
    return constraints.check_rows(Chain.open(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids and email addresses."""
    return constraints.check_unique(Chain.open(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys with no matching parent row."""
    return constraints.check_references(Chain.open(spark, data_dir))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total differs from the sum of their lines."""
    return reconciliation.reconcile_order_totals(Chain.open(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue against payment statuses per site, month and payment method."""
    return reconciliation.reconcile_payments(Chain.open(spark, data_dir))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were resubmitted under a new id."""
    return orders.duplicate_orders(Chain.open(spark, data_dir))


def stale_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Aggregate stale open orders by site, status and age band."""
    return orders.stale_orders(Chain.open(spark, data_dir), as_of)
