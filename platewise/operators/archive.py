"""Select the orders to archive from the live table when a business day is closed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.functions.business import has_status
from platewise.functions.dates import utc_date
from platewise.operators.joins import join_on_groups

TERMINAL_STATUSES = ("delivered", "cancelled")


def closed_orders(orders: DataFrame, closed_keys: DataFrame) -> DataFrame:
    """Return the orders matching ``closed_keys`` on ``restaurant_id`` and, if present, ``business_date``."""
    dated_orders = orders.withColumn("business_date", utc_date("order_time"))
    return join_on_groups(
        dated_orders, closed_keys, closed_keys.columns, "left_semi"
    ).drop("business_date")


def archivable_orders(orders: DataFrame, closed_keys: DataFrame) -> DataFrame:
    """Return the ``closed_orders`` that have a terminal status."""
    return closed_orders(orders.where(has_status(*TERMINAL_STATUSES)), closed_keys)
