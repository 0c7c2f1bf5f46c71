"""Checks for orders that pass schema validation but still distort financial reporting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import has_status
from platewise.functions.dates import timestamp_literal
from platewise.functions.numbers import total, sum_where
from platewise.operators.archive import TERMINAL_STATUSES
from platewise.operators.joins import join_on_groups
from platewise.session import spool
from platewise.sources.chain import Chain, order_headers

# (days, label) pairs. An open order gets the first band whose threshold its age exceeds.
AGE_BANDS = ((30, "over_30_days"), (7, "over_7_days"), (1, "over_1_day"))


def duplicate_orders(chain: Chain) -> DataFrame:
    """Return each order with the same site, customer and order time as an order with a lower id.

    These are resubmissions, possibly with changes. If both orders were paid, the customer was charged twice.
    """
    dedup_key = ["restaurant_id", "customer_id", "order_time"]
    originals = spool(
        chain.orders.groupBy(*dedup_key)
        .agg(
            F.min("id").alias("original_order_id"),
            F.min_by("total_amount", "id").alias("original_amount"),
            F.count("*").alias("times_sent"),
        )
        .where(F.col("times_sent") > 1)
    )
    orders = order_headers(
        chain.orders,
        "customer_id",
        "order_time",
        "status",
        "payment_status",
        "total_amount",
    )
    return join_on_groups(orders, originals, dedup_key).where(
        F.col("order_id") != F.col("original_order_id")
    )


def stale_orders(chain: Chain, as_of: datetime) -> DataFrame:
    """Aggregate orders that have been open for more than a day by site, status and age band.

    These orders are excluded from revenue and never archived by a close, even though ``paid_amount`` was collected.
    """
    age_band = F.coalesce(
        *(
            F.when(
                F.col("order_time") < timestamp_literal(as_of - timedelta(days)), label
            )
            for days, label in AGE_BANDS
        )
    )
    return (
        chain.food_orders.where(~has_status(*TERMINAL_STATUSES) & age_band.isNotNull())
        .groupBy("restaurant_id", "status", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("order_count"),
            total("total_amount").alias("open_amount"),
            sum_where(F.col("payment_status") == "completed", "total_amount").alias(
                "paid_amount"
            ),
            F.min("order_time").alias("oldest_order_time"),
        )
    )
