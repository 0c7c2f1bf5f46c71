"""Business rules for the chain, defined once and shared across jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.dates import micros_between
from platewise.functions.numbers import (
    TOTAL_TYPE,
    ColumnOrName,
    to_column,
    percent,
    ratio,
    sum_where,
)

# Lifetime spend a customer must exceed to qualify for each segment.
VIP_SPEND_THRESHOLD = 1000
REGULAR_SPEND_THRESHOLD = 500

# Low-stock threshold and replenishment target, as multiples of the reorder level.
LOW_STOCK_FACTOR = Decimal("1.2")
REFILL_FACTOR = 2

# Inclusive rating thresholds for satisfied and negative reviews.
MIN_SATISFIED_RATING = 4
MAX_NEGATIVE_RATING = 2


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def customer_segment(spend: ColumnOrName) -> Column:
    spend = to_column(spend)
    return (
        F.when(spend > VIP_SPEND_THRESHOLD, "VIP")
        .when(spend > REGULAR_SPEND_THRESHOLD, "Regular")
        .otherwise("New")
    )


def needs_reorder(quantity: ColumnOrName = "quantity") -> Column:
    return to_column(quantity) <= F.col("reorder_level")


def stock_status(quantity: ColumnOrName = "quantity") -> Column:
    return (
        F.when(needs_reorder(quantity), "Reorder Required")
        .when(
            to_column(quantity) <= F.col("reorder_level") * F.lit(LOW_STOCK_FACTOR),
            "Low Stock",
        )
        .otherwise("Adequate")
    )


def reorder_quantity(quantity: ColumnOrName = "quantity") -> Column:
    return (F.col("reorder_level") * REFILL_FACTOR - to_column(quantity)).cast(
        TOTAL_TYPE
    )


def line_revenue() -> Column:
    return F.col("quantity") * F.col("unit_price")


def preparation_micros() -> Column:
    """Return an order line's preparation time in microseconds, from creation to last update."""
    return micros_between("created_at", "updated_at")


def arrived_on_time() -> Column:
    return F.col("actual_delivery_time") <= F.col("estimated_delivery_time")


def is_satisfied() -> Column:
    return F.col("rating") >= MIN_SATISFIED_RATING


def is_negative() -> Column:
    return F.col("rating") <= MAX_NEGATIVE_RATING


def rating_aggregates(weight: Column | None = None) -> list[Column]:
    """Return aggregate expressions for mean rating, satisfaction rate and negative review count.

    ``weight`` is the number of reviews each row represents and defaults to 1.
    """
    weight = F.lit(1) if weight is None else weight
    satisfied_count, negative_count = (
        sum_where(cond, weight, "long") for cond in (is_satisfied(), is_negative())
    )
    return [
        ratio(F.sum(F.col("rating") * weight), F.sum(weight)).alias("avg_rating"),
        percent(satisfied_count, F.sum(weight)).alias("satisfaction_rate"),
        negative_count.alias("negative_reviews"),
    ]


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase free text for use as a grouping key. Null or blank text becomes 'unknown'."""
    return F.coalesce(F.nullif(F.lower(F.trim(text)), F.lit("")), F.lit("unknown"))
