"""Deduplication and validity filters for feeds that deliver duplicate and out-of-order rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import has_status
from platewise.functions.geo import has_valid_coordinates

# Requests are applied in event-time order, not arrival order.
REQUEST_ORDER = ("requested_at", "request_id")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the
    shuffle, unused columns are pruned from the scan, and streaming DataFrames are supported.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        *(F.max_by(name, version_col).alias(name) for name in value_cols)
    )
    return latest.select(*df.columns)


def get_requests_by_kind(
    requests: DataFrame, kind: str, *argument_cols: str
) -> DataFrame:
    """Return ``request_id``, ``requested_at`` and ``argument_cols`` for the deduplicated requests of one kind."""
    filtered = requests.where(F.col("kind") == kind).select(
        "request_id", "requested_at", *argument_cols
    )
    return filtered.dropDuplicates(["request_id"])


def current_reviews(reviews: DataFrame) -> DataFrame:
    return latest_per_key(reviews, ["id"], "updated_at")


def is_valid_review() -> Column:
    return F.col("review_date").isNotNull() & F.col("rating").between(1, 5)


def get_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews whose latest version has a date and a rating of 1 to 5, with no fallback to older versions."""
    return current_reviews(reviews).where(is_valid_review())


def get_valid_expenses(expenses: DataFrame) -> DataFrame:
    """Return distinct expenses with a non-null amount and date."""
    complete = expenses.dropna(subset=["amount", "expense_date"])
    return complete.select(
        "id", "restaurant_id", "category", "amount", "expense_date"
    ).distinct()


def driver_states(reports: DataFrame) -> DataFrame:
    """Return the latest position report for each driver."""
    return latest_per_key(reports, ["driver_id"], "reported_at")


def is_available_driver() -> Column:
    """Return a predicate for whether a driver can be dispatched to a site. Never evaluates to null."""
    return F.coalesce(has_status("available"), F.lit(False)) & has_valid_coordinates(
        "location"
    )
