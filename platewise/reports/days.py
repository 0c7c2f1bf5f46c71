"""Daily reports. Each requested key produces a row, even if it has no activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import preparation_micros
from platewise.functions.dates import MICROS_PER_MINUTE, utc_date
from platewise.functions.numbers import (
    PRICE_TYPE,
    TOTAL_TYPE,
    zero_if_null,
    rounded_quotient,
)
from platewise.operators.accounts import daily_sales
from platewise.operators.joins import join_on_groups
from platewise.reports.scope import Scope
from platewise.sources.chain import Chain, order_headers

SITE_DAY_KEY = ["restaurant_id", "business_date"]

# Pairs of (maximum average preparation time in minutes, score).
EFFICIENCY_SCORES = ((15, 5), (20, 4), (25, 3), (30, 2))
LOWEST_SCORE = 1


def requested_days(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct ``restaurant_id`` and ``business_date`` pairs in requests of the given kind."""
    matching_requests = requests.where(F.col("kind") == kind)
    return (
        matching_requests.select(
            "restaurant_id", F.col("start_date").alias("business_date")
        )
        .dropna()
        .distinct()
    )


def requested_shifts(requests: DataFrame) -> DataFrame:
    """Return the distinct ``staff_id`` and ``work_date`` pairs in efficiency requests."""
    efficiency_requests = requests.where(F.col("kind") == "efficiency")
    return (
        efficiency_requests.select("staff_id", F.col("start_date").alias("work_date"))
        .dropna()
        .distinct()
    )


def revenue_for_days(
    chain: Chain, site_days: DataFrame, scope: Scope | None = None
) -> DataFrame:
    """Compute revenue, order count and average order value of delivered orders per site and day.

    The average is rounded to the cent. All three values are 0 for days without sales.
    """
    orders = (scope or Scope(site_days, "business_date")).of_orders(
        chain.delivered_orders
    )
    sales = daily_sales(orders).withColumnRenamed("order_date", "business_date")
    return site_days.join(sales, SITE_DAY_KEY, "left").select(
        *SITE_DAY_KEY,
        zero_if_null("revenue", TOTAL_TYPE).alias("total_revenue"),
        zero_if_null("order_count").alias("order_count"),
        zero_if_null(rounded_quotient("revenue", "order_count"), PRICE_TYPE).alias(
            "avg_order_value"
        ),
    )


def staff_efficiency(chain: Chain, shifts: DataFrame) -> DataFrame:
    """Compute an efficiency score from 1 to 5 for each ``staff_id`` and ``work_date``.

    The score is based on the order lines created that day at the employee's site. It uses the unrounded
    average preparation time, so 15.004 minutes is reported as 15.00 but does not get the top score.
    """
    site_shifts = shifts.join(
        chain.staff.select(F.col("id").alias("staff_id"), "restaurant_id"),
        "staff_id",
        "left",
    )
    scope = Scope(site_shifts, "work_date")
    prep_micros = preparation_micros().cast("decimal(20,0)")
    daily_prep_stats = (
        chain.order_items.where(scope.has_time("created_at"))
        .groupBy("order_id", utc_date("created_at").alias("work_date"))
        .agg(
            F.sum(prep_micros).alias("micros"),
            F.count(prep_micros).alias("timed_lines"),
        )
        .join(order_headers(chain.orders).where(scope.has_site), "order_id")
        .groupBy("restaurant_id", "work_date")
        .agg(
            F.count("*").alias("orders_processed"),
            F.sum("micros").alias("micros"),
            (F.sum("timed_lines").cast("decimal(20,0)") * MICROS_PER_MINUTE).alias(
                "micros_per_mean_minute"
            ),
        )
        .join(chain.site_names, "restaurant_id", "left_semi")
    )
    score = F.coalesce(
        *(
            F.when(
                F.col("micros") <= F.col("micros_per_mean_minute") * max_minutes, points
            )
            for max_minutes, points in EFFICIENCY_SCORES
        ),
        F.lit(LOWEST_SCORE),
    )
    return join_on_groups(
        site_shifts, daily_prep_stats, ["restaurant_id", "work_date"], "left"
    ).select(
        "staff_id",
        "work_date",
        zero_if_null("orders_processed").alias("orders_processed"),
        rounded_quotient("micros", "micros_per_mean_minute").alias(
            "avg_processing_time"
        ),
        score.cast("decimal(5,2)").alias("efficiency_score"),
    )
