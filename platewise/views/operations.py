"""Operational views: kitchens, staff, deliveries, inventory and customer feedback."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.business import (
    arrived_on_time,
    has_status,
    rating_aggregates,
    stock_status,
)
from platewise.functions.dates import (
    MICROS_PER_HOUR,
    days_between,
    timestamp_literal,
    mean_minutes,
    micros_between,
    start_of_day,
    utc_date,
)
from platewise.functions.numbers import percent, percent_of_rows, ratio
from platewise.operators.joins import join_on_groups
from platewise.operators.kitchen import mean_preparation_minutes
from platewise.operators.versions import get_valid_reviews
from platewise.sources.chain import Chain, order_headers

ROLLING_WORKDAYS = 7


def kitchen_performance(chain: Chain, order_stats: DataFrame) -> DataFrame:
    """Compute preparation time, completion rate and utilization per kitchen and day from ``orders_with_prep_stats``.

    Orders are not linked to a kitchen, so a site's entire workload is attributed to each of its kitchens.
    Utilization is the daily order line count divided by capacity and may exceed 1.
    """
    kitchens = (
        chain.sites.select(
            "restaurant_id", "restaurant_name", F.explode("kitchens").alias("kitchen")
        )
        .where(F.col("kitchen.id").isNotNull())
        .groupBy(
            "restaurant_id", "restaurant_name", F.col("kitchen.id").alias("kitchen_id")
        )
        .agg(F.max("kitchen.capacity").alias("kitchen_capacity"))
    )
    return kitchens.join(_aggregate_site_workload(order_stats), "restaurant_id").select(
        "restaurant_id",
        "kitchen_id",
        "restaurant_name",
        F.col("day").alias("operation_date"),
        F.col("orders").alias("total_orders"),
        F.col("minutes").alias("avg_preparation_time"),
        percent("completed_lines", "lines").alias("completion_rate"),
        "kitchen_capacity",
        ratio("lines", "kitchen_capacity").alias("capacity_utilization"),
    )


def staff_performance(chain: Chain, order_stats: DataFrame) -> DataFrame:
    """Compute daily workload per employee, with the mean processing time over the last seven working days.

    All of a site's ``orders_with_prep_stats`` rows are attributed to each of its employees, so the
    rolling mean is computed once per site before joining to staff.
    """
    rolling_window = (
        Window.partitionBy("restaurant_id")
        .orderBy("day")
        .rowsBetween(1 - ROLLING_WORKDAYS, 0)
    )
    daily_workload = (
        _aggregate_site_workload(order_stats)
        .withColumn("rolling_minutes", F.avg("minutes").over(rolling_window))
        .join(chain.site_names, "restaurant_id")
    )
    return join_on_groups(chain.staff, daily_workload, ["restaurant_id"]).select(
        F.col("id").alias("staff_id"),
        F.col("name").alias("staff_name"),
        "role",
        "restaurant_name",
        F.col("day").alias("work_date"),
        F.col("orders").alias("orders_handled"),
        F.col("minutes").alias("avg_order_processing_time"),
        F.col("rolling_minutes").alias("rolling_7day_avg_processing_time"),
    )


def delivery_performance(chain: Chain) -> DataFrame:
    """Compute transit minutes, delay and on-time rate of completed deliveries per driver, site name and day."""
    return (
        _with_site_name(chain, chain.deliveries.where(has_status("delivered")))
        .groupBy(
            "driver_id",
            "restaurant_name",
            utc_date("pickup_time").alias("delivery_date"),
        )
        .agg(
            F.count("*").alias("total_deliveries"),
            mean_minutes(micros_between("pickup_time", "actual_delivery_time")).alias(
                "avg_delivery_time"
            ),
            mean_minutes(
                micros_between("estimated_delivery_time", "actual_delivery_time")
            ).alias("avg_delivery_delay"),
            percent_of_rows(arrived_on_time()).alias("on_time_delivery_rate"),
        )
    )


def inventory_analysis(chain: Chain, as_of: datetime) -> DataFrame:
    """Compute the value, stock status and days until expiry of every inventory item."""
    return chain.inventory_items.join(chain.site_names, "restaurant_id").select(
        F.col("id").alias("inventory_item_id"),
        F.col("name").alias("item_name"),
        "restaurant_name",
        F.col("quantity").alias("current_quantity"),
        "reorder_level",
        "unit_cost",
        (F.col("quantity") * F.col("unit_cost")).alias("total_value"),
        stock_status().alias("stock_status"),
        "last_restock_date",
        "expiry_date",
        days_between(timestamp_literal(as_of), start_of_day("expiry_date")).alias(
            "days_until_expiry"
        ),
    )


def feedback_analysis(chain: Chain) -> DataFrame:
    """Compute ratings, satisfaction and response time in hours per site name and review date."""
    response_micros = F.when(
        F.col("response").isNotNull(), micros_between("reviewed_at", "response_date")
    )
    return (
        _with_site_name(
            chain,
            get_valid_reviews(chain.reviews).withColumnRenamed(
                "review_date", "reviewed_at"
            ),
        )
        .groupBy("restaurant_name", utc_date("reviewed_at").alias("review_date"))
        .agg(
            F.count("*").alias("total_reviews"),
            *rating_aggregates(),
            (F.avg(response_micros) / MICROS_PER_HOUR).alias("avg_response_time_hours"),
        )
    )


def _aggregate_site_workload(order_stats: DataFrame) -> DataFrame:
    """Aggregate workload per site and day over orders of any status that have at least one line."""
    return order_stats.groupBy(
        "restaurant_id", utc_date("order_time").alias("day")
    ).agg(
        F.count("*").alias("orders"),
        F.sum("line_count").alias("lines"),
        F.sum("completed_lines").alias("completed_lines"),
        mean_preparation_minutes().alias("minutes"),
    )


def _with_site_name(chain: Chain, df: DataFrame) -> DataFrame:
    """Add ``restaurant_name`` by joining through orders, dropping rows with no matching order or site."""
    return df.join(order_headers(chain.orders), "order_id").join(
        chain.site_names, "restaurant_id"
    )
