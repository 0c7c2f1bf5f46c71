"""Streaming metrics for orders, deliveries, reviews and driver positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platewise.functions.business import (
    arrived_on_time,
    has_status,
    is_negative,
    is_satisfied,
)
from platewise.functions.dates import MICROS_PER_MINUTE, truncate_to_hour, utc_date
from platewise.functions.numbers import INTEGER_DECIMAL_TYPE, percent, ratio, sum_where
from platewise.operators.joins import get_parent_rows, union_all
from platewise.operators.versions import (
    driver_states,
    is_available_driver,
    is_valid_review,
)
from platewise.plans.master_data import newer_reviews
from platewise.session import materialize
from platewise.sources.chain import order_headers
from platewise.sources.warehouse import Append, Change, Replace, Upsert, Warehouse
from platewise.streaming.feeds import upsert_totals, publish_batches, lookup_stored_rows

HOURLY_SALES = "hourly_sales"
DRIVER_POSITIONS = "driver_positions"
SEEN_ORDERS = "seen_orders"
WAITING_DELIVERIES = "waiting_deliveries"
DELIVERY_PUNCTUALITY = "delivery_punctuality"
REVIEW_RATINGS = "review_ratings"
SITE_FEEDBACK = "site_feedback"

_DELIVERY_COUNT_COLUMNS = ["delivered_count", "failed_count", "on_time_count"]


def track_hourly_sales(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Maintain order counts, exact distinct customer counts and revenue per site and hour.

    Structured Streaming does not support distinct aggregations, so customers are deduplicated per
    site and hour, then unioned with the orders and counted in the same aggregation.
    """
    group_keys = ["restaurant_id", "hour_start"]
    orders = orders.withColumn("hour_start", truncate_to_hour("order_time"))
    distinct_customers = orders.select(*group_keys, "customer_id").dropDuplicates()
    hourly_sales = (
        union_all(
            [
                orders.select(*group_keys, "id", "status", "total_amount"),
                distinct_customers,
            ]
        )
        .groupBy(*group_keys)
        .agg(
            F.count("id").alias("total_orders"),
            F.count("customer_id").alias("unique_customers"),
            F.count_if(has_status("delivered")).alias("delivered_orders"),
            F.count_if(has_status("cancelled")).alias("cancelled_orders"),
            sum_where(has_status("delivered"), "total_amount").alias(
                "delivered_revenue"
            ),
        )
    )
    return publish_batches(
        warehouse,
        HOURLY_SALES,
        hourly_sales,
        lambda batch_df: [Upsert(HOURLY_SALES, batch_df, group_keys)],
    )


def track_driver_positions(
    warehouse: Warehouse, reports: DataFrame
) -> DataStreamWriter:
    """Maintain each driver's latest position and availability."""
    positions = driver_states(reports).select(
        "driver_id",
        "location.*",
        "status",
        "reported_at",
        is_available_driver().alias("is_available"),
    )
    return publish_batches(
        warehouse,
        DRIVER_POSITIONS,
        positions,
        lambda batch_df: [Upsert(DRIVER_POSITIONS, batch_df, ["driver_id"])],
    )


def track_punctuality(
    warehouse: Warehouse, orders: DataFrame, deliveries: DataFrame
) -> DataStreamWriter:
    """Join finished deliveries to their orders, whichever arrives first, and maintain totals per site and day.

    A stream-stream join would keep every delivery in state indefinitely, with all of an order's deliveries
    in one task. Instead, deliveries are aggregated per order and buffered only until that order arrives.
    """
    is_delivered = has_status("delivered")
    arrival_micros = F.when(is_delivered, F.unix_micros("actual_delivery_time"))
    delivery_metrics = deliveries.where(has_status("delivered", "failed")).select(
        "order_id",
        is_delivered.cast("long").alias("delivered_count"),
        (~is_delivered).cast("long").alias("failed_count"),
        F.zeroifnull((is_delivered & arrived_on_time()).cast("long")).alias(
            "on_time_count"
        ),
        arrival_micros.isNotNull().cast("long").alias("timed_count"),
        arrival_micros.cast(INTEGER_DECIMAL_TYPE).alias("arrival_micros"),
    )
    headers = order_headers(orders, "order_time")

    def build_changes(batch_df: DataFrame) -> list[Change]:
        is_delivery_row = F.col("delivered_count").isNotNull()
        new_orders = batch_df.where(~is_delivery_row).select(*headers.columns)
        new_deliveries = batch_df.where(is_delivery_row).select(
            *delivery_metrics.columns
        )
        unmatched_deliveries = new_deliveries.unionByName(
            warehouse.read_or_empty(WAITING_DELIVERIES, new_deliveries)
        )
        stored_orders = lookup_stored_rows(
            warehouse, SEEN_ORDERS, new_orders, new_deliveries.select("order_id")
        )
        joined_df = materialize(
            unmatched_deliveries.groupBy("order_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in delivery_metrics.columns
                    if name != "order_id"
                )
            )
            .join(new_orders.unionByName(stored_orders), "order_id", "left")
        )
        has_order = F.col("order_time").isNotNull()
        total_order_micros = F.unix_micros("order_time").cast(
            INTEGER_DECIMAL_TYPE
        ) * F.col("timed_count")
        deltas = joined_df.where(has_order).select(
            "restaurant_id",
            utc_date("order_time").alias("order_date"),
            *_DELIVERY_COUNT_COLUMNS,
            "timed_count",
            (F.col("arrival_micros") - total_order_micros).alias("micros_to_door"),
        )
        ratios = {
            "avg_minutes_to_door": ratio("micros_to_door", "timed_count")
            / MICROS_PER_MINUTE
        }
        return [
            upsert_totals(
                warehouse,
                DELIVERY_PUNCTUALITY,
                ["restaurant_id", "order_date"],
                deltas,
                ratios,
            ),
            Append(SEEN_ORDERS, new_orders),
            Replace(
                WAITING_DELIVERIES,
                joined_df.where(~has_order).select(*delivery_metrics.columns),
            ),
        ]

    return publish_batches(
        warehouse,
        DELIVERY_PUNCTUALITY,
        union_all([headers, delivery_metrics]),
        build_changes,
    )


def get_delivery_punctuality(warehouse: Warehouse) -> DataFrame:
    """Return delivered, failed and on-time counts and the average minutes from order to delivery."""
    return warehouse.read(DELIVERY_PUNCTUALITY).drop("timed_count", "micros_to_door")


def track_feedback(warehouse: Warehouse, reviews: DataFrame) -> DataStreamWriter:
    """Maintain rating totals per site. A newer version of a review retracts the previous version's contribution."""
    review_versions = reviews.select(
        "id",
        "updated_at",
        "order_id",
        F.when(is_valid_review(), F.col("rating")).alias("rating"),
        F.col("response").isNull().alias("is_unanswered"),
    )

    def compute_deltas(ratings: DataFrame, sign: int) -> DataFrame:
        metrics = {
            "total_reviews": F.lit(1),
            "stars": F.col("rating"),
            "satisfied_reviews": is_satisfied(),
            "negative_reviews": is_negative(),
            "unanswered_negative": is_negative() & F.col("is_unanswered"),
        }
        signed_metrics = (
            (metric.cast("long") * sign).alias(name) for name, metric in metrics.items()
        )
        return ratings.dropna(subset=["rating", "restaurant_id"]).select(
            "restaurant_id", *signed_metrics
        )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        order_sites = order_headers(
            get_parent_rows(batch_df, "order_id", warehouse.chain().orders)
        )
        stored_versions = lookup_stored_rows(
            warehouse,
            REVIEW_RATINGS,
            batch_df.join(order_sites, "order_id", "left"),
            batch_df.select("id"),
        )
        new_versions = materialize(
            newer_reviews(stored_versions, batch_df).join(
                order_sites, "order_id", "left"
            )
        )
        superseded_versions = stored_versions.join(
            new_versions.select("id"), "id", "left_semi"
        )
        deltas = compute_deltas(new_versions, 1).unionByName(
            compute_deltas(superseded_versions, -1)
        )
        ratios = {
            "avg_rating": ratio("stars", "total_reviews"),
            "satisfaction_rate": percent("satisfied_reviews", "total_reviews"),
        }
        return [
            upsert_totals(warehouse, SITE_FEEDBACK, ["restaurant_id"], deltas, ratios),
            Upsert(REVIEW_RATINGS, new_versions, ["id"]),
        ]

    return publish_batches(warehouse, SITE_FEEDBACK, review_versions, build_changes)


def get_site_feedback(warehouse: Warehouse) -> DataFrame:
    """Return rating metrics and unanswered negative review counts for each site with a valid review."""
    metric_columns = [
        "total_reviews",
        "avg_rating",
        "satisfaction_rate",
        "negative_reviews",
        "unanswered_negative",
    ]
    return (
        warehouse.read(SITE_FEEDBACK)
        .where(F.col("total_reviews") > 0)
        .select("restaurant_id", *metric_columns)
    )
