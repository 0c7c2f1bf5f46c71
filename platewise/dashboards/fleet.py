"""Delivery dashboard datasets: performance by distance and driver utilization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import arrived_on_time, has_status
from platewise.functions.dates import (
    explode_date_range,
    mean_minutes,
    micros_between,
    start_of_day,
    minutes_between,
    utc_date,
)
from platewise.functions.geo import distance_m, has_valid_coordinates
from platewise.functions.numbers import percent, ratio, sum_where
from platewise.operators.running import SlicedWindow
from platewise.operators.trips import trips_with_distance
from platewise.sources.chain import Chain

# Bands for the distance from site to delivery address, as (inclusive upper bound in km, label).
DISTANCE_BANDS = ((2, "up_to_2"), (5, "up_to_5"), (10, "up_to_10"))

# Driver activity is treated as unknown when the gap between location reports exceeds this limit.
MAX_REPORT_GAP_MINUTES = 180

# An implied speed above this limit between two reports indicates a location error, not real movement.
MAX_SPEED_KMH = 150


def delivery_reach(chain: Chain) -> DataFrame:
    """Aggregate completed and failed deliveries by site and distance band to show each site's effective range."""
    distance_band = F.coalesce(
        F.when(F.col("km").isNull(), "unknown"),
        *(F.when(F.col("km") <= max_km, label) for max_km, label in DISTANCE_BANDS),
        F.lit("over_10"),
    )
    is_delivered = has_status("delivered")
    return (
        trips_with_distance(
            chain, chain.deliveries.where(has_status("delivered", "failed"))
        )
        .where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", distance_band.alias("distance_band"))
        .agg(
            F.count_if(is_delivered).alias("delivered_count"),
            F.count_if(~is_delivered).alias("failed_count"),
            F.avg("km").alias("avg_km"),
            mean_minutes(
                F.when(
                    is_delivered, micros_between("pickup_time", "actual_delivery_time")
                )
            ).alias("avg_minutes"),
            percent(
                F.count_if(is_delivered & arrived_on_time()), F.count_if(is_delivered)
            ).alias("on_time_rate"),
        )
    )


def driver_activity(chain: Chain) -> DataFrame:
    """Compute available minutes, assigned minutes and distance in kilometres per driver and day.

    Each report's status is carried forward until the next report, and intervals that cross midnight are split
    across days. Long reporting gaps count as ``untracked_minutes``. Distance covered during those gaps, or at
    an implausible speed, counts as ``untracked_km``.
    """
    reports = chain.driver_locations.distinct()
    intervals = SlicedWindow(reports, ["driver_id"], ["reported_at"]).latest_before(
        {"before": F.struct("status", "location", "reported_at")}
    )
    start_time = F.coalesce("before.reported_at", "reported_at")
    end_time = F.col("reported_at")
    day = F.col("activity_date")
    interval_minutes = minutes_between(start_time, end_time)
    overlap_minutes = minutes_between(
        F.greatest(start_time, start_of_day(day)),
        F.least(end_time, start_of_day(F.date_add(day, 1))),
    )
    start_point = F.col("before.location")
    end_point = F.col("location")
    interval_km = F.when(
        has_valid_coordinates(start_point) & has_valid_coordinates(end_point),
        distance_m(start_point, end_point) / 1000,
    )
    prorated_km = interval_km * ratio(overlap_minutes, interval_minutes)
    is_tracked = interval_minutes <= MAX_REPORT_GAP_MINUTES
    is_valid_movement = is_tracked & (
        interval_km * 60 <= interval_minutes * MAX_SPEED_KMH
    )

    def sum_minutes_in_status(status: str) -> Column:
        return sum_where(
            is_tracked & (F.col("before.status") == status), overlap_minutes, "double"
        )

    return (
        intervals.withColumn(
            "activity_date",
            explode_date_range(utc_date(start_time), utc_date(end_time)),
        )
        .groupBy("driver_id", "activity_date")
        .agg(
            F.count_if(day == utc_date(end_time)).alias("reports"),
            sum_minutes_in_status("available").alias("available_minutes"),
            sum_minutes_in_status("assigned").alias("assigned_minutes"),
            sum_where(~is_tracked, overlap_minutes, "double").alias(
                "untracked_minutes"
            ),
            sum_where(is_valid_movement, prorated_km, "double").alias("distance_km"),
            sum_where(~is_valid_movement, prorated_km, "double").alias("untracked_km"),
        )
        .withColumn(
            "busy_percent",
            percent(
                "assigned_minutes",
                F.col("available_minutes") + F.col("assigned_minutes"),
            ),
        )
    )
