"""Operations dashboard datasets: order fulfilment, kitchen load, delivery delays and staffing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import documents
from platewise.functions.business import has_status, rating_aggregates
from platewise.functions.dates import (
    MICROS_PER_MINUTE,
    WEEKDAYS,
    micros_between,
    utc_date,
    utc_month,
)
from platewise.functions.numbers import zero_if_null, ratio
from platewise.operators.accounts import daily_sales
from platewise.operators.kitchen import prep_stats_per_order
from platewise.operators.running import SlicedWindow, exact_percentile, rank_values
from platewise.operators.versions import get_valid_reviews
from platewise.sources.chain import Chain, order_headers

# Delivery delay bands as (inclusive upper bound in minutes, label).
DELAY_BANDS = ((0, "on_time"), (10, "up_to_10"), (30, "up_to_30"))


def order_analytics(chain: Chain) -> DataFrame:
    """Return exactly one denormalized row per order, aggregating each child table before the join."""
    delivery_stats = chain.deliveries.groupBy("order_id").agg(
        F.count("*").alias("delivery_attempts"),
        F.min(F.when(has_status("delivered"), F.col("actual_delivery_time"))).alias(
            "delivered_at"
        ),
    )
    review_stats = (
        get_valid_reviews(chain.reviews)
        .groupBy("order_id")
        .agg(F.count("*").alias("review_count"), F.avg("rating").alias("avg_rating"))
    )
    return (
        chain.orders.withColumnRenamed("id", "order_id")
        .join(prep_stats_per_order(chain.order_items), "order_id", "left")
        .join(delivery_stats, "order_id", "left")
        .join(review_stats, "order_id", "left")
        .join(chain.site_names, "restaurant_id", "left")
        .select(
            "order_id",
            "restaurant_id",
            "restaurant_name",
            "customer_id",
            utc_date("order_time").alias("order_date"),
            "status",
            "total_amount",
            zero_if_null("line_count").alias("line_count"),
            (ratio("preparation_micros", "timed_lines") / MICROS_PER_MINUTE).alias(
                "avg_preparation_time"
            ),
            zero_if_null("delivery_attempts").alias("delivery_attempts"),
            "delivered_at",
            zero_if_null("review_count").alias("review_count"),
            "avg_rating",
        )
    )


def fulfilment_times(chain: Chain) -> DataFrame:
    """Compute the mean, exact median and exact p90 fulfilment time of delivered orders, in minutes.

    The 'kitchen' stage ends with the last completed line and the 'door' stage with the first
    successful delivery. Null and negative durations are excluded.
    """
    lines_by_order = chain.order_items.where(has_status("completed")).groupBy(
        "order_id"
    )
    deliveries_by_order = chain.deliveries.where(has_status("delivered")).groupBy(
        "order_id"
    )
    durations = (
        order_headers(chain.delivered_orders, "order_time")
        .join(
            lines_by_order.agg(F.max("updated_at").alias("kitchen")), "order_id", "left"
        )
        .join(
            deliveries_by_order.agg(F.min("actual_delivery_time").alias("door")),
            "order_id",
            "left",
        )
        .unpivot(
            ["restaurant_id", "order_time"], ["kitchen", "door"], "stage", "ended_at"
        )
        .withColumns(
            {
                "month": utc_month("order_time"),
                "micros": micros_between("order_time", "ended_at"),
            }
        )
        .where(F.col("micros") >= 0)
    )
    group_keys = ["restaurant_id", "month", "stage"]
    mean_micros = ratio(
        F.sum(F.col("micros").cast("double") * F.col("rows_equal")), F.sum("rows_equal")
    )
    return (
        rank_values(durations, group_keys, "micros")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows_equal").alias("order_count"),
            (mean_micros / MICROS_PER_MINUTE).alias("avg_minutes"),
            (exact_percentile("micros", 0.5) / MICROS_PER_MINUTE).alias(
                "median_minutes"
            ),
            (exact_percentile("micros", 0.9) / MICROS_PER_MINUTE).alias("p90_minutes"),
        )
    )


def kitchen_peak_load(chain: Chain) -> DataFrame:
    """Compare peak concurrent order lines in preparation with kitchen capacity, per site and day.

    Each line emits a +1 event when created and a -1 event when last updated. The load is the running
    sum of these events, which avoids a self-join on overlapping intervals.
    """
    load_deltas = (
        chain.order_items.where(F.col("updated_at") > F.col("created_at"))
        .join(order_headers(chain.orders), "order_id")
        .select(
            "restaurant_id",
            F.posexplode(F.array("updated_at", "created_at")).alias("starts", "moment"),
        )
        .groupBy("restaurant_id", "moment")
        .agg(
            F.sum("starts").alias("started"),
            F.sum(F.col("starts") * 2 - 1).alias("change"),
        )
    )
    load = F.col("load_before") + F.col("change")
    peaks = (
        SlicedWindow(load_deltas, ["restaurant_id"], ["moment"])
        .sums({"load_before": F.col("change")})
        .where(F.col("started") > 0)
        .groupBy(
            "restaurant_id",
            utc_date("moment").alias("operation_date"),
            load.alias("load"),
        )
        .agg(
            F.sum("started").alias("started"), F.min("moment").alias("first_reached_at")
        )
        .groupBy("restaurant_id", "operation_date")
        .agg(
            F.sum("started").alias("lines_started"),
            F.max("load").alias("peak_lines"),
            F.max_by("first_reached_at", "load").alias("peak_at"),
        )
    )
    capacities = F.array_compact("kitchens.capacity")
    capacity = F.aggregate(
        capacities, F.lit(None).cast("long"), lambda acc, x: F.zeroifnull(acc) + x
    )
    return peaks.join(
        chain.sites.select("restaurant_id", capacity.alias("capacity")), "restaurant_id"
    ).withColumn("peak_utilization", ratio("peak_lines", "capacity"))


def rating_by_delay(chain: Chain) -> DataFrame:
    """Aggregate ratings by site and the delay band of each order's first successful delivery."""
    delay_micros = micros_between("estimated_delivery_time", "actual_delivery_time")
    delays = (
        chain.deliveries.where(has_status("delivered") & delay_micros.isNotNull())
        .groupBy("order_id")
        .agg(
            F.min_by(delay_micros, F.struct("actual_delivery_time", "id")).alias(
                "delay"
            )
        )
    )
    delay_band = F.coalesce(
        F.when(F.col("delay").isNull(), "no_delivery"),
        *(
            F.when(F.col("delay") <= max_minutes * MICROS_PER_MINUTE, label)
            for max_minutes, label in DELAY_BANDS
        ),
        F.lit("over_30"),
    )
    return (
        get_valid_reviews(chain.reviews)
        .groupBy("order_id", "rating")
        .agg(F.count("*").alias("reviews"))
        .join(order_headers(chain.orders), "order_id")
        .join(delays, "order_id", "left")
        .groupBy("restaurant_id", delay_band.alias("delay_band"))
        .agg(
            F.sum("reviews").alias("review_count"), *rating_aggregates(F.col("reviews"))
        )
    )


def labour_productivity(chain: Chain) -> DataFrame:
    """Compare scheduled staff, hours and wages with average revenue for every site and weekday."""
    join_keys = ["restaurant_id", "weekday"]
    schedule = documents.parse_json_as(
        "schedule",
        documents.build_struct_ddl(
            *WEEKDAYS, dtype=documents.build_struct_ddl("hours")
        ),
    )
    weekday_hours = [
        documents.as_number(f"schedule.{day}.hours").alias(day) for day in WEEKDAYS
    ]
    shift_totals = (
        chain.staff.withColumn("schedule", schedule)
        .select("restaurant_id", "hourly_rate", *weekday_hours)
        .unpivot(["restaurant_id", "hourly_rate"], list(WEEKDAYS), "weekday", "hours")
        .where(F.col("hours") > 0)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("staff"),
            F.sum("hours").alias("hours"),
            F.sum(F.col("hours") * F.col("hourly_rate")).alias("wages"),
        )
    )
    weekday_revenue = (
        daily_sales(chain.delivered_orders)
        .groupBy(
            "restaurant_id",
            F.get(F.lit(list(WEEKDAYS)), F.weekday("order_date")).alias("weekday"),
        )
        .agg(ratio(F.sum("revenue"), F.count("*")).alias("avg_revenue"))
    )
    return (
        chain.sites.select(
            "restaurant_id", F.explode(F.lit(list(WEEKDAYS))).alias("weekday")
        )
        .join(shift_totals, join_keys, "left")
        .join(weekday_revenue, join_keys, "left")
        .select(
            *join_keys,
            zero_if_null("staff").alias("staff_count"),
            zero_if_null("hours", "double").alias("scheduled_hours"),
            zero_if_null("wages", "double").alias("scheduled_wages"),
            "avg_revenue",
            ratio("avg_revenue", "hours").alias("revenue_per_staff_hour"),
        )
    )
