"""Find the nearest drivers to each site and assign drivers to orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions import documents
from platewise.functions.geo import has_valid_coordinates
from platewise.operators.matching import match_in_order
from platewise.operators.proximity import find_nearest
from platewise.operators.running import SlicedWindow
from platewise.operators.versions import (
    REQUEST_ORDER,
    driver_states,
    is_available_driver,
    get_requests_by_kind,
)
from platewise.session import materialize
from platewise.sources.chain import Chain, order_headers
from platewise.sources.schema import DELIVERIES

DELIVERY_ESTIMATE_MINUTES = 30


def nearest_drivers(chain: Chain, count: int = 1) -> DataFrame:
    """Return the ``count`` nearest available drivers for each site. A driver may appear for multiple sites."""
    available = driver_states(chain.driver_locations).where(is_available_driver())
    return find_nearest(
        chain.sites, "restaurant_id", available, "driver_id", count
    ).withColumnRenamed("rank", "driver_rank")


def dispatch_requests(requests: DataFrame) -> DataFrame:
    return get_requests_by_kind(requests, "dispatch", "order_id", "payload")


def assign_drivers(
    chain: Chain, requests: DataFrame, driver_states: DataFrame
) -> DataFrame:
    """Return each request with its ``outcome`` and, if assigned, its queue position (``turn``), driver, distance and times.

    Requests are processed chronologically, and each is assigned the available driver nearest its order's
    site. Order status is ignored, and a second request for the same order is assigned another driver.
    """
    with_sites = requests.join(
        order_headers(chain.food_orders), "order_id", "left"
    ).join(chain.sites.select("restaurant_id", "location"), "restaurant_id", "left")
    has_site = has_valid_coordinates("location")
    queued = SlicedWindow(with_sites, [], REQUEST_ORDER).sums(
        {"turn": has_site.cast("long")}
    )
    queued = materialize(queued.withColumn("turn", F.when(has_site, F.col("turn"))))
    matches = match_in_order(
        queued.where(has_site), driver_states.where(is_available_driver())
    )

    has_driver = F.col("driver_id").isNotNull()
    pickup_time = F.when(has_driver, F.col("requested_at"))
    return queued.join(matches, "turn", "left").select(
        *requests.columns,
        F.when(has_driver, "assigned")
        .when(has_site, "no_driver")
        .otherwise("unknown_order")
        .alias("outcome"),
        "turn",
        "driver_id",
        "distance_m",
        pickup_time.alias("pickup_time"),
        (pickup_time + F.make_dt_interval(mins=F.lit(DELIVERY_ESTIMATE_MINUTES))).alias(
            "estimated_delivery_time"
        ),
    )


def is_assigned() -> Column:
    return F.col("outcome") == "assigned"


def build_deliveries(assignments: DataFrame, last_delivery_id: int) -> DataFrame:
    """Build ``deliveries`` rows, using the location and instructions in each request's payload as the address."""
    address = documents.parse_json_as(
        "payload",
        documents.build_struct_ddl("location", "instructions", dtype="string"),
    )
    return DELIVERIES.rows_from(
        assignments.where(is_assigned()).withColumn("address", address),
        id=F.col("turn") + (last_delivery_id + 1),
        order_id="order_id",
        driver_id="driver_id",
        status=F.lit("assigned"),
        pickup_time="pickup_time",
        estimated_delivery_time="estimated_delivery_time",
        delivery_address=documents.to_json("address.location", "address.instructions"),
        created_at="requested_at",
        updated_at="requested_at",
    )


def mark_drivers_assigned(
    driver_states: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the driver states with each booked driver's status set to 'assigned'.

    A booking is treated as a report timestamped at pickup, and always later than the report it replaces,
    so a late-arriving older location report cannot overwrite it.
    """
    bookings = assignments.where(is_assigned()).select("driver_id", "pickup_time")
    is_booked = F.col("pickup_time").isNotNull()
    booked_at = F.greatest(
        "pickup_time", F.timestamp_micros(F.unix_micros("reported_at") + 1)
    )
    return (
        driver_states.join(bookings, "driver_id", "left")
        .withColumn("status", F.when(is_booked, "assigned").otherwise(F.col("status")))
        .withColumn(
            "reported_at", F.when(is_booked, booked_at).otherwise(F.col("reported_at"))
        )
        .select(*driver_states.columns)
    )
