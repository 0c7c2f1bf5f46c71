"""Registry of the library's directory-level queries and streaming jobs, keyed by name."""

from __future__ import annotations

from inspect import getmembers, isfunction

from platewise.dashboards import queries as dashboards
from platewise.models import queries as models
from platewise.plans import queries as plans
from platewise.quality import queries as quality
from platewise.reports import queries as reports
from platewise.streaming import monitors, requests
from platewise.streaming import queries as streaming
from platewise.views import queries as views

# Each query function takes ``(spark, data_dir)``.
QUERIES = {
    name: function
    for module in (views, reports, plans, quality, dashboards, streaming, models)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each stream name to its builder function and source tables.
STREAMS = {
    "order-intake": (requests.take_orders, "requests"),
    "order-status": (requests.track_statuses, "requests"),
    "low-stock-alerts": (requests.watch_stock, "requests"),
    "customer-updates": (requests.merge_customer_updates, "requests"),
    "hourly-sales": (monitors.track_hourly_sales, "food_orders"),
    "driver-positions": (monitors.track_driver_positions, "driver_locations"),
    "delivery-punctuality": (monitors.track_punctuality, "food_orders", "deliveries"),
    "feedback": (monitors.track_feedback, "reviews"),
}
