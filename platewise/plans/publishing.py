"""Jobs that publish the dashboard tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.dashboards import sketches
from platewise.dashboards.finance import financial_metrics
from platewise.dashboards.orders import order_analytics
from platewise.functions.business import has_status
from platewise.functions.dates import utc_date
from platewise.functions.numbers import WIDE_TOTAL_TYPE, zero_if_null, total
from platewise.operators.accounts import with_daily_growth
from platewise.operators.joins import union_all
from platewise.operators.kitchen import orders_with_prep_stats
from platewise.session import materialize
from platewise.sources.chain import Chain
from platewise.sources.warehouse import Append, SetCounter, Replace, Upsert, Warehouse
from platewise.views import operations, sales

ORDER_ANALYTICS = "order_analytics"
FINANCIAL_METRICS = "financial_metrics"
CUSTOMER_SKETCHES = "customer_sketches"
RUNNING_DAILY_REVENUE = "running_daily_revenue"
COUNTED_VISITS = "counted_visits"

# The column summed as each view's control total, used to sanity-check a refresh.
CONTROL_COLUMNS = {
    "daily_revenue": "total_revenue",
    "kitchen_performance": "total_orders",
    "menu_performance": "total_profit",
    "customer_insights": "total_spent",
    "delivery_performance": "total_deliveries",
    "inventory_analysis": "current_quantity",
    "staff_performance": "orders_handled",
    "feedback_analysis": "total_reviews",
    "financial_performance": "net_profit",
    "peak_hours_analysis": "total_revenue",
}

_SITE_DAY_KEY = ["restaurant_id", "order_date"]
_VISIT_KEY = [*_SITE_DAY_KEY, "customer_id"]


def refresh_views(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Recompute the ten views from one snapshot and replace them atomically. Runs hourly.

    Readers see the previous versions until every view is written. Returns the row count and
    the control total of each published view.
    """
    chain = warehouse.chain()
    warehouse.publish(
        lambda: _build_kitchen_views(chain),
        Replace("menu_performance", sales.menu_performance(chain)),
        Replace("daily_revenue", sales.daily_revenue(chain)),
        Replace("customer_insights", sales.customer_insights(chain, as_of)),
        Replace("delivery_performance", operations.delivery_performance(chain)),
        Replace("feedback_analysis", operations.feedback_analysis(chain)),
        Replace("financial_performance", sales.financial_performance(chain)),
        Replace("inventory_analysis", operations.inventory_analysis(chain, as_of)),
    )
    return union_all(
        warehouse.read(view).agg(
            F.lit(view).alias("view_name"),
            F.count("*").alias("row_count"),
            zero_if_null(F.sum(control_column), WIDE_TOTAL_TYPE).alias("control_total"),
        )
        for view, control_column in CONTROL_COLUMNS.items()
    )


def publish_order_analytics(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the denormalized table used by managers, with one row per order."""
    warehouse.publish(Replace(ORDER_ANALYTICS, order_analytics(warehouse.chain())))
    return warehouse.read(ORDER_ANALYTICS)


def publish_financial_metrics(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the financial metrics table used by analysts, aggregated by site and month."""
    warehouse.publish(Replace(FINANCIAL_METRICS, financial_metrics(warehouse.chain())))
    return warehouse.read(FINANCIAL_METRICS)


def publish_customer_sketches(warehouse: Warehouse) -> DataFrame:
    """Overwrite the customer sketches per site and month, and return the estimated distinct counts."""
    warehouse.publish(
        Replace(CUSTOMER_SKETCHES, sketches.customer_sketches(warehouse.chain()))
    )
    return sketches.unique_customers(warehouse.read(CUSTOMER_SKETCHES))


def add_revenue_load(
    warehouse: Warehouse, load_name: str, orders: DataFrame
) -> DataFrame:
    """Incrementally update the running daily revenue with newly arrived orders, and return it.

    Earlier orders are not reread. Each order must belong to exactly one load, and a ``load_name`` that was
    already processed is skipped. A late-arriving order updates its own day and the next trading day's growth;
    only affected rows are written. Distinct customer counts stay exact by tracking the visits already counted.
    """
    load_marker = f"revenue load {load_name}"
    if load_marker in warehouse.marks:
        return warehouse.read(RUNNING_DAILY_REVENUE)

    order_date = utc_date("order_time")
    visits = materialize(
        orders.where(has_status("delivered"))
        .join(warehouse.chain().site_names, "restaurant_id", "left_semi")
        .groupBy("restaurant_id", order_date.alias("order_date"), "customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            total("total_amount").alias("total_revenue"),
            F.count_if(utc_date("created_at") > order_date).alias("late_orders"),
        )
    )
    new_visits = warehouse.missing_from(
        COUNTED_VISITS, visits.select(*_VISIT_KEY), _VISIT_KEY
    )
    partial_aggs = [
        visits.withColumn("is_changed", F.lit(True)),
        new_visits.withColumn("unique_customers", F.lit(1)),
    ]
    if warehouse.has(RUNNING_DAILY_REVENUE):
        affected_sites = visits.select("restaurant_id").distinct()
        partial_aggs.append(
            warehouse.read(RUNNING_DAILY_REVENUE).join(
                affected_sites, "restaurant_id", "left_semi"
            )
        )
    warehouse.publish(
        Upsert(
            RUNNING_DAILY_REVENUE,
            _recompute_changed_days(union_all(partial_aggs)),
            _SITE_DAY_KEY,
        ),
        Append(COUNTED_VISITS, new_visits),
        SetCounter(load_marker, warehouse.release + 1),
    )
    return warehouse.read(RUNNING_DAILY_REVENUE)


def _build_kitchen_views(chain: Chain) -> list[Replace]:
    """Build the three views that share one materialized join of the two largest tables, orders and lines."""
    prep_stats = materialize(orders_with_prep_stats(chain.orders, chain.order_items))
    return [
        Replace(
            "kitchen_performance", operations.kitchen_performance(chain, prep_stats)
        ),
        Replace("staff_performance", operations.staff_performance(chain, prep_stats)),
        Replace("peak_hours_analysis", sales.peak_hours_analysis(chain, prep_stats)),
    ]


def _recompute_changed_days(partial_aggs: DataFrame) -> DataFrame:
    """Recompute totals and growth for each day flagged ``is_changed`` and for the next trading day."""
    daily_totals = partial_aggs.groupBy(*_SITE_DAY_KEY).agg(
        F.sum("total_orders").alias("total_orders"),
        total("total_revenue").alias("total_revenue"),
        F.sum("unique_customers").alias("unique_customers"),
        F.sum("late_orders").alias("late_orders"),
        F.bool_or("is_changed").alias("is_changed"),
    )
    previous_day_changed = F.lag("is_changed").over(
        Window.partitionBy("restaurant_id").orderBy("order_date")
    )
    return (
        with_daily_growth(daily_totals)
        .withColumn("is_changed", F.col("is_changed") | previous_day_changed)
        .where("is_changed")
        .drop("is_changed")
    )
