"""Metric deltas from baskets not yet written to the tables, for reports requested after those baskets.

Joining each report to all earlier baskets of its site would be quadratic for busy sites. Instead, each
site's metrics are tracked as a few running totals, one per combination of dates that a period can
distinguish, and each report reads the relevant totals as of its position in request order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.dates import utc_date
from platewise.functions.numbers import ratio
from platewise.operators import baskets, stock
from platewise.operators.joins import join_on_groups, union_all
from platewise.operators.running import SlicedWindow
from platewise.operators.versions import REQUEST_ORDER
from platewise.reports.periods import is_first_visit, is_in_period
from platewise.session import spool
from platewise.sources.chain import Chain

_VISIT_KEY = ["restaurant_id", "customer_id", "day"]
_TOTAL_KEY = ["restaurant_id", "day", "seen_on", "back_on"]


def pending_metrics(
    chain: Chain, accepted_baskets: DataFrame, reports: DataFrame
) -> DataFrame:
    """Sum the metrics of all preceding ``accepted_baskets`` for each ``request_id`` in ``reports``."""
    events = spool(
        union_all(
            [
                _order_metrics(chain, accepted_baskets),
                _stock_metrics(chain, accepted_baskets),
            ]
        )
    )
    metric_names = events.drop(*_TOTAL_KEY, *REQUEST_ORDER).columns
    lookups = join_on_groups(
        reports, events.select(*_TOTAL_KEY).distinct(), ["restaurant_id"]
    ).where(is_in_period())
    window = SlicedWindow(union_all([events, lookups]), _TOTAL_KEY, REQUEST_ORDER)
    running_totals = window.sums(
        {f"{name}_by_then": F.col(name) for name in metric_names}
    )

    metric_exprs = {name: F.col(f"{name}_by_then") for name in metric_names}
    is_only_visit = is_first_visit() & (
        F.col("back_on").isNull() | (F.col("back_on") > F.col("end_date"))
    )
    metric_exprs["visits"] = F.when(is_only_visit, metric_exprs["visits"])
    metric_exprs["revenue"] = F.when(
        metric_exprs["orders"] > 0, metric_exprs["revenue"]
    )
    report_totals = running_totals.where(F.col("start_date").isNotNull())
    return report_totals.groupBy("request_id").agg(
        *(F.sum(expr).alias(name) for name, expr in metric_exprs.items())
    )


def _order_metrics(chain: Chain, accepted_baskets: DataFrame) -> DataFrame:
    """Return order metrics per basket, plus one visit per site, customer and day that has no stored order.

    The visit is attributed to the customer's first basket that day. It adds a distinct customer to a
    period only if the period contains neither their previous visit nor their next stored visit.
    """
    orders = accepted_baskets.withColumn("day", utc_date("requested_at"))
    first_requests = orders.groupBy(*_VISIT_KEY).agg(
        F.min(F.struct(*REQUEST_ORDER)).alias("first")
    )
    stored = join_on_groups(
        chain.orders,
        orders.select("restaurant_id", "customer_id"),
        _VISIT_KEY[:2],
        "left_semi",
    )
    stored = stored.select(
        *_VISIT_KEY[:2], utc_date("order_time").alias("day")
    ).distinct()
    window_asc = Window.partitionBy(*_VISIT_KEY[:2]).orderBy("day")
    window_desc = Window.partitionBy(*_VISIT_KEY[:2]).orderBy(F.desc("day"))
    visits = (
        first_requests.join(
            stored.withColumn("stored_day", F.col("day")), _VISIT_KEY, "full"
        )
        .withColumns(
            {
                "seen_on": F.lag("day").over(window_asc),
                "back_on": F.min("stored_day").over(window_desc),
            }
        )
        .where(F.col("stored_day").isNull())
        .select(*_TOTAL_KEY, "first.*", F.lit(1).alias("visits"))
    )
    metrics = {
        "revenue": F.col("total_amount"),
        "orders": F.lit(1),
        "timed_lines": F.size("lines"),
        "preparation_micros": F.lit(0.0),
    }
    return union_all(
        [
            orders.withColumns(metrics).select(
                "restaurant_id", "day", *REQUEST_ORDER, *metrics
            ),
            visits,
        ]
    )


def _stock_metrics(chain: Chain, accepted_baskets: DataFrame) -> DataFrame:
    """Return each basket's change in stock fill ratio, plus a row per item it depletes to its reorder level."""
    consumption = spool(
        stock.consumption_per_request(chain, baskets.accepted_lines(accepted_baskets))
    )
    fill_deltas = (
        join_on_groups(
            consumption,
            stock.stock_items(chain).select(*stock.ITEM_KEY, "reorder_level"),
            stock.ITEM_KEY,
        )
        .groupBy("restaurant_id", *REQUEST_ORDER)
        .agg((-F.sum(ratio("units", "reorder_level"))).alias("fill"))
    )
    alerts = stock.low_stock_alerts(chain, consumption).withColumnRenamed(
        "alerted_at", "requested_at"
    )
    return union_all(
        [
            fill_deltas,
            alerts.select("restaurant_id", *REQUEST_ORDER, F.lit(1).alias("low_items")),
        ]
    )
