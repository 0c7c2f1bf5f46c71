"""Kitchen preparation statistics, aggregated to one row per order before joining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import has_status, preparation_micros
from platewise.functions.dates import MICROS_PER_MINUTE
from platewise.functions.numbers import ratio
from platewise.sources.chain import order_headers


def prep_stats_per_order(order_lines: DataFrame) -> DataFrame:
    """Return the total, completed and timed line counts and the total preparation time per ``order_id``.

    Durations are summed as doubles because a large site's total in microseconds would overflow a bigint.
    """
    prep_micros = preparation_micros().cast("double")
    return order_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(has_status("completed")).alias("completed_lines"),
        F.count(prep_micros).alias("timed_lines"),
        F.sum(prep_micros).alias("preparation_micros"),
    )


def orders_with_prep_stats(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Join orders to ``prep_stats_per_order`` on ``order_id``, dropping orders without lines."""
    return order_headers(orders, "customer_id", "order_time", "total_amount").join(
        prep_stats_per_order(order_lines), "order_id"
    )


def mean_preparation_minutes() -> Column:
    """Aggregate ``prep_stats_per_order`` rows, or their rollups, into the mean preparation minutes per timed line."""
    return ratio(F.sum("preparation_micros"), F.sum("timed_lines")) / MICROS_PER_MINUTE
