"""Sales, demand and ingredient forecasts from a smoothed weekly level and a seasonal profile.

There is one small model per site or stock item, and all are fitted at once by aggregation. The level
is an exponentially weighted mean of past weeks. The profile is the site's share of orders per weekday
or hour, shrunk towards the chain-wide profile when the site has few orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_literal,
    utc_date,
)
from platewise.functions.numbers import TOTAL_TYPE, zero_if_null
from platewise.operators.accounts import aggregate_sales
from platewise.operators.joins import join_on_groups
from platewise.operators.stock import ITEM_KEY, stock_items, units_used
from platewise.session import materialize
from platewise.sources.chain import Chain

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.8

# Strength of the chain-wide prior, as a pseudo-count of orders per weekday or hour.
PRIOR_ORDERS_PER_SLOT = 50


def forecast_site_sales(chain: Chain, cutoff: date, days: int = 14) -> DataFrame:
    """Forecast delivered revenue per site and day from ``cutoff``. The baseline repeats the last week."""
    forecast = _forecast_by_site(
        chain.delivered_orders, "revenue", cutoff, SECONDS_PER_DAY, days
    )
    return forecast.select(
        "restaurant_id",
        utc_date("starts_at").alias("forecast_date"),
        zero_if_null("actual", TOTAL_TYPE).alias("actual_revenue"),
        zero_if_null("baseline", TOTAL_TYPE).alias("baseline_revenue"),
        F.col("predicted").alias("predicted_revenue"),
    )


def forecast_hourly_demand(chain: Chain, cutoff: date, hours: int = 168) -> DataFrame:
    """Forecast orders of any status per site and hour from ``cutoff``. The baseline repeats the last week."""
    forecast = _forecast_by_site(
        chain.orders, "order_count", cutoff, SECONDS_PER_HOUR, hours
    )
    return forecast.select(
        "restaurant_id",
        F.col("starts_at").alias("hour_start"),
        zero_if_null("actual").alias("actual_orders"),
        zero_if_null("baseline").alias("baseline_orders"),
        F.col("predicted").alias("predicted_orders"),
    )


def forecast_ingredient_demand(chain: Chain, cutoff: date) -> DataFrame:
    """Forecast usage per stock item for the week from ``cutoff``. The baseline is the previous week's usage."""
    order_time = F.col("order_time")
    week = F.col("week")
    units = F.col("units")
    orders = chain.orders.where(
        order_time < timestamp_literal(cutoff + timedelta(weeks=1))
    )
    usage = (
        units_used(chain, orders, _step_index(cutoff, SECONDS_PER_WEEK).alias("week"))
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum(F.when(week == 0, units)).alias("actual"),
            F.sum(F.when(week == -1, units)).alias("baseline"),
            F.sum(units * _decay_weight(week)).alias("weighted"),
        )
    )
    site_ages = (
        orders.where(order_time < timestamp_literal(cutoff))
        .groupBy("restaurant_id")
        .agg((-F.min(_step_index(cutoff, SECONDS_PER_DAY)) / 7).alias("weeks_trading"))
    )
    return (
        join_on_groups(stock_items(chain), site_ages, ["restaurant_id"], "left")
        .join(usage, ITEM_KEY, "left")
        .select(
            *ITEM_KEY,
            zero_if_null("actual").alias("actual_units"),
            zero_if_null("baseline").alias("baseline_units"),
            _weighted_weekly_mean(F.col("weighted"), F.col("weeks_trading")).alias(
                "predicted_units"
            ),
        )
    )


def _forecast_by_site(
    orders: DataFrame, metric_col: str, cutoff: date, step_seconds: int, num_steps: int
) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``predicted`` values of an ``aggregate_sales`` metric per site and step.

    Steps are indexed from 0 at the cutoff, and a step's slot is its position within the week. Only the
    chain-wide profile, one value per slot, is collected to the driver.
    """
    num_slots = SECONDS_PER_WEEK // step_seconds
    step, value = F.col("step"), F.col(metric_col)
    orders_in_range = orders.where(
        F.col("order_time")
        < timestamp_literal(cutoff) + timedelta(seconds=num_steps * step_seconds)
    )
    series = materialize(
        aggregate_sales(
            orders_in_range,
            "restaurant_id",
            _step_index(cutoff, step_seconds).alias("step"),
        )
    )
    history = series.where(step < 0).withColumn("slot", F.pmod(step, num_slots))

    chain_counts = dict(history.groupBy("slot").agg(F.sum("order_count")).collect())
    chain_shares = F.lit(
        [
            chain_counts.get(slot, 0) / max(sum(chain_counts.values()), 1)
            for slot in range(num_slots)
        ]
    )

    site_slot_stats = history.groupBy("restaurant_id", "slot").agg(
        F.sum("order_count").alias("slot_orders"),
        F.sum(F.when(step >= -num_slots, value)).alias("baseline"),
    )
    site_stats = history.groupBy("restaurant_id").agg(
        _weighted_weekly_mean(
            F.sum(value * _decay_weight(F.floor(step / num_slots))),
            -F.min(step) / num_slots,
        ).alias("level"),
        F.sum("order_count").alias("site_orders"),
    )
    actuals = series.where(step >= 0).select(
        "restaurant_id", "step", value.alias("actual")
    )
    prior = PRIOR_ORDERS_PER_SLOT * num_slots
    share = (zero_if_null("slot_orders") + prior * F.get(chain_shares, "slot")) / (
        F.col("site_orders") + prior
    )
    return (
        site_stats.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(num_steps - 1)))
        )
        .withColumn("slot", F.pmod(step, num_slots))
        .join(site_slot_stats, ["restaurant_id", "slot"], "left")
        .join(actuals, ["restaurant_id", "step"], "left")
        .select(
            "restaurant_id",
            F.timestamp_seconds(
                F.unix_seconds(timestamp_literal(cutoff)) + step * step_seconds
            ).alias("starts_at"),
            "actual",
            "baseline",
            (F.col("level") * share).alias("predicted"),
        )
    )


def _step_index(cutoff: date, step_seconds: int) -> Column:
    """Return the order's time step index: 0 for the step starting at the cutoff, negative before it."""
    return F.floor(
        (F.unix_seconds("order_time") - F.unix_seconds(timestamp_literal(cutoff)))
        / step_seconds
    ).cast("int")


def _decay_weight(week: Column) -> Column:
    """Return 1 for the last week before the cutoff, decaying for earlier weeks and null for later ones."""
    return F.when(week < 0, F.pow(WEEKLY_DECAY, -1 - week))


def _weighted_weekly_mean(weighted_sum: Column, weeks_trading: Column) -> Column:
    """Return the weighted weekly mean since the site's first order, including later weeks with no orders."""
    full_weeks = F.floor(weeks_trading)
    oldest_weight = F.pow(WEEKLY_DECAY, full_weeks)
    total_weight = (1 - oldest_weight) / (1 - WEEKLY_DECAY) + oldest_weight * (
        weeks_trading - full_weeks
    )
    return F.greatest(weighted_sum / F.greatest(total_weight, F.lit(1 / 7)), F.lit(0.0))
