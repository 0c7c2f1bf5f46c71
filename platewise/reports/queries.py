"""Entry points that run each report on a directory of Parquet tables, for the keys in its ``requests`` table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.reports import days, periods
from platewise.sources.chain import Chain


def revenue_for_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each requested site and day."""
    chain = Chain.open(spark, data_dir)
    return days.revenue_for_days(chain, days.requested_days(chain.requests, "revenue"))


def staff_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the efficiency score for each requested employee and day."""
    chain = Chain.open(spark, data_dir)
    return days.staff_efficiency(chain, days.requested_shifts(chain.requests))


def period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and the distinct customer count for each requested period."""
    return _report_requested_periods(
        Chain.open(spark, data_dir), periods.revenue_section
    )


def period_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and satisfaction rate for each requested period."""
    return _report_requested_periods(
        Chain.open(spark, data_dir), periods.satisfaction_section
    )


def period_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average preparation time and on-time delivery rate for each requested period."""
    return _report_requested_periods(
        Chain.open(spark, data_dir), periods.operations_section
    )


def stock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock levels for the site of each requested period."""
    return _report_requested_periods(Chain.open(spark, data_dir), periods.stock_section)


def period_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense totals for each requested period."""
    return _report_requested_periods(
        Chain.open(spark, data_dir), periods.expense_section
    )


def _report_requested_periods(
    chain: Chain, build_section: Callable[..., periods.Section]
) -> DataFrame:
    return periods.report_section(
        chain, periods.requested_periods(chain.requests), build_section
    )
