"""Entry points that build each dashboard dataset from a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise.dashboards import (
    combinations,
    customers,
    executive,
    fleet,
    menu,
    orders,
    sales,
    sketches,
    stock,
)
from platewise.functions.dates import SNAPSHOT_TIME
from platewise.sources.chain import Chain

TODAY = SNAPSHOT_TIME.date()


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide KPIs per month."""
    return executive.executive_summary(Chain.open(spark, data_dir))


def site_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each site against sites of the same type and cuisine, per month."""
    return executive.site_peer_benchmark(Chain.open(spark, data_dir))


def sales_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per quarter-degree grid cell."""
    return executive.sales_by_area(Chain.open(spark, data_dir))


def site_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's local market share."""
    return executive.site_market_areas(Chain.open(spark, data_dir))


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line revenue by month, site and category, with subtotals."""
    return sales.sales_breakdown(Chain.open(spark, data_dir))


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by revenue per month."""
    return sales.top_sites(Chain.open(spark, data_dir))


def top_dishes_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five dishes by revenue per site."""
    return sales.top_dishes_per_site(Chain.open(spark, data_dir))


def top_hours_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hours of the day by revenue per site."""
    return sales.top_hours_per_site(Chain.open(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling 7-day and month-to-date totals."""
    return sales.revenue_trend(Chain.open(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with unusually high or low revenue per site."""
    return sales.revenue_anomalies(Chain.open(spark, data_dir))


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preparation and delivery time percentiles per site and month."""
    return orders.fulfilment_times(Chain.open(spark, data_dir))


def kitchen_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak kitchen load per site and day."""
    return orders.kitchen_peak_load(Chain.open(spark, data_dir))


def rating_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating metrics per site and delivery delay band."""
    return orders.rating_by_delay(Chain.open(spark, data_dir))


def labour_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled hours and wages with sales per site and weekday."""
    return orders.labour_productivity(Chain.open(spark, data_dir))


def delivery_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery counts and on-time performance by site and distance."""
    return fleet.delivery_reach(Chain.open(spark, data_dir))


def driver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return waiting time, working time and distance per driver and day."""
    return fleet.driver_activity(Chain.open(spark, data_dir))


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and cost per stock item and week."""
    return stock.ingredient_usage(Chain.open(spark, data_dir))


def stock_cover(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return days of cover and expected waste per stock item."""
    return stock.stock_cover(Chain.open(spark, data_dir), today)


def supplier_exposure(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return stock value, expired value and reorders due per supplier."""
    return stock.supplier_exposure(Chain.open(spark, data_dir), today)


def dish_availability(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return how many portions of each dish can be made from current stock."""
    return stock.dish_availability(Chain.open(spark, data_dir), today)


def menu_engineering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dish by popularity and profitability."""
    return menu.menu_engineering(Chain.open(spark, data_dir))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each dish."""
    return menu.price_sensitivity(Chain.open(spark, data_dir))


def dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dish pairs that co-occur in at least five baskets at a site."""
    return combinations.dish_pairs(Chain.open(spark, data_dir))


def frequent_dish_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of three or more dishes as candidates for set menus."""
    return combinations.frequent_dish_sets(Chain.open(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per customer."""
    return customers.customer_rfm(Chain.open(spark, data_dir), today)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each weekly cohort of new customers."""
    return customers.cohort_retention(Chain.open(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions between spend segments per month."""
    return customers.segment_migration(Chain.open(spark, data_dir))


def allergen_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that contain one of the customer's allergens."""
    return customers.allergen_conflicts(Chain.open(spark, data_dir))


def sales_by_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and purchases by home city and diet."""
    return customers.sales_by_customer_profile(Chain.open(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person, with their total spend across linked accounts."""
    return customers.linked_customer_accounts(Chain.open(spark, data_dir))


def approx_preparation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate preparation time percentiles per site and category."""
    return sketches.preparation_percentiles(Chain.open(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most ordered dishes, with approximate counts."""
    return sketches.best_sellers(Chain.open(spark, data_dir))
