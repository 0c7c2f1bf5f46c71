"""Run each model on a directory of Parquet tables, backtesting on the last weeks before the snapshot."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.dates import SNAPSHOT_TIME
from platewise.models import (
    customers,
    deliveries,
    forecasts,
    recommendations,
    reviews,
    themes,
)
from platewise.sources.chain import Chain

TODAY = SNAPSHOT_TIME.date()
MONTH_START = TODAY.replace(day=1)
A_WEEK_AGO = TODAY - timedelta(weeks=1)
TWO_WEEKS_AGO = TODAY - timedelta(weeks=2)


def forecast_site_sales(
    spark: SparkSession, data_dir: str, cutoff: date = TWO_WEEKS_AGO
) -> DataFrame:
    """Forecast two weeks of daily revenue per site."""
    return forecasts.forecast_site_sales(Chain.open(spark, data_dir), cutoff)


def forecast_hourly_demand(
    spark: SparkSession, data_dir: str, cutoff: date = A_WEEK_AGO
) -> DataFrame:
    """Forecast one week of hourly orders per site."""
    return forecasts.forecast_hourly_demand(Chain.open(spark, data_dir), cutoff)


def forecast_ingredient_demand(
    spark: SparkSession, data_dir: str, cutoff: date = A_WEEK_AGO
) -> DataFrame:
    """Forecast one week of usage per stock item."""
    return forecasts.forecast_ingredient_demand(Chain.open(spark, data_dir), cutoff)


def customer_clusters(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Cluster customers into five segments."""
    return customers.customer_clusters(Chain.open(spark, data_dir), today)


def predict_customer_return(
    spark: SparkSession, data_dir: str, cutoff: date = MONTH_START
) -> DataFrame:
    """Predict each customer's probability of ordering again within four weeks."""
    return customers.predict_customer_return(Chain.open(spark, data_dir), cutoff)


def predict_delivery_time(
    spark: SparkSession, data_dir: str, cutoff: date = MONTH_START
) -> DataFrame:
    """Predict each trip's duration in minutes from the features available at pickup."""
    return deliveries.predict_delivery_time(Chain.open(spark, data_dir), cutoff)


def recommend_dishes(
    spark: SparkSession, data_dir: str, cutoff: date = MONTH_START
) -> DataFrame:
    """Recommend three dishes per customer that they have not ordered before."""
    return recommendations.recommend_dishes(Chain.open(spark, data_dir), cutoff)


def review_sentiment(
    spark: SparkSession, data_dir: str, cutoff: date = MONTH_START
) -> DataFrame:
    """Predict the probability of customer satisfaction from each review's text."""
    return reviews.review_sentiment(Chain.open(spark, data_dir), cutoff)


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each site's review themes, ranked by their association with complaints."""
    return themes.review_themes(Chain.open(spark, data_dir))
