"""Delivery time prediction from distance, hour of day and driver."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import has_status
from platewise.functions.dates import timestamp_literal, minutes_between, utc_hour
from platewise.operators.dispatch import DELIVERY_ESTIMATE_MINUTES
from platewise.operators.joins import join_on_groups
from platewise.operators.trips import trips_with_distance
from platewise.session import materialize
from platewise.sources.chain import Chain

# Cauchy scale, in median absolute residuals. A residual this large gets weight 0.5, and larger ones get less.
HALF_WEIGHT_ERRORS = 4
REWEIGHTING_ITERATIONS = 2

# Pseudo-count of trips that shrinks each driver's pace factor towards 1.
PRIOR_TRIPS = 3


def predict_delivery_time(chain: Chain, cutoff: date) -> DataFrame:
    """Return predicted and actual minutes for completed trips picked up on or after ``cutoff``.

    A regression estimates the expected duration, with a minutes-per-kilometre slope for each hour of day.
    It uses Cauchy loss for robustness to outliers, such as a trip closed late or a wrong address. A
    per-driver factor then corrects for drivers who are consistently faster or slower.
    """
    trips = materialize(_completed_trips(chain))
    is_train = F.col("pickup_time") < timestamp_literal(cutoff)
    train_df = trips.where(is_train)
    test_df = trips.where(~is_train)
    expected_minutes = F.greatest(_fit_expected_minutes(train_df), F.lit(1.0))

    log_ratio = F.log(F.greatest("actual_minutes", F.lit(1.0)) / expected_minutes)
    driver_factors = (
        train_df.dropna(subset="driver_id")
        .groupBy("driver_id")
        .agg(F.exp(F.sum(log_ratio) / (F.count("*") + PRIOR_TRIPS)).alias("pace"))
    )
    return join_on_groups(test_df, driver_factors, ["driver_id"], "left").select(
        "delivery_id",
        "actual_minutes",
        (expected_minutes * F.coalesce("pace", F.lit(1.0))).alias("predicted_minutes"),
    )


def _completed_trips(chain: Chain) -> DataFrame:
    is_completed = has_status("delivered") & (
        F.col("actual_delivery_time") >= F.col("pickup_time")
    )
    return trips_with_distance(chain, chain.deliveries.where(is_completed)).select(
        F.col("id").alias("delivery_id"),
        "driver_id",
        "pickup_time",
        utc_hour("pickup_time").alias("hour"),
        "km",
        minutes_between("pickup_time", "actual_delivery_time").alias("actual_minutes"),
    )


def _fit_expected_minutes(trips: DataFrame) -> Column:
    """Fit trip duration by iteratively reweighted least squares, initialized from the median pace.

    The returned expression falls back to the median duration when the distance is null or the
    prediction exceeds the longest observed duration.
    """
    km = F.col("km")
    hour = F.col("hour")
    minutes = F.col("actual_minutes")
    medians = (
        F.percentile_approx(value, 0.5)
        for value in (minutes, F.try_divide(minutes, km))
    )
    median_minutes, median_pace, max_minutes, distance_count = trips.agg(
        *medians, F.max(minutes), F.count(km)
    ).first()
    fallback = F.lit(
        float(DELIVERY_ESTIMATE_MINUTES) if median_minutes is None else median_minutes
    )
    if distance_count < 2:
        return fallback

    km_by_hour = (F.when(hour == h, km).otherwise(0.0) for h in range(24))
    train_df = trips.dropna(subset="km").withColumn(
        "features", array_to_vector(F.array(km, *km_by_hour))
    )
    estimator = LinearRegression(
        labelCol="actual_minutes",
        weightCol="weight",
        solver="normal",
        regParam=0.1,
        standardization=False,
    )
    prediction = km * (median_pace or 0.0)
    for _ in range(REWEIGHTING_ITERATIONS):
        abs_residual = F.abs(minutes - prediction)
        scale = HALF_WEIGHT_ERRORS * (
            train_df.agg(F.percentile_approx(abs_residual, 0.5)).first()[0] or 1.0
        )
        model = estimator.fit(
            train_df.withColumn("weight", 1 / (1 + (abs_residual / scale) ** 2))
        )
        base_pace, *hourly_adjustments = model.coefficients.toArray().tolist()
        prediction = model.intercept + km * (
            base_pace + F.get(F.lit(hourly_adjustments), hour)
        )
    return F.when(prediction <= max_minutes, prediction).otherwise(fallback)
