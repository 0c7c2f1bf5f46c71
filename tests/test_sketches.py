"""Test sketch-based estimates against exact results."""

import math

import pytest
from pyspark.sql import functions as F

from platewise import Chain
from platewise.catalog import QUERIES
from platewise.dashboards import sketches
from tests.building import NOON
from tests.comparing import to_sorted_rows, run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_approx_customer_counts_are_within_tolerance_at_every_grain(spark, folder):
    exact_sql = """
        SELECT ['site_month', 'site', 'month', 'total'][grouping(restaurant_id, month) + 1] AS grain,
               restaurant_id, month, count(*) AS order_count, count(DISTINCT customer_id) AS customers
        FROM (SELECT *, date_trunc('month', order_time)::DATE AS month FROM food_orders WHERE status = 'delivered')
        GROUP BY CUBE (restaurant_id, month)
    """
    estimates = to_sorted_rows(QUERIES["approx_unique_customers"](spark, folder))
    for (*group, estimate), (*exact_group, exact_count) in zip(
        estimates, to_sorted_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert group == exact_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_percentile_rank_error_is_within_one_percent(spark, folder):
    exact_sql = """
        SELECT restaurant_id, category,
               list_sort(list((epoch_us(line.updated_at) - epoch_us(line.created_at)) / 6e7)) AS minutes
        FROM order_items line JOIN menu_items dish ON dish.id = menu_item_id
        WHERE status = 'completed' AND line.created_at IS NOT NULL AND line.updated_at IS NOT NULL
        GROUP BY ALL
    """
    minutes_by_group = {
        (site, category): minutes
        for site, category, minutes in to_sorted_rows(run_sql(folder, exact_sql))
    }
    for site, category, count, *estimates in to_sorted_rows(
        QUERIES["approx_preparation_percentiles"](spark, folder)
    ):
        minutes = minutes_by_group.pop((site, category))
        assert count == len(minutes) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                minutes[max(min_rank, 1) - 1]
                <= estimate
                <= minutes[min(max_rank, count) - 1]
            )
    assert not minutes_by_group


def test_monthly_best_sellers_are_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT date_trunc('month', created_at)::DATE AS month, menu_item_id,
               (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_lines, count(*) AS lines
        FROM order_items WHERE status <> 'cancelled' AND created_at IS NOT NULL GROUP BY 1, 2
    """
    assert_best_sellers(
        to_sorted_rows(QUERIES["approx_best_sellers"](spark, folder)),
        to_sorted_rows(run_sql(folder, exact_sql)),
    )


def test_best_sellers_are_found_when_cardinality_far_exceeds_sketch_capacity(spark):
    uniform_sample = F.pmod(F.hash("id"), 10**6) / 10**6
    line_items_df = spark.range(2_000_000, numPartitions=16).select(
        F.floor(F.pow(10**7, uniform_sample)).cast("string").alias("menu_item_id"),
        F.lit("completed").alias("status"),
        F.lit(NOON).alias("created_at"),
    )
    counts = to_sorted_rows(
        line_items_df.groupBy("menu_item_id").count().where("count > 500")
    )
    exact_rows = [
        (NOON.date().replace(day=1), dish, 2_000_000, count) for dish, count in counts
    ]
    assert_best_sellers(
        to_sorted_rows(sketches.best_sellers(Chain(spark, lambda _: line_items_df))),
        exact_rows,
    )


def assert_best_sellers(approx_rows: list[tuple], exact_rows: list[tuple]) -> None:
    estimates = {row[:3]: row[3] for row in approx_rows}
    assert 0 < len(estimates) == len(approx_rows)
    for month, dish, month_total, exact_count in exact_rows:
        estimate = estimates.pop((month, dish, month_total), None)
        if estimate is None:
            assert exact_count < 0.001 * month_total
        else:
            assert abs(estimate - exact_count) <= 0.0005 * month_total <= exact_count
    assert not estimates
