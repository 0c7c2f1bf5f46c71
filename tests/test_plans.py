"""Test that physical plans push filters down to the scans and reduce rows before shuffling."""

import re
from datetime import timedelta

import pytest

from platewise import Chain
from platewise.catalog import QUERIES
from platewise.reports import periods
from tests.building import YESTERDAY, offset_time
from tests.comparing import to_sorted_rows

VIEWS_AND_REPORTS = [
    name
    for name, query in QUERIES.items()
    if re.search("views|reports", query.__module__)
]


@pytest.fixture
def plan_of(capsys, settings):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def get_pushed_filters(plan: str, table: str) -> str:
    [scan] = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    return scan.partition("PushedFilters: ")[2]


@pytest.mark.parametrize(
    "name", [*VIEWS_AND_REPORTS, "price_baskets", "sales_breakdown", "nearest_drivers"]
)
def test_plan_has_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|EvalPython|InPandas|InArrow", plan
    )


def test_daily_revenue_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    scan = get_pushed_filters(
        plan_of(QUERIES["daily_revenue"](spark, sample_dir)), "food_orders"
    )
    assert "EqualTo(status,delivered)" in scan
    columns = set(re.findall(r"(\w+):\w", scan))
    assert columns == {
        "customer_id",
        "restaurant_id",
        "order_time",
        "status",
        "total_amount",
    }


def test_single_day_report_pushes_lower_bounds_to_fact_table_scans(
    spark, sample_dir, plan_of
):
    chain = Chain.open(spark, sample_dir)
    periods_df = chain.active_sites.selectExpr(
        "*",
        *(
            f"DATE '{YESTERDAY}' AS {date_col}"
            for date_col in ("start_date", "end_date")
        ),
    )
    plan = plan_of(periods.performance_reports(chain, periods_df))
    lower_bound_columns = {
        "food_orders": "order_time",
        "order_items": "order_id",
        "deliveries": "order_id",
        "reviews": "id",
        "expenses": "expense_date",
    }
    for table, column in lower_bound_columns.items():
        assert re.search(
            rf"/{table}\.parquet.*PushedFilters: .*GreaterThanOrEqual\({column},", plan
        ), table


def test_multi_year_periods_for_one_site_use_binned_range_join_and_stay_exact(
    spark, chain_of, plan_of
):
    orders = [(day, day * 7 % 45) for day in range(2500)]
    chain = chain_of(
        food_orders=[
            {"order_time": offset_time(days=-day), "customer_id": customer_id}
            for day, customer_id in orders
        ]
    )
    day_ranges = [
        (end + length, end) for end in range(0, 2500, 3) for length in (0, 40, 2300)
    ]
    period_rows = [
        (1, YESTERDAY - timedelta(start), YESTERDAY - timedelta(end))
        for start, end in day_ranges
    ]
    periods_df = spark.createDataFrame(
        period_rows, "restaurant_id long, start_date date, end_date date"
    )
    report_df = periods.report_section(chain, periods_df, periods.revenue_section)

    assert re.search(
        r"hashpartitioning\(restaurant_id#\w+, stretch#", plan_of(report_df)
    )
    orders_per_period = (orders[end : start + 1] for start, end in day_ranges)
    expected = [
        (*period, len(rows), len({customer_id for _, customer_id in rows}))
        for period, rows in zip(period_rows, orders_per_period)
    ]
    assert to_sorted_rows(
        report_df, *periods.PERIOD_KEY, "total_orders", "unique_customers"
    ) == sorted(expected)


def test_customer_rfm_scoring_has_no_join_or_shuffle(spark, sample_dir, plan_of):
    assert not re.findall(
        "Join|Exchange", plan_of(QUERIES["customer_rfm"](spark, sample_dir))
    )
