"""Test the daily and date-range reports."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from platewise.plans.queries import performance_report
from platewise.reports import days, periods
from tests.building import YESTERDAY, offset_time
from tests.comparing import STATEMENTS, to_sorted_rows, run_sql

ONE_DAY_REPORT_REQUEST = {
    "kind": "report",
    "restaurant_id": 1,
    "start_date": YESTERDAY,
    "end_date": YESTERDAY,
}


def measures(chain, section) -> list[tuple]:
    section_df = periods.report_section(
        chain, periods.requested_periods(chain.requests), section
    )
    return [row[len(periods.PERIOD_KEY) :] for row in to_sorted_rows(section_df)]


def test_mean_order_value_rounds_half_away_from_zero_and_is_zero_without_orders(
    chain_of,
):
    amounts = {1: ["10.00", "10.01"], 2: ["-10.00", "-10.01"]}
    chain = chain_of(
        food_orders=[
            {"restaurant_id": site, "total_amount": amount}
            for site in amounts
            for amount in amounts[site]
        ],
        requests=[
            {"kind": "revenue", "restaurant_id": site, "start_date": YESTERDAY}
            for site in (1, 1, 2, 3, None)
        ],
    )
    revenue_df = days.revenue_for_days(
        chain, days.requested_days(chain.requests, "revenue")
    )
    assert to_sorted_rows(revenue_df.drop("business_date")) == [
        (1, Decimal("20.01"), 2, Decimal("10.01")),
        (2, Decimal("-20.01"), 2, Decimal("-10.01")),
        (3, 0, 0, 0),
    ]


def test_efficiency_is_scored_on_the_unrounded_mean(chain_of):
    chain = chain_of(
        restaurants=[{}, {}, {}],
        staff=[{"restaurant_id": site} for site in (1, 2, 3)],
        food_orders=[
            {"restaurant_id": site, "order_time": offset_time(days=-5)}
            for site in (1, 2)
        ],
        order_items=[
            {"order_id": 1, "updated_at": offset_time(15)},
            {"order_id": 2, "updated_at": offset_time(15.004)},
        ],
        requests=[
            {"kind": "efficiency", "staff_id": staff_id, "start_date": YESTERDAY}
            for staff_id in (1, 2, 3, 4)
        ],
    )
    scores_df = days.staff_efficiency(chain, days.requested_shifts(chain.requests))
    assert to_sorted_rows(scores_df.drop("work_date")) == [
        (1, 1, 15, 5),
        (2, 1, 15, 4),
        (3, 0, None, 1),
        (4, 0, None, 1),
    ]


def test_overlapping_and_reversed_periods_count_distinct_customers_independently(
    chain_of,
):
    orders = [
        (1, 0, "delivered"),
        (1, 2, "cancelled"),
        (1, 2, "pending"),
        (2, 1, "delivered"),
        (1, 4, "delivered"),
    ]
    day_ranges = [(0, 4), (1, 2), (2, 4), (3, 3), (4, 0)]
    chain = chain_of(
        food_orders=[
            {
                "customer_id": customer_id,
                "order_time": offset_time(days=day),
                "status": status,
            }
            for customer_id, day, status in orders
        ],
        requests=[
            {
                **ONE_DAY_REPORT_REQUEST,
                "start_date": YESTERDAY + timedelta(start),
                "end_date": YESTERDAY + timedelta(end),
            }
            for start, end in day_ranges
        ],
    )
    assert measures(chain, periods.revenue_section) == [
        (50, 5, 2, 10.0),
        (30, 3, 2, 10.0),
        (30, 3, 1, 10.0),
        (None, 0, 0, None),
        (None, 0, 0, None),
    ]


def test_review_is_excluded_when_latest_version_is_outside_period(chain_of):
    chain = chain_of(
        food_orders=[{"order_time": offset_time(days=-40)}],
        reviews=[
            {"rating": 1},
            {
                "id": 1,
                "review_date": offset_time(days=9),
                "updated_at": offset_time(days=9),
            },
            {"rating": 4},
        ],
        requests=[ONE_DAY_REPORT_REQUEST],
    )
    assert measures(chain, periods.satisfaction_section) == [(4.0, 100.0)]


def test_order_items_are_weighted_by_delivery_attempt_count(chain_of):
    delivery_times = {
        "estimated_delivery_time": offset_time(30),
        "actual_delivery_time": offset_time(30),
    }
    chain = chain_of(
        food_orders=[{}, {}, {}],
        order_items=[
            {"order_id": 1, "updated_at": offset_time(10)},
            {"order_id": 2, "updated_at": offset_time(40)},
        ],
        deliveries=[
            {"status": "failed", **delivery_times},
            delivery_times,
            {"order_id": 3, **delivery_times},
        ],
        requests=[ONE_DAY_REPORT_REQUEST],
    )
    assert measures(chain, periods.operations_section) == [(20.0, 50.0)]


def test_stock_health_ignores_date_range_and_skips_zero_reorder_levels(chain_of):
    stock = [
        {"quantity": quantity, "reorder_level": level}
        for quantity, level in ((5, 10), (30, 20), (0, 0))
    ]
    chain = chain_of(
        inventory_items=stock,
        requests=[{**ONE_DAY_REPORT_REQUEST, "end_date": date(1999, 1, 1)}],
    )
    assert measures(chain, periods.stock_section) == [(2, 100.0)]


def test_missing_expense_category_is_zero_unless_period_has_no_expenses(chain_of):
    chain = chain_of(
        expenses=[{"category": "Staff"}],
        requests=[
            ONE_DAY_REPORT_REQUEST,
            {**ONE_DAY_REPORT_REQUEST, "restaurant_id": 2},
        ],
    )
    assert measures(chain, periods.expense_section) == [(10, 0, 0), (None, None, None)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_stored_reports_include_all_measures_and_preserve_nulls(spark, request, folder):
    folder = request.getfixturevalue(folder)
    reports = performance_report(spark, folder).toArrow().to_pylist()
    expected_by_period = {
        tuple(row.pop(name) for name in periods.PERIOD_KEY): row
        for row in run_sql(folder, STATEMENTS["period_measures"]).to_pylist()
    }
    assert len(reports) == len(expected_by_period)
    for report in reports:
        site, start, end = (report.pop(name) for name in periods.PERIOD_KEY)
        sections = json.loads(report.pop("report_data"))
        expected = {
            name: value and float(value)
            for name, value in expected_by_period[site, start, end].items()
        }
        assert sections.pop("period") == {
            "start_date": start.isoformat(),
            "end_date": end.isoformat(),
        }
        assert list(sections) == [
            "revenue",
            "customer_satisfaction",
            "operations",
            "inventory",
            "expenses",
        ]
        assert {
            name: value
            for section in sections.values()
            for name, value in section.items()
        } == approx(expected)
        summary_measures = {
            name: value and float(value) for name, value in report.items()
        }
        assert summary_measures == approx({name: expected[name] for name in report})
