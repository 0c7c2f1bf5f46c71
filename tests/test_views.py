"""Test the ten views against hand-calculated results."""

from datetime import date
from decimal import Decimal

from pytest import approx

from platewise.operators.kitchen import orders_with_prep_stats
from platewise.views import operations, sales
from tests.building import NOON, NOW, YESTERDAY, offset_time
from tests.comparing import to_sorted_rows


def build_order_workload(chain):
    return orders_with_prep_stats(chain.orders, chain.order_items)


def test_revenue_growth_skips_days_without_sales_and_is_null_after_zero_revenue(
    chain_of,
):
    revenue_by_day = {1: 100, 3: 150, 4: 0, 5: 50}
    chain = chain_of(
        restaurants=[{}],
        food_orders=[
            {"order_time": offset_time(days=day), "total_amount": amount}
            for day, amount in revenue_by_day.items()
        ]
        + [
            {"order_time": offset_time(days=2), "status": "cancelled"},
            {"restaurant_id": 99},
        ],
    )
    daily_rows = to_sorted_rows(
        sales.daily_revenue(chain),
        "order_date",
        "prev_day_revenue",
        "revenue_growth_percent",
    )
    assert [row[1:] for row in daily_rows] == [
        (None, None),
        (100, 50.0),
        (150, -100.0),
        (0, None),
    ]


def test_full_site_workload_is_attributed_to_each_kitchen(chain_of):
    kitchens = [
        {"id": "a", "capacity": 1},
        {"id": "a", "capacity": 2},
        {"id": "b", "capacity": 8},
        {"capacity": 5},
    ]
    chain = chain_of(
        restaurants=[{"kitchens": kitchens}],
        food_orders=[{"status": "pending"}, {}],
        order_items=[{"updated_at": offset_time(10), "quantity": 9}] * 3
        + [{"status": "preparing", "updated_at": None}],
    )
    columns = (
        "kitchen_id",
        "total_orders",
        "avg_preparation_time",
        "completion_rate",
        "capacity_utilization",
    )
    assert to_sorted_rows(
        operations.kitchen_performance(chain, build_order_workload(chain)), *columns
    ) == [
        ("a", 1, 10.0, 75.0, 2.0),
        ("b", 1, 10.0, 75.0, 0.5),
    ]


def test_menu_performance_includes_cancelled_order_items_and_unsold_dishes(chain_of):
    chain = chain_of(
        restaurants=[{}],
        menu_items=[{}, {}],
        order_items=[{"quantity": 2}, {"status": "cancelled"}],
    )
    assert to_sorted_rows(
        sales.menu_performance(chain).drop("item_name", "restaurant_name")
    ) == [
        ("1", 1, 3, 30, 12, 18, 60.0),
        ("2", 0, None, None, None, None, None),
    ]


def test_customer_segment_lower_bounds_are_exclusive(chain_of):
    amounts = ["500", "500.01", "1000", "1000.01"]
    chain = chain_of(
        customers=[{}] * 5,
        food_orders=[
            {"customer_id": customer_id, "total_amount": amount}
            for customer_id, amount in enumerate(amounts, 1)
        ],
    )
    insights = to_sorted_rows(
        sales.customer_insights(chain, NOW),
        "customer_id",
        "customer_segment",
        "days_since_last_order",
    )
    assert insights == [
        (1, "New", 0.625),
        (2, "Regular", 0.625),
        (3, "Regular", 0.625),
        (4, "VIP", 0.625),
    ]


def test_delivery_with_null_actual_time_is_not_on_time(chain_of):
    delivery_times = [offset_time(20), offset_time(30), offset_time(40), None]
    chain = chain_of(
        restaurants=[{}],
        food_orders=[{}],
        deliveries=[
            {"estimated_delivery_time": offset_time(30), "actual_delivery_time": ts}
            for ts in delivery_times
        ]
        + [{"status": "failed"}, {"driver_id": None, "pickup_time": None}],
    )
    assert to_sorted_rows(operations.delivery_performance(chain)) == [
        (None, "Corner", None, 1, None, None, 0.0),
        (1, "Corner", YESTERDAY, 4, 30.0, 0.0, 50.0),
    ]


def test_stock_status_upper_bounds_are_inclusive(chain_of):
    items = [
        {"quantity": quantity, "expiry_date": date(2024, 4, 30)}
        for quantity in ("10", "12", "12.01")
    ]
    analysis_df = operations.inventory_analysis(
        chain_of(restaurants=[{}], inventory_items=items), NOW
    )
    assert to_sorted_rows(
        analysis_df, "total_value", "stock_status", "days_until_expiry"
    ) == [
        (20, "Reorder Required", -0.125),
        (24, "Low Stock", -0.125),
        (Decimal("24.02"), "Adequate", -0.125),
    ]


def test_rolling_mean_spans_seven_working_days_regardless_of_date_gaps(chain_of):
    chain = chain_of(
        restaurants=[{}],
        staff=[{}, {"restaurant_id": None}],
        food_orders=[
            {"order_time": offset_time(days=3 * order_id)} for order_id in range(1, 9)
        ],
        order_items=[
            {"order_id": order_id, "updated_at": offset_time(order_id)}
            for order_id in range(1, 9)
        ],
    )
    daily_rows = to_sorted_rows(
        operations.staff_performance(chain, build_order_workload(chain)),
        "work_date",
        "rolling_7day_avg_processing_time",
    )
    assert [mean for _, mean in daily_rows] == approx([1, 1.5, 2, 2.5, 3, 3.5, 4, 5])


def test_feedback_groups_by_restaurant_name_and_uses_latest_review_versions(chain_of):
    chain = chain_of(
        restaurants=[{}, {}],
        food_orders=[{}, {"restaurant_id": 2}],
        reviews=[
            {"rating": 5, "response": "", "response_date": offset_time(90)},
            {"rating": 4, "response_date": offset_time(600)},
            {"rating": 3, "order_id": 2},
            {"rating": 2, "order_id": 2},
            {"id": 9, "rating": 1},
            {"id": 9, "rating": None, "updated_at": offset_time(1)},
        ],
    )
    assert to_sorted_rows(operations.feedback_analysis(chain)) == [
        ("Corner", YESTERDAY, 4, 3.5, 50.0, 1, 1.5)
    ]


def test_staff_costs_are_deducted_once_and_margin_is_zero_without_revenue(chain_of):
    staff_expense = {"id": 7, "category": "staff", "amount": 50}
    chain = chain_of(
        restaurants=[{}, {}],
        food_orders=[{"total_amount": 200}, {"restaurant_id": 2, "total_amount": 0}],
        expenses=[
            staff_expense,
            staff_expense,
            {"amount": 30},
            {"expense_date": date(2024, 3, 1)},
            {"restaurant_id": 2},
        ],
    )
    assert to_sorted_rows(
        sales.financial_performance(chain).drop("restaurant_name")
    ) == [
        (1, NOON.replace(day=1, hour=0), 200, 80, 50, 120, 60.0),
        (2, NOON.replace(day=1, hour=0), 0, 10, 0, -10, 0.0),
    ]


def test_peak_hours_reports_both_per_order_and_per_line_item_totals(chain_of):
    chain = chain_of(
        restaurants=[{}], food_orders=[{"total_amount": 30}, {}], order_items=[{}] * 3
    )
    assert to_sorted_rows(
        sales.peak_hours_analysis(chain, build_order_workload(chain))
    ) == [("Corner", YESTERDAY, 12, 1, 30, 90, 1, 0.0)]
