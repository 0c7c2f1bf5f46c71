"""Tests for dashboard datasets and data quality checks against hand-computed results."""

import json
from datetime import date
from itertools import combinations

from pytest import approx

from platewise.dashboards import combinations as dish_combinations
from platewise.dashboards import customers, executive, fleet, menu, orders, sales, stock
from platewise.quality import constraints
from platewise.quality.orders import duplicate_orders
from tests.building import NOON, NOW, YESTERDAY, offset_time, point
from tests.comparing import to_sorted_rows

TODAY = NOW.date()


def test_kitchen_peak_load_treats_interval_end_as_exclusive(chain_of):
    intervals = [(-1000, 15), (0, 10), (10, 20), (12, 13), (30, 30)]
    chain = chain_of(
        restaurants=[
            {"kitchens": [{"capacity": 2}, {"capacity": 4}, {"capacity": None}]}
        ],
        food_orders=[{}],
        order_items=[
            {"created_at": offset_time(start), "updated_at": offset_time(end)}
            for start, end in intervals
        ],
    )
    assert to_sorted_rows(orders.kitchen_peak_load(chain))[-1] == (
        1,
        YESTERDAY,
        3,
        3,
        offset_time(12),
        6,
        0.5,
    )


def test_returns_all_subsets_of_frequent_itemset(chain_of):
    baskets = ["abcdef"] * 10 + ["abz"] * 9
    order_items = [
        {"order_id": n, "menu_item_id": dish}
        for n, dishes in enumerate(baskets, 1)
        for dish in dishes
    ]
    chain = chain_of(food_orders=[{}] * len(baskets), order_items=order_items * 2)
    subsets = [
        ",".join(subset)
        for size in (3, 4, 5, 6)
        for subset in combinations("abcdef", size)
    ]
    actual = to_sorted_rows(
        dish_combinations.frequent_dish_sets(chain), "dish_ids", "order_count"
    )
    assert actual == [(subset, 10) for subset in sorted(subsets)]


def test_dish_exactly_at_both_thresholds_is_classified_as_star(chain_of):
    order_items = [{"quantity": 7}, {"menu_item_id": "2", "quantity": 13}]
    chain = chain_of(menu_items=[{}, {}], food_orders=[{}], order_items=order_items)
    assert to_sorted_rows(menu.menu_engineering(chain), "menu_class") == [
        ("star",),
        ("star",),
    ]


def test_links_accounts_transitively_and_ignores_blank_contact_details(chain_of):
    # All contact details are synthetic.
    accounts = [
        {"email": " Ada@mail.example", "phone": "n/a"},
        {"email": "ada@mail.example", "phone": "+999 12"},
        {"phone": "(999)12"},
        {"phone": "n/a"},
    ]
    chain = chain_of(
        customers=accounts,
        food_orders=[{"customer_id": n, "total_amount": 400} for n in (1, 2, 3, 4)],
    )
    assert to_sorted_rows(customers.linked_customer_accounts(chain)) == [
        *((customer_id, 1, 3, 1200, "VIP") for customer_id in (1, 2, 3)),
        (4, 4, 1, 400, "New"),
    ]


def test_market_areas_group_neighbouring_sites_transitively(chain_of):
    locations = [
        point(179.98, 0.0),
        point(-179.98, 0.0),
        point(-179.94, 0.0),
        point(-179.89, 0.0),
        point(None, 0.0),
    ]
    markets = executive.site_market_areas(
        chain_of(restaurants=[{"location": location} for location in locations])
    )
    assert to_sorted_rows(markets, "restaurant_id", "market_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
    ]


def test_flags_day_without_sales_as_slump_against_weekday_baseline(chain_of):
    daily_revenue = [
        (day, 500 if day % 7 == 0 else 100) for day in range(45) if day != 40
    ]
    chain = chain_of(
        food_orders=[
            {"order_time": offset_time(days=day), "total_amount": amount}
            for day, amount in daily_revenue
        ]
    )
    assert to_sorted_rows(sales.revenue_anomalies(chain)) == [
        (1, offset_time(days=40).date(), 0, 100.0, -10.0, "slump")
    ]


def test_recommends_withdrawing_dish_with_expired_ingredient(chain_of):
    chain = chain_of(
        inventory_items=[
            {"quantity": "7.9", "expiry_date": TODAY},
            {"expiry_date": date(2024, 4, 29)},
        ],
        menu_items=[
            {"ingredient_ids": ["1", "2"], "availability": True},
            {"ingredient_ids": ["1"], "availability": False},
            {"availability": True},
        ],
    )
    advice = to_sorted_rows(
        stock.dish_availability(chain, TODAY),
        "menu_item_id",
        "portions_possible",
        "advice",
    )
    assert advice == [("1", 0, "withdraw"), ("2", 7, "offer"), ("3", None, "keep")]


def test_allergen_matching_ignores_case_and_whitespace(chain_of):
    chain = chain_of(
        customers=[{"preferences": json.dumps({"allergies": ["Nuts ", "egg"]})}],
        menu_items=[{"allergens": ["soy", "nuts"]}, {"allergens": ["soy"]}],
        food_orders=[{"status": "preparing"}],
        order_items=[{}, {"menu_item_id": "2"}, {"status": "cancelled"}],
    )
    conflicts = customers.allergen_conflicts(chain)
    assert to_sorted_rows(
        conflicts, "order_item_id", "allergens", "is_preventable"
    ) == [(1, "nuts", True)]


def test_driver_activity_excludes_long_gaps_and_implausible_location_jumps(chain_of):
    track = [
        (0, "available", 0),
        (10, "assigned", 0),
        (40, "available", 0.1),
        (60, "assigned", 9),
        (400, None, 9.1),
    ]
    reports = [
        {
            "driver_id": 1,
            "reported_at": offset_time(minute),
            "status": status,
            "location": point(lon, 0.0),
        }
        for minute, status, lon in track
    ]
    activity = fleet.driver_activity(chain_of(driver_locations=reports * 2))
    valid_km = approx(11.1195, abs=1e-4)
    excluded_km = approx(1000.7557, abs=1e-4)
    assert to_sorted_rows(activity) == [
        (1, YESTERDAY, 5, 30.0, 30.0, 340.0, valid_km, excluded_km, 50.0)
    ]


def test_duplicate_order_references_original_order(chain_of):
    chain = chain_of(
        food_orders=[
            {},
            {"total_amount": 12},
            {"customer_id": 2},
            {"order_time": offset_time(1)},
        ]
    )
    assert to_sorted_rows(duplicate_orders(chain)) == [
        (2, 1, 1, NOON, "delivered", "completed", 12, 1, 10, 2)
    ]


def test_null_violates_only_not_null_constraint(chain_of):
    kitchen = {"id": "k", "capacity": 1, "equipment": "[]", "area_sqft": None}
    chain = chain_of(
        restaurants=[
            {
                "status": None,
                "kitchens": [kitchen, {**kitchen, "safety_rating": 6}, None],
            }
        ],
        food_orders=[{"status": "x" * 21}],
    )
    assert to_sorted_rows(constraints.check_rows(chain)) == [
        ("food_orders", "1", "status", "length"),
        ("food_orders", "1", "status", "value"),
        ("kitchens", "k", "area_sqft", "required"),
        ("kitchens", "k", "safety_rating", "value"),
    ]
