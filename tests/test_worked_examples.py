"""Test queries on small synthetic datasets against hand-calculated results. Each case covers a tie, null or threshold."""

from datetime import date
from decimal import Decimal

import pytest

from platewise.catalog import QUERIES
from tests.building import NOON, NOW, YESTERDAY, basket, offset_time, point, write_chain
from tests.comparing import to_sorted_rows

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
IN_MARCH = offset_time(days=-40)
SITE_LOCATION_JSON = '{"location": "POINT(0 0)"}'
ONE_DISH = dict(
    restaurants=[{}], customers=[{}], menu_items=[{"ingredient_ids": ["1", "1", "2"]}]
)


def order(amount=10, **overrides) -> dict:
    return {"total_amount": amount, **overrides}


def make_delivery(delay_minutes: float | None, order_id: int = 1, **overrides) -> dict:
    """Build a delivery record that is picked up at noon and due 30 minutes later."""
    delivered_at = None if delay_minutes is None else offset_time(30 + delay_minutes)
    return {
        "order_id": order_id,
        "estimated_delivery_time": offset_time(30),
        "actual_delivery_time": delivered_at,
        **overrides,
    }


def make_request(offset_minutes: int, kind: str, **overrides) -> dict:
    return {
        "kind": kind,
        "requested_at": offset_time(offset_minutes, start=NOW),
        **overrides,
    }


CASES = {
    "executive_summary": (
        dict(
            food_orders=[
                order(40, order_time=IN_MARCH),
                order(30),
                order(20),
                order(99, status="cancelled"),
            ],
            expenses=[
                {"id": 1, "amount": 15},
                {"id": 1, "amount": 15},
                {"amount": None},
            ],
            reviews=[
                {"id": 1, "rating": 1},
                {"id": 1, "rating": 4, "updated_at": offset_time(1)},
                {"rating": 5},
            ],
            deliveries=[make_delivery(0), make_delivery(None)],
        ),
        [
            (MARCH, 1, 40, 1, 0, 40, None, None, None),
            (APRIL, 2, 50, 1, 15, 35, 4.5, 50.0, 25.0),
        ],
    ),
    "sales_breakdown": (
        dict(
            menu_items=[{}, {"category": "Main"}],
            food_orders=[{}, {"status": "pending"}],
            order_items=[
                {"quantity": 2},
                {"menu_item_id": "2"},
                {"menu_item_id": "gone"},
                {"order_id": 2},
            ],
        ),
        [
            ("category", APRIL, 1, "Main", 10, 1, 1),
            ("category", APRIL, 1, "main", 20, 2, 1),
            ("month", APRIL, None, None, 30, 3, 1),
            ("site", APRIL, 1, None, 30, 3, 1),
            ("total", None, None, None, 30, 3, 1),
        ],
    ),
    "top_sites": (
        dict(
            restaurants=[{}] * 20,
            food_orders=[order(restaurant_id=site_id) for site_id in range(21, 0, -1)],
        ),
        [(APRIL, site_id, site_id, "Corner", 10, 1, 5.0) for site_id in range(1, 11)],
    ),
    "top_dishes_per_site": (
        dict(
            menu_items=[{}] * 11,
            food_orders=[{}],
            order_items=[
                {"menu_item_id": str(dish_id)} for dish_id in (9, 9, 4, 3, 2, 10, 1)
            ],
        ),
        [
            (1, 1, "9", "Soup", 20, 2),
            *(
                (1, rank, dish_id, "Soup", 10, 1)
                for rank, dish_id in enumerate("1 10 2 3".split(), 2)
            ),
        ],
    ),
    "top_hours_per_site": (
        dict(
            food_orders=[
                order(order_time=offset_time(60 * hours))
                for hours in (11, 11.99, 2, -12, 0)
            ]
        ),
        [(1, 1, 23, 20, 2, 40.0), (1, 2, 0, 10, 1, 20.0), (1, 3, 12, 10, 1, 20.0)],
    ),
    "sales_by_area": (
        dict(
            restaurants=[
                {"location": point(*coords)}
                for coords in ((-0.01, 0.25), (-0.25, 0.49), (0.0, 0.0), (None, 1.0))
            ],
            food_orders=[order(restaurant_id=site_id) for site_id in (1, 1, 2, 3, 4)],
        ),
        [(-1, 1, 2, 3, 30, 75.0), (0, 0, 1, 1, 10, 25.0)],
    ),
    "price_baskets": (
        dict(
            menu_items=[{"id": "a", "price": 2.5}, {"id": "b", "restaurant_id": 2}],
            requests=[
                basket(("A", "3"), ("a", 1)),
                basket(("a", 2.0), ("b", 1), ("a", 2)),
                basket(),
            ],
        ),
        [
            (1, 1, "a", 3, None, 2.5, 7.5, 10),
            (1, 2, "a", 1, None, 2.5, 2.5, 10),
            (2, 1, "a", None, None, 2.5, None, None),
            (2, 2, "b", 1, None, None, None, None),
            (2, 3, "a", 2, None, 2.5, 5, None),
        ],
    ),
    "check_unique": (
        dict(
            customers=[{"email": "a"}, {"email": "a"}, {"email": "A"}],
            staff=[{"email": None}, {"email": None}, {"email": "a"}],
            reviews=[{"id": 7}, {"id": 7}, {"id": 7, "updated_at": offset_time(1)}],
            restaurants=[{"kitchens": [{"id": "k"}]}] * 2,
        ),
        [
            ("customers", "email", "a", 2, 2),
            ("kitchens", "id", "k", 2, 1),
            ("reviews", "id", "7", 3, 2),
        ],
    ),
    "check_references": (
        dict(
            restaurants=[{}],
            menu_items=[{"ingredient_ids": ["gone", None, "gone"]}],
            food_orders=[{"customer_id": 8}],
            order_items=[{}, {"order_id": 5}],
            reviews=[{"order_id": None}],
        ),
        [
            ("food_orders", "1", "customer_id", "8"),
            ("menu_items", "1", "ingredient_ids", "gone"),
            ("order_items", "2", "order_id", "5"),
        ],
    ),
    "trading_day_stock": (
        dict(
            **ONE_DISH,
            inventory_items=[{"quantity": 13}, {"quantity": 15}],
            food_orders=[{"status": "preparing"}],
            order_items=[{"quantity": 2}],
            requests=[
                basket(("1", 5)),
                make_request(1, "status", order_id=1, new_status="cancelled"),
            ],
        ),
        [
            ("1", 1, 13, 5, 2, 10, "Reorder Required", 10, 20),
            ("2", 1, 15, 5, 2, 12, "Low Stock", None, None),
        ],
    ),
    "reconcile_order_totals": (
        dict(
            food_orders=[order("20.01"), order(0), order(5), order(10)],
            order_items=[{}, {"status": "cancelled"}, {"order_id": 4}],
        ),
        [
            (1, 1, "delivered", Decimal("20.01"), 2, 20, Decimal("0.01")),
            (3, 1, "delivered", 5, 0, 0, 5),
        ],
    ),
    "reconcile_payments": (
        dict(
            food_orders=[
                order(1, payment_method=" Card "),
                order(2, payment_method="card", payment_status="failed"),
                order(4, status="cancelled"),
                order(
                    8, payment_method="", status="cancelled", payment_status="refunded"
                ),
            ]
        ),
        [(1, APRIL, "card", 2, 3, 1, 0, 2, 0), (1, APRIL, "unknown", 2, 0, 4, 8, 0, 4)],
    ),
    "order_analytics": (
        dict(
            restaurants=[{}],
            food_orders=[{}, {"restaurant_id": 9}],
            order_items=[
                {"updated_at": offset_time(9)},
                {"updated_at": offset_time(-3)},
                {"updated_at": None},
            ],
            deliveries=[
                make_delivery(-9, status="failed"),
                make_delivery(5),
                make_delivery(2),
            ],
            reviews=[{"rating": 2}, {"rating": 5}, {"rating": 6}],
        ),
        [
            (
                1,
                1,
                "Corner",
                1,
                YESTERDAY,
                "delivered",
                10,
                3,
                3.0,
                3,
                offset_time(32),
                2,
                3.5,
            ),
            (2, 9, None, 1, YESTERDAY, "delivered", 10, 0, None, 0, None, 0, None),
        ],
    ),
    "revenue_trend": (
        dict(
            food_orders=[
                order(10, order_time=offset_time(days=-29)),
                order(15, order_time=offset_time(days=-22)),
            ]
        ),
        [
            (1, date(2024, 3, 31), 10, 10, 0, 10, None),
            *((1, date(2024, 4, day), 0, 10, 0, 0, None) for day in range(1, 7)),
            (1, date(2024, 4, 7), 15, 15, 10, 15, 50.0),
        ],
    ),
    "site_peer_benchmark": (
        dict(
            restaurants=[{}, {}, {"cuisine_type": "Thai"}],
            food_orders=[
                order(30),
                order(20, restaurant_id=2),
                order(5, restaurant_id=3),
            ],
            expenses=[{}],
        ),
        [
            (1, APRIL, 30, 20, 2, 25.0, 20.0, 1),
            (2, APRIL, 20, 20, 2, 25.0, 20.0, 1),
            (3, APRIL, 5, 5, 1, 5.0, 5.0, 1),
        ],
    ),
    "fulfilment_times": (
        dict(
            food_orders=[{}] * 4,
            order_items=[
                {"updated_at": offset_time(5)},
                {"updated_at": offset_time(8)},
                {"order_id": 2, "updated_at": offset_time(-1)},
            ],
            deliveries=[
                make_delivery(-20),
                make_delivery(9),
                make_delivery(-10, 2),
                make_delivery(30, 3),
                make_delivery(None, 4),
            ],
        ),
        [
            (1, APRIL, "door", 3, 30.0, 20.0, 52.0),
            (1, APRIL, "kitchen", 1, 8.0, 8.0, 8.0),
        ],
    ),
    "labour_productivity": (
        dict(
            restaurants=[{}],
            staff=[
                {
                    "schedule": '{"mon": {"hours": 7.5}, "tue": {"hours": "8"}}',
                    "hourly_rate": 10,
                },
                {"schedule": '{"mon": {"hours": 2.5}, "wed": {"hours": 0}}'},
            ],
            food_orders=[
                order(10),
                order(20),
                order(50, order_time=offset_time(days=-7)),
            ],
        ),
        sorted(
            [
                (1, day, 0, 0.0, 0.0, None, None)
                for day in ("tue", "wed", "thu", "fri", "sat", "sun")
            ]
            + [(1, "mon", 2, 10.0, 75.0, 40.0, 4.0)]
        ),
    ),
    "ingredient_usage": (
        dict(
            **ONE_DISH,
            inventory_items=[{}, {"restaurant_id": 2}],
            food_orders=[{}, {"order_time": offset_time(days=-1)}],
            order_items=[{"quantity": 2}, {}, {"status": "cancelled"}, {"order_id": 2}],
        ),
        [
            ("1", date(2024, 4, 22), 1, "Rice", 1, 1, 2),
            ("1", YESTERDAY, 1, "Rice", 3, 1, 6),
        ],
    ),
    "stock_cover": (
        dict(
            **ONE_DISH,
            inventory_items=[
                {"quantity": 10, "expiry_date": date(2024, 5, 3)},
                {"quantity": -4},
                {},
            ],
            food_orders=[{}, {"order_time": NOW}],
            order_items=[{"quantity": 14}, {"order_id": 2}],
        ),
        [
            ("1", 1, 14, 20.0, 8.5, 17),
            ("2", 1, 14, 0.0, None, None),
            ("3", 1, 0, None, None, None),
        ],
    ),
    "rating_by_delay": (
        dict(
            food_orders=[{}] * 4,
            deliveries=[
                make_delivery(0),
                make_delivery(45),
                make_delivery(10, 2),
                make_delivery(30.01, 3),
                make_delivery(None, 4),
            ],
            reviews=[
                {"order_id": order_id, "rating": rating}
                for order_id, rating in ((1, 4), (1, 3), (2, 2), (3, 1), (4, 5))
            ],
        ),
        [
            (1, "no_delivery", 1, 5.0, 100.0, 0),
            (1, "on_time", 2, 3.5, 50.0, 0),
            (1, "over_30", 1, 1.0, 0.0, 1),
            (1, "up_to_10", 1, 2.0, 0.0, 1),
        ],
    ),
    "dish_pairs": (
        dict(
            food_orders=[{}] * 11,
            order_items=[
                {"order_id": order_id, "menu_item_id": dish_id}
                for order_id, dish_ids in enumerate(["aab"] * 5 + ["ac"] * 4 + ["c"], 1)
                for dish_id in dish_ids
            ],
        ),
        [(1, "a", "b", 5, 9, 5, 5 / 9, 10 / 9)],
    ),
    "customer_rfm": (
        dict(
            customers=[{}] * 5,
            food_orders=[
                order(
                    amount, customer_id=customer_id, order_time=offset_time(days=-days)
                )
                for customer_id, amount, days in (
                    (1, 5, 9),
                    (2, 5, 4),
                    (3, 20, 4),
                    (4, 30, 1),
                    (5, 1, 0),
                    (5, 1, 3),
                    (6, 9, 0),
                )
            ],
        ),
        [
            (1, 10, 1, 5, 1, 1, 2),
            (2, 5, 1, 5, 2, 1, 2),
            (3, 5, 1, 20, 2, 1, 4),
            (4, 2, 1, 30, 4, 1, 5),
            (5, 1, 2, 2, 5, 5, 1),
        ],
    ),
    "cohort_retention": (
        dict(
            food_orders=[
                order(order_time=offset_time(days=-14)),
                order(customer_id=2, order_time=offset_time(days=-8)),
                order(),
            ]
        ),
        [
            (date(2024, 4, 15), 0, 2, 2, 20, 100.0),
            (date(2024, 4, 15), 2, 2, 1, 10, 50.0),
        ],
    ),
    "sales_by_customer_profile": (
        dict(
            customers=[
                {"address": '{"city": " Ely "}'},
                {"address": '{"city": "ely"}'},
                {"address": '{"city": 5}'},
            ],
            food_orders=[order(10), order(5), order(customer_id=9)],
        ),
        [
            ("ely", "unknown", 2, 1, 2, 15, 7.5),
            ("unknown", "unknown", 1, 0, 0, 0, None),
        ],
    ),
    "price_sensitivity": (
        dict(
            menu_items=[{}, {}],
            order_items=[{"unit_price": 8, "quantity": 3}, {"unit_price": 12}] * 10
            + [{"menu_item_id": "2", "unit_price": price} for price in range(19)],
        ),
        [("1", 1, 20, 10.0, 2.0, -0.5, -2.5)],
    ),
    "financial_metrics": (
        dict(
            menu_items=[{}],
            food_orders=[
                order(40),
                order(7, status="cancelled", payment_status="refunded"),
            ],
            order_items=[{"quantity": 2}, {"order_id": 2}],
            expenses=[
                {"category": "staff"},
                {"category": "inventory", "amount": 6, "expense_date": MARCH},
            ],
        ),
        [
            (1, MARCH, 0, 0, 0, 0, 0, 6, 6, -6, -6, None, None),
            (1, APRIL, 40, 7, 7, 8, 10, 0, 10, 30, 24, 20.0, 25.0),
        ],
    ),
    "stale_orders": (
        dict(
            food_orders=[
                order(
                    status="ready",
                    order_time=offset_time(days=-days, start=NOW),
                    payment_status=payment_status,
                )
                for days, payment_status in (
                    (1, "completed"),
                    (2, "completed"),
                    (7, "pending"),
                )
            ]
        ),
        [(1, "ready", "over_1_day", 2, 20, 10, offset_time(days=-7, start=NOW))],
    ),
    "segment_migration": (
        dict(
            customers=[{}, {}],
            food_orders=[
                order(500, order_time=IN_MARCH),
                order(500),
                order(1001, customer_id=2),
            ],
        ),
        [
            (MARCH, "None", "New", 1, 500),
            (APRIL, "New", "Regular", 1, 500),
            (APRIL, "None", "VIP", 1, 1001),
        ],
    ),
    "supplier_exposure": (
        dict(
            inventory_items=[
                {
                    "supplier_info": '{"name": "Oat Co"}',
                    "quantity": 10,
                    "expiry_date": YESTERDAY,
                },
                {
                    "supplier_info": '{"name": "oat co "}',
                    "quantity": -5,
                    "restaurant_id": 2,
                },
                {"expiry_date": NOW.date()},
            ]
        ),
        [("oat co", 2, 2, 20, 20, 2, 70), ("unknown", 1, 1, 200, 0, 0, 0)],
    ),
    "delivery_reach": (
        dict(
            restaurants=[{}],
            food_orders=[{}],
            deliveries=[
                *(
                    make_delivery(delay, delivery_address=SITE_LOCATION_JSON)
                    for delay in (0, 10)
                ),
                make_delivery(0, status="failed"),
            ],
        ),
        [(1, "unknown", 0, 1, None, None, None), (1, "up_to_2", 2, 0, 0.0, 35.0, 50.0)],
    ),
    "driver_activity": (
        dict(
            driver_locations=[
                {"driver_id": 1, "status": status, "reported_at": offset_time(minutes)}
                for status, minutes in (
                    ("assigned", 600),
                    ("available", 730),
                    ("available", 760),
                    ("offline", 941),
                )
            ]
        ),
        [
            (1, YESTERDAY, 1, 0.0, 120.0, 0.0, 0.0, 0.0, 100.0),
            (1, NOW.date(), 3, 30.0, 10.0, 181.0, 0.0, 0.0, 25.0),
        ],
    ),
    "stream_order_intake": (
        dict(
            **ONE_DISH,
            requests=[
                basket(("1", 2), ("1", 1)),
                basket(("1", 0)),
                basket(restaurant_id=None),
            ],
        ),
        [(None, NOW, 0, 1, 0, 0), (1, NOW, 1, 1, 2, 30)],
    ),
    "stream_order_status": (
        dict(
            food_orders=[{"status": "pending"}, {}],
            requests=[
                make_request(minute, "status", order_id=order_id, new_status=status)
                for minute, order_id, status in (
                    (2, 1, "preparing"),
                    (1, 1, "confirmed"),
                    (3, 1, None),
                    (1, 2, "cancelled"),
                )
            ],
        ),
        [
            (1, "preparing", 2, 1, offset_time(2, start=NOW)),
            (2, "delivered", 0, 1, NOON),
        ],
    ),
    "stream_low_stock_alerts": (
        dict(
            **ONE_DISH,
            inventory_items=[{"quantity": 15}, {"quantity": 10}],
            requests=[basket(("1", 2)), basket(("1", 3)), basket(("1", 4))],
        ),
        [("1", 1, 2, NOW, 10, 10)],
    ),
    "stream_customer_updates": (
        dict(
            customers=[{"phone": "1"}, {}],
            requests=[
                make_request(2, "customer", customer_id=1, payload='{"phone": null}'),
                make_request(
                    1,
                    "customer",
                    customer_id=1,
                    payload='{"phone": "2", "name": "Eve"}',
                ),
            ],
        ),
        [(1, "Eve", None, None, None, offset_time(2, start=NOW), 2)],
    ),
    "stream_hourly_sales": (
        dict(
            food_orders=[
                {},
                order(5, order_time=offset_time(59.99), status="cancelled"),
                order(7, order_time=offset_time(60)),
            ]
        ),
        [(1, NOON, 2, 1, 1, 1, 10), (1, offset_time(60), 1, 1, 1, 0, 7)],
    ),
    "stream_driver_positions": (
        dict(
            driver_locations=[
                {"driver_id": 1, "location": None, "reported_at": offset_time(1)},
                {"driver_id": 1},
                {},
            ]
        ),
        [
            (1, None, None, "available", offset_time(1), False),
            (3, 0.0, 0.0, "available", NOON, True),
        ],
    ),
    "stream_delivery_punctuality": (
        dict(
            food_orders=[{}],
            deliveries=[
                make_delivery(0),
                make_delivery(10),
                make_delivery(None),
                make_delivery(0, status="failed"),
                make_delivery(0, 9),
            ],
        ),
        [(1, YESTERDAY, 3, 1, 1, 35.0)],
    ),
    "stream_feedback": (
        dict(
            food_orders=[{}],
            reviews=[
                {"rating": 2, "response": ""},
                {"rating": 1},
                {},
                {"id": 3, "rating": 0, "updated_at": offset_time(1)},
            ],
        ),
        [(1, 2, 1.5, 0.0, 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def computed(request, spark, tmp_path_factory, ahead):
    def run_query(name: str, data_dir) -> list[tuple]:
        return to_sorted_rows(
            QUERIES[name](spark, write_chain(data_dir, **CASES[name][0]))
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        name: ahead(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(computed, name):
    expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in CASES[name][1]
    ]
    assert computed[name].result() == expected
