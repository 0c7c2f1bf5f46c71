"""Test table contents after order placement, status changes and cancellation."""

import json
import random

import pytest

from platewise import Warehouse
from platewise.operators import baskets, lifecycle
from platewise.plans import ordering, purchasing
from platewise.plans.ledger import REJECTED_REQUESTS
from platewise.session import ROWS_PER_TASK
from platewise.sources.schema import ORDER_STATUSES
from tests.building import NOON, NOW, basket, offset_time
from tests.comparing import to_sorted_rows

# Menu items 1 and 2 share inventory item 1. Menu item 3 and inventory item 3 belong to another restaurant.
KITCHEN_TABLES = dict(
    restaurants=[{}, {}],
    customers=[{}],
    menu_items=[
        {
            "price": 10,
            "ingredient_ids": ["1", "1", "3", "gone", None],
            "availability": False,
        },
        {"price": 4, "ingredient_ids": ["1", "2"]},
        {"restaurant_id": 2},
    ],
    inventory_items=[{"quantity": 4}, {}, {"restaurant_id": 2}],
)


def make_status_request(
    order_id: int | None, status: str | None, minutes: float = 0, **overrides
) -> dict:
    requested_at = offset_time(minutes, start=NOW)
    return {
        "kind": "status",
        "order_id": order_id,
        "new_status": status,
        "requested_at": requested_at,
        **overrides,
    }


def reopened(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.folder, warehouse.base)


def test_basket_is_rejected_with_first_validation_error(chain_of):
    # The malformed payloads are synthetic.
    cases = [
        (basket(("1", "3"), ("2", 1)), "accepted"),
        (basket(), "accepted"),
        (basket(payload=None), "accepted"),
        (basket(payload='{"menu_item_id": "1", "quantity": 1}'), "bad_basket"),
        (basket(payload="[] []"), "bad_basket"),
        (basket(payload="null"), "bad_basket"),
        (basket(("1", 1), ("3", 0)), "unknown_dish"),
        (basket((1, 1)), "unknown_dish"),
        *(
            (basket(("1", quantity)), "bad_quantity")
            for quantity in (0, -1, 2.0, "2.5", " 2", True, None, 2**31)
        ),
        (basket(("1", 10**7), customer_id=None), "too_large"),
        (basket(("1", 10**7 - 1), customer_id=9), "unknown_customer"),
        (basket(restaurant_id=9), "unknown_site"),
    ]
    chain = chain_of(**KITCHEN_TABLES, requests=[request for request, _ in cases])
    outcomes_df = baskets.validate_baskets(
        chain, baskets.order_requests(chain.requests)
    )
    assert [
        outcome for _, outcome in to_sorted_rows(outcomes_df, "request_id", "outcome")
    ] == [outcome for _, outcome in cases]


def test_place_orders_writes_orders_items_stock_and_rejections_exactly_once(
    warehouse_of, stop_before_release
):
    line_items = [
        {"menu_item_id": "1", "quantity": 2, "special_instructions": "no salt"},
        {"menu_item_id": "2", "quantity": 3},
    ]
    order_request = basket(
        payload=json.dumps(line_items), request_id=1, special_instructions="ring twice"
    )
    warehouse = warehouse_of(
        **KITCHEN_TABLES,
        food_orders=[{"id": 40}],
        order_items=[{"id": 70, "order_id": 50}],
        requests=[order_request, order_request, basket(("3", 1)), basket()],
    )
    with stop_before_release():
        ordering.place_orders(warehouse, warehouse.base.requests)
    assert reopened(warehouse).tables == []
    for _ in range(2):
        warehouse = reopened(warehouse)
        outcomes_df = ordering.place_orders(warehouse, warehouse.base.requests)

    assert to_sorted_rows(outcomes_df) == [
        (1, "accepted", NOW, 2, 32, 8),
        (3, "unknown_dish", None, None, None, None),
        (4, "accepted", NOW, 0, 0, 0),
    ]
    assert to_sorted_rows(warehouse.read("food_orders").where("id != 40")) == [
        (51, 1, 1, NOW, "pending", 32, "pending", None, "ring twice", NOW, NOW),
        (52, 1, 1, NOW, "pending", 0, "pending", None, None, NOW, NOW),
    ]
    assert to_sorted_rows(warehouse.read("order_items").where("id != 70")) == [
        (71, 51, "1", 2, 10, "no salt", "pending", NOW, NOW),
        (72, 51, "2", 3, 4, None, "pending", NOW, NOW),
    ]
    assert to_sorted_rows(
        warehouse.read(ordering.ORDER_OUTCOMES), "request_id", "order_id"
    ) == [(1, 51), (3, None), (4, 52)]
    stock_df = warehouse.read("inventory_items")
    assert to_sorted_rows(stock_df, "id", "quantity", "updated_at") == [
        ("1", -1, NOW),
        ("2", 97, NOW),
        ("3", 100, NOON),
    ]
    assert dict(stock_df.dtypes)["quantity"] == "decimal(20,2)"
    assert to_sorted_rows(
        warehouse.read(REJECTED_REQUESTS), "request_id", "kind", "reason"
    ) == [(3, "order", "unknown_dish")]


def test_cancellation_reverses_order_placement_exactly_once(
    warehouse_of, stop_before_release
):
    warehouse = warehouse_of(
        **KITCHEN_TABLES,
        requests=[
            basket(("1", 2), ("2", 3)),
            make_status_request(1, "confirmed", 1),
            make_status_request(1, "cancelled", 2),
            make_status_request(7, "ready"),
        ],
    )
    ordering.place_orders(warehouse, warehouse.base.requests)
    with stop_before_release():
        ordering.apply_status_changes(warehouse, warehouse.base.requests)
    for _ in range(2):
        warehouse = reopened(warehouse)
        ordering.apply_status_changes(warehouse, warehouse.base.requests)

    cancelled_at = offset_time(2, start=NOW)
    assert to_sorted_rows(warehouse.read("inventory_items"), "id", "quantity") == [
        ("1", 4),
        ("2", 100),
        ("3", 100),
    ]
    assert to_sorted_rows(warehouse.read("food_orders"), "status", "updated_at") == [
        ("cancelled", cancelled_at)
    ]
    assert (
        to_sorted_rows(warehouse.read("order_items"), "status", "updated_at")
        == [("cancelled", cancelled_at)] * 2
    )
    assert to_sorted_rows(
        warehouse.read(REJECTED_REQUESTS), "request_id", "reason"
    ) == [(4, "unknown_order")]


@pytest.mark.parametrize(
    ("job", "left"), [(ordering.consume_stock, 2), (ordering.restock_cancellations, 9)]
)
def test_stock_jobs_are_idempotent(warehouse_of, job, left):
    warehouse = warehouse_of(
        **KITCHEN_TABLES,
        food_orders=[{"status": "preparing"}, {"status": "cancelled"}],
        order_items=[{"quantity": 5}, {"order_id": 2}],
        requests=[
            basket(("1", 2)),
            make_status_request(1, "cancelled"),
            make_status_request(2, "cancelled"),
        ],
    )
    for _ in range(2):
        stock_df = job(warehouse, warehouse.base.requests)
    assert to_sorted_rows(stock_df, "inventory_item_id", "quantity") == [
        ("1", left),
        ("2", 100),
        ("3", 100),
    ]


def test_rejected_transition_does_not_block_later_transitions(chain_of):
    new_statuses = ["ready", "confirmed", "cancelled", "preparing"]
    chain = chain_of(
        food_orders=[{"status": "pending"}],
        requests=[
            make_status_request(1, status, minutes, request_id=9 - minutes)
            for minutes, status in enumerate(new_statuses)
        ],
    )
    requests_df = lifecycle.status_requests(chain.requests)
    outcomes_df = lifecycle.get_status_outcomes(
        requests_df, lifecycle.replay_status_requests(chain.food_orders, requests_df)
    )
    assert [
        row[1:]
        for row in to_sorted_rows(
            outcomes_df, "requested_at", "outcome", "status_after"
        )
    ] == [
        ("invalid_transition", "pending"),
        ("accepted", "confirmed"),
        ("accepted", "cancelled"),
        ("invalid_transition", "cancelled"),
    ]


@pytest.mark.parametrize(
    ("rows_per_task", "adaptive"),
    [(3, "true"), (40, "false"), (300, "true"), (10**5, "true")],
)
def test_replay_matches_sequential_processing(
    chain_of, settings, rows_per_task, adaptive
):
    settings(
        {ROWS_PER_TASK: str(rows_per_task), "spark.sql.adaptive.enabled": adaptive}
    )
    rng = random.Random(rows_per_task)
    statuses = {
        order_id: rng.choice(["pending"] * 6 + [*ORDER_STATUSES])
        for order_id in range(1, 121)
    }
    new_statuses = [*ORDER_STATUSES[:-1] * 5, "cancelled", None]
    requests = [
        make_status_request(
            rng.choice([1, rng.randint(1, 120)]), rng.choice(new_statuses), n // 3
        )
        for n in range(6000)
    ]
    chain = chain_of(
        food_orders=[{"status": status} for status in statuses.values()],
        requests=requests,
    )

    expected = []
    for request_id, request in enumerate(requests, 1):
        status_before = statuses[request["order_id"]]
        if (status_before, request["new_status"]) in lifecycle.TRANSITIONS:
            statuses[request["order_id"]] = request["new_status"]
        expected.append((request_id, status_before, statuses[request["order_id"]]))

    requests_df = lifecycle.status_requests(chain.requests)
    outcomes_df = lifecycle.get_status_outcomes(
        requests_df, lifecycle.replay_status_requests(chain.food_orders, requests_df)
    )
    assert (
        to_sorted_rows(outcomes_df, "request_id", "status_before", "status_after")
        == expected
    )


def test_reorder_targets_twice_the_reorder_level_and_logs_once(warehouse_of):
    warehouse = warehouse_of(
        inventory_items=[{"quantity": quantity} for quantity in (10, -1, 11)],
        requests=[{"kind": "reorder", "restaurant_id": 1}, {"kind": "reorder"}],
    )
    for _ in range(2):
        purchases_df = purchasing.reorder_inventory(warehouse, warehouse.base.requests)
    due_date = offset_time(days=2, start=NOW).date()
    assert to_sorted_rows(purchases_df) == [
        (1, "1", 1, 10, "pending", due_date),
        (1, "2", 1, 21, "pending", due_date),
    ]
    assert to_sorted_rows(
        warehouse.read(purchasing.INVENTORY_LOGS), "quantity", "action", "notes"
    ) == [
        (10, "reorder", "Automatic reorder triggered"),
        (21, "reorder", "Automatic reorder triggered"),
    ]
