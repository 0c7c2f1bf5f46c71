"""Tests for interactions between different request types."""

import json
from datetime import timedelta

import pytest

from platewise.catalog import QUERIES
from platewise.plans import ordering, reporting
from platewise.plans.business_day import run_business_day, process_in_time_order
from platewise.plans.closing import close_chain
from platewise.plans.ledger import REJECTED_REQUESTS
from tests.building import NOW, YESTERDAY, basket, offset_time
from tests.comparing import STATEMENTS, assert_same_rows, to_sorted_rows, run_sql

ONE_SITE = dict(
    restaurants=[{}],
    customers=[{}, {}],
    menu_items=[{"ingredient_ids": ["1"]}],
    inventory_items=[{"quantity": 12, "reorder_level": 10}],
)


def with_sequential_timestamps(*requests: dict) -> list[dict]:
    return [
        request | {"requested_at": offset_time(minute, start=NOW)}
        for minute, request in enumerate(requests)
    ]


def test_business_day_runs_in_time_order_and_restart_is_idempotent(
    warehouse_of, stop_before_release
):
    dish = {
        "id": "1",
        "name": "Soup",
        "category": "main",
        "price": 7,
        "cost": 1,
        "preparation_time": 5,
    }
    reorder = {"kind": "reorder", "restaurant_id": 1}
    warehouse = warehouse_of(
        **ONE_SITE,
        food_orders=[
            {},
            {"status": "pending"},
            {"status": "pending", "order_time": NOW, "total_amount": 100},
        ],
        order_items=[{"order_id": 2, "quantity": 4}],
        driver_locations=[{}],
        requests=with_sequential_timestamps(
            reorder,
            basket(("1", 1)),
            {"kind": "dish", "restaurant_id": 1, "payload": json.dumps(dish)},
            basket(("1", 2)),
            reorder,
            {"kind": "status", "order_id": 2, "new_status": "cancelled"},
            reorder,
            {"kind": "status", "order_id": 3, "new_status": "delivered"},
            {"kind": "dispatch", "order_id": 1},
            {"kind": "dispatch", "order_id": 3},
            {"kind": "status", "order_id": 3, "new_status": "delivered"},
            {"kind": "status", "order_id": 4, "new_status": "confirmed"},
        ),
    )
    args = warehouse, warehouse.base.requests, NOW, NOW + timedelta(days=1)
    with stop_before_release(after=2):
        run_business_day(*args)

    # New orders total 10 + 2 * 7. Only the reorder request at quantity 9 sees low stock. The closes report 20 and 124.
    assert to_sorted_rows(run_business_day(*args)) == [
        (1, 2, 24, 2, 1, 11, 13, 110, 2, 0, 144)
    ]
    rejected = to_sorted_rows(warehouse.read(REJECTED_REQUESTS), "request_id", "reason")
    assert rejected == [
        (8, "invalid_transition"),
        (9, "unknown_order"),
        (12, "unknown_order"),
    ]
    assert to_sorted_rows(warehouse.read("food_orders"), "id", "status") == [
        (2, "cancelled"),
        (4, "pending"),
        (5, "pending"),
    ]


def test_close_and_request_processing_limit_input_scans(warehouse_of, passes_over):
    warehouse = warehouse_of(
        **ONE_SITE,
        food_orders=[{}, {"status": "pending"}, {"order_time": offset_time(days=-3)}],
        order_items=[{}, {"order_id": 2}],
        reviews=[{"order_id": 3, "rating": 2}],
        requests=with_sequential_timestamps(
            basket(("1", 1)),
            {"kind": "status", "order_id": 2, "new_status": "cancelled"},
            {"kind": "customer", "customer_id": 1, "payload": "{}"},
            {"kind": "reorder", "restaurant_id": 1},
        ),
    )
    get_scan_counts = passes_over(warehouse, "food_orders", "inventory_items")
    close_chain(warehouse, NOW)
    assert get_scan_counts() == {"food_orders": 2, "inventory_items": 3}
    [(report,)] = to_sorted_rows(
        warehouse.read(reporting.PERFORMANCE_REPORTS), "report_data"
    )
    assert json.loads(report)["customer_satisfaction"]["avg_rating"] == 2

    get_scan_counts = passes_over(warehouse, "order_items", "requests")
    process_in_time_order(warehouse, warehouse.base.requests)
    assert get_scan_counts() == {"order_items": 2, "requests": 5}


def test_stock_is_adjusted_once_despite_duplicates_null_keys_and_prior_restocks(
    warehouse_of,
):
    cancel = {"kind": "status", "new_status": "cancelled"}
    warehouse = warehouse_of(
        **ONE_SITE,
        food_orders=[{"status": "pending"}, {"status": "pending"}],
        order_items=[
            {},
            *[{"id": 2, "order_id": 2, "quantity": 10}] * 2,
            {"order_id": 7},
            {"id": 9, "order_id": None},
        ],
        requests=[
            *(cancel | {"order_id": order_id} for order_id in (1, 2, None)),
            *[basket(("1", 30), request_id=4)] * 2,
            *(
                {"kind": "reorder", "restaurant_id": restaurant_id}
                for restaurant_id in (1, None)
            ),
            {"kind": None},
        ],
    )
    ordering.restock_cancellations(
        warehouse, warehouse.base.requests.where("request_id = 1")
    )
    process_in_time_order(warehouse, warehouse.base.requests)

    assert to_sorted_rows(warehouse.read("inventory_items"), "quantity") == [
        (12 + 1 + 20 - 30,)
    ]
    assert to_sorted_rows(warehouse.read(ordering.RESTOCKED_ORDERS), "order_id") == [
        (1,),
        (2,),
    ]
    assert to_sorted_rows(
        warehouse.read("order_items").where("quantity = 30"), "id", "order_id"
    ) == [(10, 8)]
    for table in ("purchase_orders", "inventory_logs"):
        assert to_sorted_rows(
            warehouse.read(table), "request_id", "inventory_item_id"
        ) == [(6, "1")]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_report_history_has_point_in_time_metrics(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = run_sql(folder, STATEMENTS["report_history_measures"])
    assert_same_rows(
        QUERIES["report_history"](spark, folder).drop("report_data"), expected
    )


def test_repeated_report_request_adds_version_without_double_counting_orders(
    warehouse_of,
):
    report = {
        "kind": "report",
        "restaurant_id": 1,
        "start_date": YESTERDAY,
        "end_date": NOW.date(),
    }
    request_rows = with_sequential_timestamps(
        report, basket(("1", 1)), report, basket(("1", 1), customer_id=2), report
    )
    warehouse = warehouse_of(**ONE_SITE, food_orders=[{}], requests=request_rows)
    requests = warehouse.base.requests
    reporting.answer_report_requests(warehouse, requests.where("request_id <= 4"))
    ordering.place_orders(warehouse, requests.where("request_id = 2"))
    history = reporting.answer_report_requests(
        warehouse, requests.where("kind = 'report'")
    ).toArrow()

    metrics = to_sorted_rows(
        history,
        "request_id",
        "version",
        "total_revenue",
        "unique_customers",
        "low_stock_items",
    )
    assert metrics == [(1, 1, 10, 1, 0), (3, 2, 20, 1, 0), (5, 3, 30, 2, 1)]
    reports = to_sorted_rows(history, "version", "report_data")
    stock_levels = [
        json.loads(report_json)["inventory"]["avg_stock_level"]
        for _, report_json in reports
    ]
    assert stock_levels == pytest.approx([120, 110, 100])


def test_report_is_recomputed_only_for_new_run_id(spark, warehouse_of):
    warehouse = warehouse_of(**ONE_SITE, food_orders=[{}], requests=[basket(("1", 3))])
    period = spark.createDataFrame(
        [(1, YESTERDAY, NOW.date())],
        "restaurant_id long, start_date date, end_date date",
    )

    def report_revenue(run_id: str) -> list[tuple]:
        return to_sorted_rows(
            reporting.store_reports(warehouse, period, NOW, run_id), "total_revenue"
        )

    assert report_revenue("morning") == [(10,)]
    ordering.place_orders(warehouse, warehouse.base.requests)
    assert (report_revenue("morning"), report_revenue("evening")) == ([(10,)], [(40,)])
    assert warehouse.read(reporting.PERFORMANCE_REPORTS).count() == 2
