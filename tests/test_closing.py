"""Tests for the end-of-day close, order archiving and view publishing."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from platewise import Chain, Warehouse
from platewise.plans import closing, publishing, purchasing, reporting
from platewise.quality.constraints import check_references
from platewise.sources.schema import ORDER_ARCHIVE
from platewise.sources.warehouse import Append
from platewise.views.sales import daily_revenue
from tests.building import (
    NOW,
    YESTERDAY,
    add_parquet_file,
    build_arrow_table,
    offset_time,
    write_chain,
)
from tests.comparing import assert_same_rows, to_sorted_rows

TWO_SITES = dict(
    restaurants=[{}, {"status": "inactive"}],
    customers=[{}],
    menu_items=[{}],
    inventory_items=[{"quantity": 3}, {}, {"restaurant_id": 2, "quantity": 3}],
    food_orders=[
        {},
        {"status": "cancelled", "total_amount": 30},
        {"status": "pending", "total_amount": 5},
        {"restaurant_id": 2},
        {"order_time": offset_time(days=-2), "total_amount": 7},
    ],
    order_items=[{}],
)


def test_nightly_close_is_atomic_and_idempotent(warehouse_of, stop_before_release):
    warehouse = warehouse_of(**TWO_SITES)
    with stop_before_release():
        closing.close_chain(warehouse, NOW)
    assert Warehouse(warehouse.spark, warehouse.folder).tables == []
    for _ in range(2):
        summary = closing.close_chain(warehouse, NOW)

    assert to_sorted_rows(summary) == [(1, YESTERDAY, 10, 1, 10, 2, 1, 45)]
    assert to_sorted_rows(warehouse.read(ORDER_ARCHIVE), "id") == [(1,), (2,)]
    assert_same_rows(warehouse.chain().orders, warehouse.base.food_orders)
    purchases = warehouse.read(purchasing.PURCHASE_ORDERS)
    assert to_sorted_rows(purchases, "quantity", "expected_delivery_date") == [
        (17, date(2024, 5, 2))
    ]
    for table in (
        purchasing.INVENTORY_LOGS,
        closing.PERFORMANCE_REPORTS,
        closing.DAILY_SUMMARIES,
    ):
        assert warehouse.read(table).count() == 1


def test_close_after_backfill_still_reorders_and_reports(warehouse_of):
    warehouse = warehouse_of(**TWO_SITES)
    closing.backfill(warehouse, YESTERDAY, YESTERDAY)
    assert to_sorted_rows(closing.close_chain(warehouse, NOW)) == [
        (1, YESTERDAY, 10, 1, 10, 2, 1, 45)
    ]
    assert warehouse.read(closing.DAILY_SUMMARIES).count() == 1


def test_close_does_not_reuse_midday_report(spark, warehouse_of):
    warehouse = warehouse_of(restaurants=[{}], food_orders=[{}])
    period = spark.createDataFrame(
        [(1, YESTERDAY, YESTERDAY)],
        "restaurant_id long, start_date date, end_date date",
    )
    reporting.store_reports(warehouse, period, offset_time(1))
    warehouse.publish(
        Append(
            "food_orders", warehouse.base.food_orders.withColumn("id", F.col("id") + 1)
        )
    )
    assert to_sorted_rows(
        closing.close_chain(warehouse, NOW), "total_revenue", "report_revenue"
    ) == [(20, 20)]
    assert warehouse.read(reporting.PERFORMANCE_REPORTS).count() == 2


def test_second_nightly_close_does_not_rewrite_other_date_partitions(warehouse_of):
    orders = [
        {"order_time": offset_time(days=day), "status": status}
        for day in range(4)
        for status in ("delivered", "pending")
    ]
    warehouse = warehouse_of(restaurants=[{}], food_orders=orders)
    warehouse.compact("food_orders")
    closing.close_chain(warehouse, NOW)
    files_before = set(warehouse.read("food_orders").inputFiles())
    closing.close_chain(warehouse, NOW + timedelta(days=1))
    live_orders = warehouse.read("food_orders")
    assert (
        len(files_before) == 4
        and len(files_before & set(live_orders.inputFiles())) == 3
    )
    assert [order_id for (order_id,) in to_sorted_rows(live_orders, "id")] == [
        2,
        4,
        5,
        6,
        7,
        8,
    ]


def test_downstream_warehouse_reports_include_archived_orders(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(**TWO_SITES)
    closed_days = spark.createDataFrame(
        [(1, YESTERDAY)] * 2, "restaurant_id bigint, business_date date"
    )
    for _ in range(2):
        locations = closing.archive_orders(warehouse, closed_days)
    assert [
        location for _, location in to_sorted_rows(locations, "order_id", "stored_in")
    ] == ["archive"] * 2 + ["live"] * 3

    chain = Warehouse(spark, tmp_path, warehouse.chain()).chain()
    assert_same_rows(daily_revenue(chain), daily_revenue(warehouse.base))
    assert check_references(chain).isEmpty()


def test_interrupted_backfill_resumes_without_zeroing_archived_days(
    warehouse_of, stop_before_release
):
    warehouse = warehouse_of(**TWO_SITES)
    start_date = YESTERDAY - timedelta(2)
    with stop_before_release(after=1):
        closing.backfill(warehouse, start_date, YESTERDAY, days_per_release=2)
    assert warehouse.read(closing.DAILY_SUMMARIES).count() == 2

    expected = [
        (1, start_date, 7, 1, 7, 1),
        (1, start_date + timedelta(1), 0, 0, 0, 0),
        (1, YESTERDAY, 10, 1, 10, 2),
    ]
    assert (
        to_sorted_rows(
            closing.backfill(warehouse, start_date, YESTERDAY, days_per_release=2)
        )
        == expected
    )
    assert warehouse.release == 2
    assert (
        to_sorted_rows(closing.backfill(warehouse, start_date, YESTERDAY)) == expected
    )
    with pytest.raises(ValueError, match="before it starts"):
        closing.backfill(warehouse, YESTERDAY, start_date)


def test_interrupted_refresh_keeps_previous_views_and_restart_replaces_them(
    spark, tmp_path, stop_before_release
):
    data_dir = write_chain(tmp_path / "data", **TWO_SITES)

    def open_warehouse() -> Warehouse:
        return Warehouse(spark, tmp_path / "views", Chain.open(spark, data_dir))

    assert ("daily_revenue", 3, 27) in to_sorted_rows(
        publishing.refresh_views(open_warehouse(), NOW)
    )
    add_parquet_file(
        data_dir,
        "food_orders",
        build_arrow_table("food_orders", [{"id": 9, "total_amount": 100}]),
    )
    with stop_before_release():
        publishing.refresh_views(open_warehouse(), NOW)
    assert to_sorted_rows(open_warehouse().read("daily_revenue"), "total_revenue") == [
        (7,),
        (10,),
        (10,),
    ]

    totals = to_sorted_rows(publishing.refresh_views(open_warehouse(), NOW))
    assert len(totals) == 10 and {
        ("daily_revenue", 3, 127),
        ("feedback_analysis", 0, 0),
    } <= set(totals)


def test_late_arriving_order_updates_daily_revenue_and_next_day_growth(
    spark, warehouse_of, stop_before_release
):
    days = [0, 2, 4, 5, 2, 3]
    warehouse = warehouse_of(
        restaurants=[{}],
        food_orders=[{"order_time": offset_time(days=day - 5)} for day in days],
    )
    on_time = warehouse.base.food_orders.where("id <= 4")
    late = warehouse.base.food_orders.where("id > 4")
    publishing.add_revenue_load(warehouse, "first", on_time)
    with stop_before_release():
        publishing.add_revenue_load(warehouse, "second", late)
    with patch.object(warehouse, "publish", wraps=warehouse.publish) as publish_spy:
        for _ in range(2):
            revenue = publishing.add_revenue_load(warehouse, "second", late)

    assert_same_rows(
        revenue.drop("late_orders"),
        daily_revenue(warehouse.base).drop("restaurant_name"),
    )
    assert [call.args[0].rows.count() for call in publish_spy.call_args_list] == [3]
