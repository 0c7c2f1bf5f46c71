"""Test that streams produce the same tables regardless of micro-batching, arrival order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platewise import Chain, Warehouse
from platewise.catalog import STREAMS
from platewise.plans.ledger import REJECTED_REQUESTS
from platewise.plans.master_data import CUSTOMER_AUDIT_LOG
from platewise.streaming import monitors, requests
from platewise.streaming.feeds import run_available_now, read_feed
from tests.building import add_parquet_file, build_arrow_table, basket, write_chain
from tests.comparing import STATEMENTS, assert_same_rows, to_sorted_rows, run_sql

NUM_PARTS = 3


class CrashingWarehouse(Warehouse):
    """A warehouse that writes all files for its second release, then fails before committing them."""

    def publish(self, *changes) -> None:
        def crash():
            raise OSError("stopped for the test")

        super().publish(*changes, *([crash] if self.release == 1 else []))


def feed_in_parts(spark, data_dir: str, folder: Path, name: str) -> Warehouse:
    """Run a stream on interleaved input batches, simulating a crash before one commit and after another."""
    job, *tables = STREAMS[name]

    def write_batch(batch_index: int) -> None:
        for table in tables:
            rows = pq.read_table(Path(data_dir, f"{table}.parquet"))
            add_parquet_file(
                folder / "feeds",
                table,
                rows.take(list(range(batch_index, len(rows), NUM_PARTS))),
            )

    def run_stream(warehouse_cls: type[Warehouse]) -> Warehouse:
        warehouse = warehouse_cls(spark, folder / "tables", Chain.open(spark, data_dir))
        run_available_now(
            job(
                warehouse,
                *(read_feed(spark, folder / "feeds", table, 1) for table in tables),
            )
        )
        return warehouse

    write_batch(0)
    write_batch(1)
    with pytest.raises(Exception, match="stopped for the test"):
        run_stream(CrashingWarehouse)
    write_batch(2)
    run_stream(Warehouse)

    # Simulate a crash after the last batch is published but before Spark commits it to the checkpoint.
    commit_files = list(folder.glob(f"tables/_streams/*/commits/*{NUM_PARTS - 1}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    warehouse = run_stream(Warehouse)
    assert warehouse.release == NUM_PARTS
    return warehouse


@pytest.fixture(scope="module")
def streamed(spark, awkward_dir, tmp_path_factory, ahead):
    futures = {
        name: ahead(
            feed_in_parts, spark, awkward_dir, tmp_path_factory.mktemp(name), name
        )
        for name in STREAMS
    }
    return lambda name: futures[name].result()


@pytest.fixture
def expected(awkward_dir):
    return lambda name, sql_suffix="": run_sql(
        awkward_dir, f"{STATEMENTS[name]} {sql_suffix}"
    )


def test_order_intake(streamed, expected):
    warehouse = streamed("order-intake")
    assert_same_rows(
        requests.get_hourly_intake(warehouse), expected("stream_order_intake")
    )

    accepted = expected("place_orders", "WHERE outcome = 'accepted'")
    inserted_counts = {
        "food_orders": len(accepted),
        "order_items": sum(accepted["line_count"].to_pylist()),
    }
    for table, count in inserted_counts.items():
        ids = to_sorted_rows(warehouse.read(table), "id")
        assert len(set(ids)) == len(ids) == warehouse.base.table(table).count() + count
    rejected = to_sorted_rows(
        expected("place_orders", "WHERE outcome <> 'accepted'"), "request_id", "outcome"
    )
    assert (
        to_sorted_rows(warehouse.read(REJECTED_REQUESTS), "request_id", "reason")
        == rejected
    )


def test_order_status(streamed, expected):
    warehouse = streamed("order-status")
    assert_same_rows(
        requests.get_order_statuses(warehouse), expected("stream_order_status")
    )
    unmatched_requests = expected(
        "apply_status_changes", "WHERE outcome = 'unknown_order'"
    )
    assert to_sorted_rows(
        warehouse.read(REJECTED_REQUESTS), "request_id"
    ) == to_sorted_rows(unmatched_requests, "request_id")


def test_low_stock_alerts(streamed, expected):
    assert_same_rows(
        streamed("low-stock-alerts").read(requests.LOW_STOCK_ALERTS),
        expected("stream_low_stock_alerts"),
    )


def test_customer_updates(streamed, expected):
    warehouse = streamed("customer-updates")
    assert_same_rows(
        requests.updated_customers(warehouse), expected("stream_customer_updates")
    )
    assert_same_rows(warehouse.read(CUSTOMER_AUDIT_LOG), expected("customer_audit_log"))
    assert warehouse.read("customers").count() == warehouse.base.customers.count()


def test_hourly_sales(streamed, expected):
    assert_same_rows(
        streamed("hourly-sales").read(monitors.HOURLY_SALES),
        expected("stream_hourly_sales"),
    )


def test_driver_positions(streamed, expected):
    assert_same_rows(
        streamed("driver-positions").read(monitors.DRIVER_POSITIONS),
        expected("stream_driver_positions"),
    )


def test_delivery_punctuality(streamed, expected):
    assert_same_rows(
        monitors.get_delivery_punctuality(streamed("delivery-punctuality")),
        expected("stream_delivery_punctuality"),
    )


def test_feedback(streamed, expected):
    assert_same_rows(
        monitors.get_site_feedback(streamed("feedback")), expected("stream_feedback")
    )


# Stream name -> (parent table, input row referencing parent ID 2, output table that gains a row once it exists).
NEW_PARENTS = {
    "order-intake": ("customers", basket(("1", 1), customer_id=2), "order_items"),
    "order-status": (
        "food_orders",
        {"kind": "status", "order_id": 2},
        requests.ORDER_STATUSES,
    ),
    "low-stock-alerts": (
        "customers",
        basket(("1", 95), customer_id=2),
        requests.LOW_STOCK_ALERTS,
    ),
    "customer-updates": (
        "customers",
        {"kind": "customer", "customer_id": 2, "payload": "{}"},
        CUSTOMER_AUDIT_LOG,
    ),
    "feedback": ("food_orders", {"order_id": 2}, monitors.SITE_FEEDBACK),
}


def counts_around_a_new_parent(spark, folder: Path, name: str) -> list[int]:
    """Return output counts for a row streamed before and after its parent is inserted below an empty warehouse layer."""
    (job, source_table), (parent_table, row, output_table) = (
        STREAMS[name],
        NEW_PARENTS[name],
    )
    seed_tables = dict.fromkeys(
        ["restaurants", "customers", "food_orders", "inventory_items"], [{}]
    )
    data_dir = write_chain(
        folder / "data",
        **seed_tables,
        menu_items=[{"ingredient_ids": ["1"]}],
        **{source_table: [row]},
    )
    warehouse = Warehouse(
        spark,
        folder / "tables",
        Warehouse(spark, folder / "layer", Chain.open(spark, data_dir)).chain(),
    )
    query = job(warehouse, read_feed(spark, data_dir, source_table)).start()
    try:
        query.processAllAvailable()
        count_before = warehouse.read(output_table).count()
        add_parquet_file(
            data_dir, parent_table, build_arrow_table(parent_table, [{}, {}]).slice(1)
        )
        add_parquet_file(
            data_dir, source_table, build_arrow_table(source_table, [row, row]).slice(1)
        )
        query.processAllAvailable()
        return [count_before, warehouse.read(output_table).count()]
    finally:
        query.stop()


def test_running_stream_picks_up_newly_inserted_parent_rows(spark, tmp_path, ahead):
    futures = {
        name: ahead(counts_around_a_new_parent, spark, tmp_path / name, name)
        for name in NEW_PARENTS
    }
    assert {name: future.result() for name, future in futures.items()} == dict.fromkeys(
        NEW_PARENTS, [0, 1]
    )
