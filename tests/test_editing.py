"""Tests for row updates against a sequential pure-Python reference implementation."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platewise import Chain, Warehouse
from platewise.operators import edits
from platewise.plans import closing, editing
from platewise.sources.schema import (
    BUSINESS_TABLES,
    UPDATE_KEY_COLUMNS,
    ORDER_ITEMS,
    Field,
)
from tests.building import NOON, NOW, offset_time
from tests.comparing import to_sorted_rows

TABLES_BY_NAME = {table.name: table for table in UPDATE_KEY_COLUMNS}


def edit(offset_minutes: int, table_name: str, target_id, **values) -> dict:
    metadata = {
        "table_name": table_name,
        UPDATE_KEY_COLUMNS[TABLES_BY_NAME[table_name]]: target_id,
        "set_columns": list(values),
    }
    return metadata | values | {"requested_at": offset_time(offset_minutes, start=NOW)}


def satisfies_constraints(field: Field, value) -> bool:
    if value is None:
        return not field.required
    if field.is_json:
        try:
            json.loads(value, parse_constant=int)
        except ValueError:
            return False
    return (
        (field.max_length is None or len(value) <= field.max_length)
        and (not field.allowed or value in field.allowed)
        and (field.at_least is None or value >= field.at_least)
        and (field.at_most is None or value <= field.at_most)
    )


def get_expected_outcome(update: dict, tables: dict) -> str:
    table = TABLES_BY_NAME.get(update["table_name"])
    columns = update["set_columns"]
    row = table and tables[table.name].get(update[UPDATE_KEY_COLUMNS[table]])
    if not row:
        return "unknown_row"
    fields = [field for field in table.settable if field.name in (columns or [])]
    if not columns or len(fields) != len(columns):
        return "bad_columns"
    if not all(satisfies_constraints(field, update[field.name]) for field in fields):
        return "bad_value"
    if table is ORDER_ITEMS and "quantity" in columns and update["quantity"] % 1:
        return "bad_value"
    other_emails = (
        other["email"] for other in tables[table.name].values() if other is not row
    )
    if "email" in columns and update["email"] in other_emails:
        return "duplicate_email"
    if any(
        field.parent and update[field.name] not in tables[field.parent]
        for field in fields
    ):
        return "unknown_reference"
    return "accepted"


def apply_updates_sequentially(data_dir: str) -> tuple[list[tuple], dict]:
    """Apply updates in request order and return the outcomes and each table's final rows keyed by ID."""

    def read_sorted_rows(table_name: str, sort_column: str) -> list[dict]:
        return (
            pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            .sort_by(sort_column)
            .to_pylist()
        )

    tables = {
        table.name: {
            row["id"]: row for row in read_sorted_rows(table.name, "updated_at")
        }
        for table in BUSINESS_TABLES
    }
    tables["kitchens"] = {}
    for site_id, site in sorted(tables["restaurants"].items()):
        for kitchen in filter(None, site["kitchens"] or []):
            kitchen["restaurant_id"] = site_id
            if kitchen["id"] is not None:
                tables["kitchens"].setdefault(kitchen["id"], kitchen)

    rejected, accepted = [], []
    updates = {
        update["update_id"]: update
        for update in read_sorted_rows("row_updates", "update_id")
    }
    for update in sorted(updates.values(), key=lambda record: record["requested_at"]):
        table_name, outcome = update["table_name"], get_expected_outcome(update, tables)
        if outcome != "accepted":
            rejected.append(
                (update["update_id"], table_name, outcome, None, None, None)
            )
            continue
        row, columns = tables[table_name][
            update[UPDATE_KEY_COLUMNS[TABLES_BY_NAME[table_name]]]
        ], sorted(update["set_columns"])
        accepted.append(
            (
                update,
                row,
                ",".join(column for column in columns if row[column] != update[column]),
            )
        )
        row.update(
            {column: update[column] for column in columns},
            updated_at=update["requested_at"],
        )

    def build_outcome_row(update: dict, row: dict, changed_columns: str) -> tuple:
        final_columns = ",".join(
            column
            for column in sorted(update["set_columns"])
            if row[column] == update[column]
        )
        return (
            update["update_id"],
            update["table_name"],
            "accepted",
            changed_columns,
            final_columns,
            row["updated_at"],
        )

    return (
        sorted([*rejected, *(build_outcome_row(*entry) for entry in accepted)]),
        tables,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_outcomes_and_tables_match_sequential_updates(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    warehouse = Warehouse(spark, tmp_path, Chain.open(spark, folder))
    expected_outcomes, expected_tables = apply_updates_sequentially(folder)
    assert (
        to_sorted_rows(editing.update_rows(warehouse, warehouse.base.row_updates))
        == expected_outcomes
    )
    assert len({outcome[2] for outcome in expected_outcomes}) == 6

    def pop_kitchens(sites) -> Counter:
        entries = (
            (site["id"], kitchen or {})
            for site in sites
            for kitchen in site.pop("kitchens") or []
        )
        return Counter(
            frozenset(({"restaurant_id": site_id} | kitchen).items())
            for site_id, kitchen in entries
        )

    actual_tables = {
        table.name: warehouse.read(table.name).toArrow().sort_by("id").to_pylist()
        for table in BUSINESS_TABLES
    }
    assert pop_kitchens(actual_tables["restaurants"]) == pop_kitchens(
        expected_tables["restaurants"].values()
    )
    for table_name, rows in actual_tables.items():
        assert rows == [
            row for _, row in sorted(expected_tables[table_name].items())
        ], table_name


def test_updates_reassign_emails_and_kitchens_idempotently(
    warehouse_of, stop_before_release
):
    kitchen = {"id": "k", "capacity": 4, "equipment": "[]"}
    warehouse = warehouse_of(
        restaurants=[{"kitchens": [kitchen]}, {}],
        customers=[{"email": "a"}, {"email": "b"}],
        staff=[{"phone": "1"}],
        row_updates=[
            edit(1, "customers", 2, email="a"),
            edit(2, "customers", 1, email="c", name="Ada"),
            edit(3, "customers", 2, email="a"),
            edit(4, "kitchens", "k", restaurant_id=2),
            edit(5, "staff", 1, restaurant_id=2, phone=None),
            edit(6, "staff", 1, restaurant_id=9),
            edit(7, "staff", 1, role=None),
            edit(8, "staff", 9, role="cook"),
        ],
    )
    with stop_before_release():
        editing.update_rows(warehouse, warehouse.base.row_updates)
    for _ in range(2):
        outcomes_df = editing.update_rows(warehouse, warehouse.base.row_updates)

    expected_rejections = [
        (1, "duplicate_email"),
        (6, "unknown_reference"),
        (7, "bad_value"),
        (8, "unknown_row"),
    ]
    assert (
        outcomes_df.count() == 8
        and to_sorted_rows(
            warehouse.read(editing.REJECTED_EDITS), "update_id", "reason"
        )
        == expected_rejections
    )
    assert to_sorted_rows(
        warehouse.read(editing.CUSTOMER_EDIT_LOG).drop("changed_at")
    ) == [
        (2, 1, "email", '{"email":"a","name":"Ada"}', '{"email":"c","name":"Ada"}'),
        (3, 2, "email", '{"email":"b"}', '{"email":"a"}'),
    ]
    assert to_sorted_rows(
        warehouse.read("staff"), "restaurant_id", "phone", "updated_at"
    ) == [(2, None, offset_time(5, start=NOW))]
    sites_df = warehouse.read("restaurants").selectExpr(
        "id", "updated_at", "kitchens.updated_at AS stamps"
    )
    assert to_sorted_rows(sites_df) == [
        (1, NOON, []),
        (2, NOON, [offset_time(4, start=NOW)]),
    ]


def test_scans_each_table_once_for_updated_and_referenced_rows(
    warehouse_of, passes_over
):
    updates = [
        edit(1, "food_orders", 1, status="ready"),
        edit(2, "order_items", 1, order_id=2, menu_item_id="1"),
    ]
    warehouse = warehouse_of(
        food_orders=[{}, {}], menu_items=[{}], order_items=[{}], row_updates=updates
    )
    get_scan_counts = passes_over(warehouse, "food_orders", "menu_items")
    assert (
        to_sorted_rows(
            editing.update_rows(warehouse, warehouse.base.row_updates), "outcome"
        )
        == [("accepted",)] * 2
    )
    assert get_scan_counts() == {"food_orders": 1, "menu_items": 1}
    assert to_sorted_rows(warehouse.read("food_orders"), "id", "updated_at") == [
        (1, offset_time(1, start=NOW)),
        (2, NOON),
    ]


def test_update_files_are_partitioned_by_table(chain_of):
    updates = [
        edit(1, "staff", 1, phone="1"),
        edit(2, "customers", 1, phone="2"),
        edit(3, "staff", 2, phone="3"),
    ]
    partitioned_edits = edits.partition_edits(chain_of(row_updates=updates).row_updates)
    staff_edits_df = edits.get_table_edits(partitioned_edits, TABLES_BY_NAME["staff"])
    files = to_sorted_rows(staff_edits_df.selectExpr("input_file_name()").distinct())
    assert (
        sum(pq.read_metadata(file).num_rows for (file,) in files)
        == staff_edits_df.count()
        == 2
    )


def test_edge_case_updates_get_one_outcome_each_and_archived_orders_are_reference_only(
    warehouse_of,
):
    warehouse = warehouse_of(
        restaurants=[{}],
        food_orders=[{}],
        deliveries=[{"order_id": 5}],
        row_updates=[
            *[edit(1, "deliveries", 1, order_id=1) | {"update_id": 1}] * 2,
            edit(2, "food_orders", 1, status="ready"),
            edit(3, "deliveries", None, order_id=1),
            edit(4, "deliveries", 1, order_id=None),
            edit(5, "deliveries", 1, order_id=9),
            edit(6, "deliveries", 1, restaurant_id=9),
            edit(7, "deliveries", 1) | {"set_columns": None},
            edit(8, "deliveries", 1) | {"set_columns": [None]},
            *(
                edit(9, "deliveries", 1, order_id=1) | {"table_name": name}
                for name in (None, "", "Deliveries")
            ),
        ],
    )
    closing.close_chain(warehouse, NOW)
    outcomes = to_sorted_rows(
        editing.update_rows(warehouse, warehouse.base.row_updates),
        "update_id",
        "table_name",
        "outcome",
    )
    assert outcomes == [
        (1, "deliveries", "accepted"),
        (3, "food_orders", "unknown_row"),
        (4, "deliveries", "unknown_row"),
        (5, "deliveries", "bad_value"),
        (6, "deliveries", "unknown_reference"),
        *((update_id, "deliveries", "bad_columns") for update_id in (7, 8, 9)),
        (10, None, "unknown_row"),
        (11, "", "unknown_row"),
        (12, "Deliveries", "unknown_row"),
    ]
    assert (
        to_sorted_rows(
            warehouse.read(editing.REJECTED_EDITS), "update_id", "table_name", "reason"
        )
        == outcomes[1:]
    )
