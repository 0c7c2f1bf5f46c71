"""Tests for customer updates, menu item upserts and review merges."""

import json
from decimal import Decimal

from platewise import Chain, Warehouse
from platewise.operators.versions import current_reviews
from platewise.plans import master_data
from platewise.plans.ledger import REJECTED_REQUESTS
from tests.building import NOON, NOW, offset_time
from tests.comparing import assert_same_rows, to_sorted_rows


def update(offset_minutes: int, customer_id: int = 1, **values) -> dict:
    requested_at = offset_time(offset_minutes, start=NOW)
    return {
        "kind": "customer",
        "customer_id": customer_id,
        "payload": json.dumps(values),
        "requested_at": requested_at,
    }


def dish(offset_minutes: int, **overrides) -> dict:
    payload = {
        "id": "NEW",
        "name": "Stew",
        "category": "main",
        "price": 2.675,
        "cost": 1,
        "preparation_time": 9,
        **overrides,
    }
    return {
        "kind": "dish",
        "restaurant_id": 1,
        "payload": json.dumps(payload),
        "requested_at": offset_time(offset_minutes, start=NOW),
    }


def test_accepted_updates_are_timestamped_and_audited_exactly_once(
    warehouse_of, stop_before_release
):
    warehouse = warehouse_of(
        customers=[{"phone": "1"}, {}],
        requests=[
            update(3, email="ignored"),
            update(1, phone=None, name="Eve"),
            update(2, name=None),
            update(1, 9),
        ],
    )
    with stop_before_release():
        master_data.update_customers(warehouse, warehouse.base.requests)
    for _ in range(2):
        customers_df = master_data.update_customers(warehouse, warehouse.base.requests)

    assert to_sorted_rows(customers_df.drop("address", "preferences")) == [
        (1, "Eve", "person1@mail.example", None, offset_time(3, start=NOW), 2),
        (2, "Ada", "person2@mail.example", None, NOON, 0),
    ]
    audit_log_df = warehouse.read(master_data.CUSTOMER_AUDIT_LOG)
    assert to_sorted_rows(
        audit_log_df,
        "request_id",
        "changed_columns",
        "old_name",
        "new_name",
        "old_phone",
        "new_phone",
    ) == [
        (1, "", "Eve", "Eve", None, None),
        (2, "name,phone", "Ada", "Eve", "1", None),
    ]
    rejected = to_sorted_rows(warehouse.read(REJECTED_REQUESTS), "request_id", "reason")
    assert rejected == [(3, "name_required"), (4, "unknown_customer")]


def test_menu_item_upsert_preserves_ingredients_on_update_and_applies_defaults_on_insert(
    warehouse_of,
):
    warehouse = warehouse_of(
        restaurants=[{}],
        menu_items=[{"ingredient_ids": ["rice"]}],
        requests=[
            dish(1, id="1", availability=None),
            dish(2, availability=False),
            dish(3),
            dish(4, price="3"),
        ],
    )
    for _ in range(2):
        menu_items_df = master_data.upsert_menu_items(
            warehouse, warehouse.base.requests
        )
    assert to_sorted_rows(
        menu_items_df,
        "id",
        "price",
        "availability",
        "ingredient_ids",
        "created_at",
        "updated_at",
    ) == [
        ("1", Decimal("2.68"), None, ["rice"], NOON, offset_time(1, start=NOW)),
        (
            "new",
            Decimal("2.68"),
            True,
            None,
            offset_time(2, start=NOW),
            offset_time(3, start=NOW),
        ),
    ]
    assert to_sorted_rows(
        warehouse.read(REJECTED_REQUESTS), "request_id", "reason"
    ) == [(4, "bad_price")]


def test_merge_reviews_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    reviews_df = Chain.open(spark, awkward_dir).reviews
    warehouse = Warehouse(spark, tmp_path)
    for bucket in (2, 0, 2, 1):
        merged_df = master_data.merge_reviews(
            warehouse, reviews_df.where(f"pmod(hash(id, updated_at), 3) = {bucket}")
        )
    assert_same_rows(merged_df, current_reviews(reviews_df))
