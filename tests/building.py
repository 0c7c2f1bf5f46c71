"""Builders for small restaurant chain test datasets. All names, addresses and reviews are fictional."""

import json
import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from platewise.sources.schema import TABLES

NOON = datetime(2024, 4, 29, 12, tzinfo=timezone.utc)
YESTERDAY = NOON.date()
NOW = datetime(2024, 4, 30, 3, tzinfo=timezone.utc)

# Default column values, which tests can override. IDs auto-increment from 1.
DEFAULTS = {
    "restaurants": dict(
        name="Corner",
        location={"lon": 0.0, "lat": 0.0},
        type="restaurant",
        opening_date=date(2020, 1, 1),
        status="active",
        cuisine_type="thai",
        operating_hours="{}",
        contact_info="{}",
    ),
    "menu_items": dict(
        restaurant_id=1,
        name="Soup",
        category="main",
        price=10,
        cost=4,
        preparation_time=5,
    ),
    "inventory_items": dict(
        restaurant_id=1,
        name="Rice",
        category="dry",
        quantity=100,
        unit="kg",
        reorder_level=10,
        unit_cost=2,
    ),
    "customers": dict(name="Ada"),
    "food_orders": dict(
        customer_id=1,
        restaurant_id=1,
        order_time=NOON,
        status="delivered",
        total_amount=10,
        payment_status="completed",
    ),
    "order_items": dict(
        order_id=1, menu_item_id="1", quantity=1, unit_price=10, status="completed"
    ),
    "deliveries": dict(
        order_id=1,
        driver_id=1,
        status="delivered",
        pickup_time=NOON,
        delivery_address="{}",
    ),
    "staff": dict(restaurant_id=1, name="Bo", role="chef", hire_date=date(2020, 1, 1)),
    "reviews": dict(order_id=1, rating=5, review_date=NOON),
    "expenses": dict(
        restaurant_id=1, category="rent", amount=10, expense_date=YESTERDAY
    ),
    "driver_locations": dict(
        location={"lon": 0.0, "lat": 0.0}, status="available", reported_at=NOON
    ),
    "requests": dict(requested_at=NOW, received_at=NOW),
    "row_updates": dict(requested_at=NOW, received_at=NOW),
}


def offset_time(
    minutes: float = 0, days: float = 0, start: datetime = NOON
) -> datetime:
    return start + timedelta(minutes=minutes, days=days)


def point(lon, lat) -> dict:
    return {"lon": lon, "lat": lat}


def basket(*lines, **overrides) -> dict:
    """Build an order request from ``(dish_id, quantity)`` lines, defaulting to customer 1 and site 1."""
    payload = json.dumps(
        [{"menu_item_id": dish_id, "quantity": quantity} for dish_id, quantity in lines]
    )
    return {
        "kind": "order",
        "customer_id": 1,
        "restaurant_id": 1,
        "payload": payload,
        **overrides,
    }


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    table = TABLES[name]
    key_field = table.fields[0]
    decimal_cols = {
        field.name for field in table.fields if isinstance(field.dtype, DecimalType)
    }
    records = []
    for row_id, row in enumerate(rows, 1):
        assert set(row) <= set(
            table.columns
        ), f"{name} has no column {set(row) - set(table.columns)}"
        default_key = {
            key_field.name: (
                str(row_id) if key_field.dtype.typeName() == "string" else row_id
            )
        }
        common_defaults = {
            "created_at": NOON,
            "updated_at": NOON,
            "email": f"person{row_id}@mail.example",
        }
        row = default_key | common_defaults | DEFAULTS[name] | row
        records.append(
            {
                k: Decimal(str(v)) if k in decimal_cols and v is not None else v
                for k, v in row.items()
            }
        )
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def add_parquet_file(folder, name: str, table: pa.Table) -> None:
    """Add one Parquet file to a table's directory, simulating an upstream feed."""
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / "_unfinished")
    (path / "_unfinished").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_chain(folder, **tables: list[dict]) -> str:
    """Write all tables of a chain as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        add_parquet_file(folder, name, build_arrow_table(name, tables.get(name, [])))
    return str(folder)
