"""The tables of a chain: column types, defaults and the rules that values must meet."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from platewise.functions.numbers import to_column


class GeneratedDefault(Enum):
    """Defaults that are worked out at load time."""

    FRESH_ID = "fresh id"
    NOW = "now"


@dataclass(frozen=True)
class Field:
    name: str
    dtype: DataType
    required: bool = False
    max_length: int | None = None
    is_json: bool = False
    allowed: tuple[str, ...] = ()
    at_least: int | None = None
    at_most: int | None = None
    unique: bool = False
    parent: str | None = None
    default: object = None


@dataclass(frozen=True)
class Table:
    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        """Every column is nullable here, so that a row breaking a rule can be read and reported."""
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def keys(self) -> list[Field]:
        """The plain columns, other than the id, that must be unique or name a parent row."""
        plain = (
            each
            for each in self.fields
            if each.name != "id" and not isinstance(each.dtype, ArrayType)
        )
        return [each for each in plain if each.unique or each.parent]

    @property
    def settable(self) -> tuple[Field, ...]:
        """The columns that an edit may set: all between the id and the audit timestamps."""
        return self.fields[1 : self.columns.index("created_at")]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def rows_from(self, source: DataFrame, **values: Column | str) -> DataFrame:
        """New rows for this table, given as columns of ``source``. Columns not given are null."""
        given = {self.field(name): to_column(value) for name, value in values.items()}
        return source.select(
            *(
                given.get(f, F.lit(None)).cast(f.dtype).alias(f.name)
                for f in self.fields
            )
        )


TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(10, 2)
POINT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])

# The values that each status or type column may take.
SITE_TYPES = ("cloud_kitchen", "restaurant", "hybrid")
SITE_STATUSES = ("active", "inactive", "maintenance")
ORDER_STATUSES = (
    "pending",
    "confirmed",
    "preparing",
    "ready",
    "in_delivery",
    "delivered",
    "cancelled",
)
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")
LINE_STATUSES = ("pending", "preparing", "completed", "cancelled")
DELIVERY_STATUSES = ("assigned", "picked_up", "in_progress", "delivered", "failed")


def _build_entity_table(
    name: str, id_type: DataType, *fields: Field, nested: tuple[Field, ...] = ()
) -> Table:
    """A table with the id and the two audit timestamps that all business tables share."""
    key = Field(
        "id", id_type, required=True, unique=True, default=GeneratedDefault.FRESH_ID
    )
    stamps = (
        Field(stamp, TIMESTAMP, default=GeneratedDefault.NOW)
        for stamp in ("created_at", "updated_at")
    )
    return Table(name, (key, *fields, *stamps, *nested))


_RESTAURANT_ID = Field("restaurant_id", BIGINT, required=True, parent="restaurants")
_ORDER_ID = Field("order_id", BIGINT, required=True, parent="food_orders")
_NAME = Field("name", TEXT, required=True, max_length=100)
_CATEGORY = Field("category", TEXT, required=True, max_length=50)
_EMAIL = Field("email", TEXT, required=True, max_length=255, unique=True)
_PHONE = Field("phone", TEXT, max_length=20)
_PAYMENT_METHOD = Field("payment_method", TEXT, max_length=50)

KITCHENS = _build_entity_table(
    "kitchens",
    TEXT,
    Field("capacity", INT, required=True, at_least=1),
    Field("equipment", TEXT, required=True, is_json=True),
    Field("area_sqft", DecimalType(8, 2), required=True),
    Field("last_inspection_date", DATE),
    Field("safety_rating", INT, at_least=1, at_most=5),
)

RESTAURANTS = _build_entity_table(
    "restaurants",
    BIGINT,
    _NAME,
    Field("location", POINT, required=True),
    Field("type", TEXT, required=True, max_length=50, allowed=SITE_TYPES),
    Field("opening_date", DATE, required=True),
    Field("status", TEXT, max_length=20, allowed=SITE_STATUSES, default="active"),
    Field("cuisine_type", TEXT, required=True, max_length=50),
    Field("operating_hours", TEXT, required=True, is_json=True),
    Field("contact_info", TEXT, required=True, is_json=True),
    nested=(Field("kitchens", ArrayType(KITCHENS.schema)),),
)

MENU_ITEMS = _build_entity_table(
    "menu_items",
    TEXT,
    _RESTAURANT_ID,
    _NAME,
    Field("description", TEXT),
    _CATEGORY,
    Field("price", AMOUNT, required=True, at_least=0),
    Field("cost", AMOUNT, required=True, at_least=0),
    Field("preparation_time", INT, required=True),
    Field("allergens", ArrayType(TEXT)),
    Field("availability", BooleanType(), default=True),
    nested=(Field("ingredient_ids", ArrayType(TEXT), parent="inventory_items"),),
)

INVENTORY_ITEMS = _build_entity_table(
    "inventory_items",
    TEXT,
    _RESTAURANT_ID,
    _NAME,
    _CATEGORY,
    Field("quantity", AMOUNT, required=True),
    Field("unit", TEXT, required=True, max_length=20),
    Field("reorder_level", AMOUNT, required=True),
    Field("unit_cost", AMOUNT, required=True),
    Field("supplier_info", TEXT, is_json=True),
    Field("last_restock_date", TIMESTAMP),
    Field("expiry_date", DATE),
)

CUSTOMERS = _build_entity_table(
    "customers",
    BIGINT,
    _NAME,
    _EMAIL,
    _PHONE,
    Field("address", TEXT, is_json=True),
    Field("preferences", TEXT, is_json=True),
)

FOOD_ORDERS = _build_entity_table(
    "food_orders",
    BIGINT,
    Field("customer_id", BIGINT, required=True, parent="customers"),
    _RESTAURANT_ID,
    Field("order_time", TIMESTAMP, required=True),
    Field("status", TEXT, required=True, max_length=20, allowed=ORDER_STATUSES),
    Field("total_amount", AMOUNT, required=True),
    Field(
        "payment_status", TEXT, required=True, max_length=20, allowed=PAYMENT_STATUSES
    ),
    _PAYMENT_METHOD,
    Field("special_instructions", TEXT),
)

ORDER_ITEMS = _build_entity_table(
    "order_items",
    BIGINT,
    _ORDER_ID,
    Field("menu_item_id", TEXT, required=True, parent="menu_items"),
    Field("quantity", INT, required=True, at_least=1),
    Field("unit_price", AMOUNT, required=True),
    Field("special_instructions", TEXT),
    Field("status", TEXT, required=True, max_length=20, allowed=LINE_STATUSES),
)

DELIVERIES = _build_entity_table(
    "deliveries",
    BIGINT,
    _ORDER_ID,
    Field("driver_id", BIGINT),
    Field("status", TEXT, required=True, max_length=20, allowed=DELIVERY_STATUSES),
    Field("pickup_time", TIMESTAMP),
    Field("delivery_time", TIMESTAMP),
    Field("estimated_delivery_time", TIMESTAMP),
    Field("actual_delivery_time", TIMESTAMP),
    Field("delivery_address", TEXT, required=True, is_json=True),
    Field("delivery_notes", TEXT),
)

STAFF = _build_entity_table(
    "staff",
    BIGINT,
    _RESTAURANT_ID,
    _NAME,
    Field("role", TEXT, required=True, max_length=50),
    _EMAIL,
    _PHONE,
    Field("schedule", TEXT, is_json=True),
    Field("hourly_rate", AMOUNT),
    Field("hire_date", DATE, required=True),
)

REVIEWS = _build_entity_table(
    "reviews",
    BIGINT,
    _ORDER_ID,
    Field("rating", INT, required=True, at_least=1, at_most=5),
    Field("comments", TEXT),
    Field("review_date", TIMESTAMP, required=True),
    Field("response", TEXT),
    Field("response_date", TIMESTAMP),
)

EXPENSES = _build_entity_table(
    "expenses",
    BIGINT,
    _RESTAURANT_ID,
    _CATEGORY,
    Field("amount", AMOUNT, required=True),
    Field("description", TEXT),
    Field("expense_date", DATE, required=True),
    _PAYMENT_METHOD,
    Field("receipt_url", TEXT),
)

DRIVER_LOCATIONS = Table(
    "driver_locations",
    (
        Field("driver_id", BIGINT),
        Field("location", POINT),
        Field("status", TEXT),
        Field("reported_at", TIMESTAMP),
    ),
)

REQUESTS = Table(
    "requests",
    (
        Field("request_id", BIGINT),
        Field("kind", TEXT),
        Field("requested_at", TIMESTAMP),
        Field("received_at", TIMESTAMP),
        Field("restaurant_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("order_id", BIGINT),
        Field("staff_id", BIGINT),
        Field("new_status", TEXT),
        Field("start_date", DATE),
        Field("end_date", DATE),
        Field("payload", TEXT),
        Field("special_instructions", TEXT),
    ),
)

# A kitchen as a row of its own, which names the site that holds it.
SITE_KITCHENS = _build_entity_table(
    KITCHENS.name, TEXT, _RESTAURANT_ID, *KITCHENS.settable
)

# The column of ``row_updates`` that holds the id of the edited row, by its table.
UPDATE_KEY_COLUMNS = {
    RESTAURANTS: "restaurant_id",
    SITE_KITCHENS: "kitchen_id",
    MENU_ITEMS: "menu_item_id",
    INVENTORY_ITEMS: "inventory_item_id",
    CUSTOMERS: "customer_id",
    FOOD_ORDERS: "order_id",
    ORDER_ITEMS: "order_item_id",
    DELIVERIES: "delivery_id",
    STAFF: "staff_id",
    REVIEWS: "review_id",
    EXPENSES: "expense_id",
}

# An edit has one column for each key and each settable column of any table. Quantities are all decimal.
_UPDATE_COLUMN_TYPES = {
    "update_id": BIGINT,
    "table_name": TEXT,
    "requested_at": TIMESTAMP,
    "received_at": TIMESTAMP,
    "set_columns": ArrayType(TEXT),
    **{key: table.field("id").dtype for table, key in UPDATE_KEY_COLUMNS.items()},
    **{
        field.name: field.dtype
        for table in UPDATE_KEY_COLUMNS
        for field in table.settable
    },
    "quantity": AMOUNT,
}
ROW_UPDATES = Table(
    "row_updates",
    tuple(Field(name, dtype) for name, dtype in _UPDATE_COLUMN_TYPES.items()),
)

# Business tables in tiers: a table's parents are all in earlier tiers.
DEPENDENCY_TIERS = (
    (RESTAURANTS, CUSTOMERS),
    (FOOD_ORDERS, MENU_ITEMS, INVENTORY_ITEMS, STAFF, EXPENSES),
    (ORDER_ITEMS, DELIVERIES, REVIEWS),
)
BUSINESS_TABLES = tuple(table for tier in DEPENDENCY_TIERS for table in tier)
TABLES = {
    table.name: table
    for table in (*BUSINESS_TABLES, DRIVER_LOCATIONS, REQUESTS, ROW_UPDATES)
}

# Finished orders of closed days. It has the columns of ``food_orders``.
ORDER_ARCHIVE = "order_archive"
