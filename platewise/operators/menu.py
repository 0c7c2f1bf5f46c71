"""Bulk validation and upsert of menu items."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions import documents
from platewise.functions.numbers import PRICE_TYPE
from platewise.operators.joins import flag_known_keys
from platewise.operators.versions import REQUEST_ORDER, get_requests_by_kind
from platewise.sources.schema import MENU_ITEMS

MAX_AMOUNT = Decimal("99999999.99")


def dish_requests(requests: DataFrame) -> DataFrame:
    return get_requests_by_kind(requests, "dish", "restaurant_id", "payload")


def validate_dishes(restaurants: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request with its validation ``outcome`` and the typed ``dish`` parsed from its payload.

    A missing availability defaults to true; an explicit null is preserved.
    """
    document = F.col("document")
    required_fields = {
        "id": F.lower(documents.as_string(document["id"])),
        "name": _parse_text(document["name"], MENU_ITEMS.field("name").max_length),
        "category": _parse_text(
            document["category"], MENU_ITEMS.field("category").max_length
        ),
        "price": _parse_amount(document["price"]),
        "cost": _parse_amount(document["cost"]),
        "preparation_time": documents.as_integer(document["preparation_time"]),
    }
    raw_availability = document["availability"]
    default = MENU_ITEMS.field("availability").default
    dish = F.struct(
        *(value.alias(name) for name, value in required_fields.items()),
        F.when(raw_availability.isNull(), default)
        .otherwise(documents.as_boolean(raw_availability))
        .alias("availability"),
        "restaurant_id",
    )
    outcome = F.coalesce(
        F.when(~F.col("is_known"), "unknown_site"),
        F.when(document.isNull(), "bad_payload"),
        *(
            F.when(F.col("dish")[name].isNull(), f"bad_{name}")
            for name in required_fields
        ),
        F.when(
            F.col("dish.availability").isNull()
            & ~documents.is_json_null(raw_availability),
            "bad_availability",
        ),
        F.lit("accepted"),
    )
    return (
        flag_known_keys(requests, "restaurant_id", restaurants, "is_known")
        .withColumn(
            "document",
            documents.extract_json_fields("payload", *required_fields, "availability"),
        )
        .withColumn("dish", dish)
        .select(*requests.columns, outcome.alias("outcome"), "dish")
    )


def price_changes(validated_requests: DataFrame) -> DataFrame:
    """Return the ``menu_item_id`` and ``offer`` (site and price) of each accepted request."""
    offer = F.struct("dish.restaurant_id", "dish.price").alias("offer")
    accepted = validated_requests.where(F.col("outcome") == "accepted")
    return accepted.select(
        *REQUEST_ORDER, F.col("dish.id").alias("menu_item_id"), offer
    )


def upsert_menu(menu: DataFrame, validated_requests: DataFrame) -> DataFrame:
    """Upsert accepted requests into the menu, taking all requested fields from the latest request per dish.

    Other columns, such as the recipe, are preserved on update and null on insert.
    """
    changes = (
        validated_requests.where(F.col("outcome") == "accepted")
        .groupBy(F.col("dish.id").alias("id"))
        .agg(
            F.max_by(F.col("dish").dropFields("id"), F.struct(*REQUEST_ORDER)).alias(
                "dish"
            ),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )
    has_change = F.col("dish").isNotNull()
    merged_cols = {
        name: F.when(has_change, F.col("dish")[name]).otherwise(F.col(name))
        for name in changes.schema["dish"].dataType.names
    }
    merged_cols["created_at"] = F.when(
        F.col("is_stored"), F.col("created_at")
    ).otherwise(F.col("first_at"))
    merged_cols["updated_at"] = F.coalesce("last_at", "updated_at")
    existing = menu.withColumn("is_stored", F.lit(True))
    return (
        existing.join(changes, "id", "full")
        .withColumns(merged_cols)
        .select(*menu.columns)
    )


def _parse_text(value: Column, max_length: int) -> Column:
    text = documents.as_string(value)
    return F.when(F.length(text) <= max_length, text)


def _parse_amount(value: Column) -> Column:
    """Parse a JSON number and round it half up to cents. Return null if it is out of range before rounding."""
    unrounded = documents.as_number(value, "decimal(38,30)")
    return F.when(unrounded.between(0, MAX_AMOUNT), unrounded.try_cast(PRICE_TYPE))
