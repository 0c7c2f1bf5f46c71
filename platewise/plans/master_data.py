"""Upsert jobs for customers, dishes and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import zero_if_null
from platewise.operators import customers, menu
from platewise.operators.joins import min_max_predicate, get_parent_rows
from platewise.operators.versions import current_reviews
from platewise.plans.ledger import record_rejections, filter_unprocessed
from platewise.session import materialize
from platewise.sources.warehouse import Append, Change, Replace, Upsert, Warehouse

CUSTOMER_OUTCOMES = "customer_outcomes"
CUSTOMER_AUDIT_LOG = "customer_audit_log"
DISH_OUTCOMES = "dish_outcomes"
CURRENT_REVIEWS = "current_reviews"


def update_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Merge the customer updates in ``requests`` into the customer table and record each in the audit log.

    Returns every customer with their total number of applied updates.
    """
    warehouse.publish(*customer_changes(warehouse, requests))
    return (
        warehouse.read("customers")
        .withColumnRenamed("id", "customer_id")
        .join(
            warehouse.read(CUSTOMER_AUDIT_LOG).groupBy("customer_id").count(),
            "customer_id",
            "left",
        )
        .withColumn("updates_applied", zero_if_null("count"))
        .drop("created_at", "count")
    )


def customer_changes(warehouse: Warehouse, requests: DataFrame) -> list[Change]:
    """Build the table changes for unprocessed customer updates."""
    unprocessed = materialize(
        filter_unprocessed(
            warehouse, CUSTOMER_OUTCOMES, customers.customer_requests(requests)
        )
    )
    stored = materialize(
        get_parent_rows(unprocessed, "customer_id", warehouse.read("customers"))
    )
    outcomes = materialize(customers.validate_updates(stored, unprocessed))
    accepted = customers.accepted_updates(outcomes)
    return [
        Upsert("customers", customers.get_updated_customers(stored, accepted), ["id"]),
        Append(CUSTOMER_AUDIT_LOG, customers.build_audit_trail(stored, accepted)),
        Append(CUSTOMER_OUTCOMES, outcomes.select("request_id", "outcome")),
        record_rejections("customer", unprocessed, outcomes),
    ]


def upsert_menu_items(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Upsert menu items from valid dish requests. Returns the resulting menu table."""
    _, changes = menu_changes(warehouse, requests)
    warehouse.publish(*changes)
    return warehouse.read("menu_items")


def menu_changes(
    warehouse: Warehouse, requests: DataFrame
) -> tuple[DataFrame, list[Change]]:
    """Return the validation outcomes and table changes for unprocessed dish requests."""
    chain = warehouse.chain()
    unprocessed = filter_unprocessed(
        warehouse, DISH_OUTCOMES, menu.dish_requests(requests)
    )
    outcomes = materialize(menu.validate_dishes(chain.restaurants, unprocessed))
    return outcomes, [
        Replace("menu_items", menu.upsert_menu(chain.menu_items, outcomes)),
        Append(DISH_OUTCOMES, outcomes.select("request_id", "outcome")),
        record_rejections("dish", unprocessed, outcomes),
    ]


def merge_reviews(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert a batch of review versions into the current reviews table, and return that table.

    Only versions newer than the stored ones are written, so batches can arrive out of order or be replayed.
    """
    stored = warehouse.read_or_empty(CURRENT_REVIEWS, batch).where(
        min_max_predicate(batch.select("id"))
    )
    warehouse.publish(Upsert(CURRENT_REVIEWS, newer_reviews(stored, batch), ["id"]))
    return warehouse.read(CURRENT_REVIEWS)


def newer_reviews(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the latest version of each review in ``batch`` that is missing or outdated in ``stored``."""
    stored_versions = stored.select("id", F.col("updated_at").alias("stored_version"))
    return (
        current_reviews(batch)
        .join(stored_versions, "id", "left")
        .where(
            F.col("stored_version").isNull()
            | (F.col("updated_at") > F.col("stored_version"))
        )
        .drop("stored_version")
    )
