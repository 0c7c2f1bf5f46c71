"""Apply partial updates to customer accounts and build their audit trail.

A request's ``payload`` is a JSON object with a subset of the editable columns. A missing key leaves its
column unchanged, while an explicit null clears it. To distinguish the two, each assignment is stored in a
``set_<name>`` column: a struct wrapping the new value. The struct itself is null when the key is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions import documents
from platewise.operators.joins import flag_known_keys
from platewise.operators.running import SlicedWindow
from platewise.operators.updates import get_updated_rows
from platewise.operators.versions import REQUEST_ORDER, get_requests_by_kind
from platewise.sources.schema import CUSTOMERS

EDITABLE_COLUMNS = ("name", "phone", "address", "preferences")


def customer_requests(requests: DataFrame) -> DataFrame:
    return get_requests_by_kind(requests, "customer", "customer_id", "payload")


def validate_updates(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the ``outcome`` and assignments to each request. Any validation error rejects the whole request."""
    errors = [
        F.when(~F.col("is_known"), "unknown_customer"),
        F.when(F.col("document").isNull(), "bad_payload"),
    ]
    assignments = []
    for field in map(CUSTOMERS.field, EDITABLE_COLUMNS):
        raw_value = F.col("document")[field.name]
        value = documents.as_string(raw_value)
        is_cleared = documents.is_json_null(raw_value)
        errors.append(
            F.when(
                raw_value.isNotNull() & value.isNull() & ~is_cleared,
                f"{field.name}_not_text",
            )
        )
        if field.required:
            errors.append(F.when(is_cleared, f"{field.name}_required"))
        if field.max_length:
            errors.append(
                F.when(F.length(value) > field.max_length, f"{field.name}_too_long")
            )
        assignments.append(
            F.when(raw_value.isNotNull(), F.struct(value.alias("value"))).alias(
                f"set_{field.name}"
            )
        )
    return (
        flag_known_keys(requests, "customer_id", customers, "is_known")
        .withColumn(
            "document", documents.extract_json_fields("payload", *EDITABLE_COLUMNS)
        )
        .select(
            *requests.columns,
            F.coalesce(*errors, F.lit("accepted")).alias("outcome"),
            *assignments,
        )
    )


def accepted_updates(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "accepted").drop("outcome", "payload")


def get_updated_customers(customers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the updated row for each customer with at least one accepted update."""
    assignments = {
        name: _assigned_value_or(f"set_{name}", F.col(name))
        for name in EDITABLE_COLUMNS
    }
    return get_updated_rows(customers, _latest_assignments(accepted), assignments)


def build_audit_trail(customers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return one row per accepted update with its old and new values, including no-op updates."""
    with_previous = SlicedWindow(
        accepted, ["customer_id"], REQUEST_ORDER
    ).latest_before(
        {f"earlier_{name}": F.col(f"set_{name}") for name in EDITABLE_COLUMNS}
    )
    old = {
        name: _assigned_value_or(f"earlier_{name}", F.col(name))
        for name in EDITABLE_COLUMNS
    }
    new = {
        name: _assigned_value_or(f"set_{name}", old[name]) for name in EDITABLE_COLUMNS
    }
    changed_columns = (
        F.when(~old[name].eqNullSafe(new[name]), name)
        for name in sorted(EDITABLE_COLUMNS)
    )
    return with_previous.join(
        customers.select(F.col("id").alias("customer_id"), *EDITABLE_COLUMNS),
        "customer_id",
    ).select(
        "request_id",
        "customer_id",
        F.col("requested_at").alias("changed_at"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        *(
            value
            for name in EDITABLE_COLUMNS
            for value in (
                old[name].alias(f"old_{name}"),
                new[name].alias(f"new_{name}"),
            )
        ),
    )


def revert_updates(customers: DataFrame, audit_trail: DataFrame) -> DataFrame:
    """Roll each customer back to the values before their earliest entry in ``audit_trail``, which may be partial."""
    old_values = F.struct(
        *(F.col(f"old_{name}").alias(name) for name in EDITABLE_COLUMNS)
    )
    earliest = audit_trail.groupBy(F.col("customer_id").alias("id"))
    earliest = earliest.agg(
        F.min_by(old_values, F.struct("changed_at", "request_id")).alias("old")
    )
    restored = {
        name: F.when(F.col("old").isNull(), F.col(name)).otherwise(F.col("old")[name])
        for name in EDITABLE_COLUMNS
    }
    return customers.join(earliest, "id", "left").withColumns(restored).drop("old")


def _latest_assignments(accepted: DataFrame) -> DataFrame:
    """Return the latest assignment to each column per customer, using an aggregation to avoid sorting the history."""
    sort_key = F.struct(*REQUEST_ORDER)
    columns = [f"set_{name}" for name in EDITABLE_COLUMNS]
    return accepted.groupBy(F.col("customer_id").alias("id")).agg(
        F.max("requested_at").alias("changed_at"),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
            for name in columns
        ),
    )


def _assigned_value_or(assignment_col: str, default: Column) -> Column:
    return F.when(
        F.col(assignment_col).isNotNull(), F.col(assignment_col).value
    ).otherwise(default)
