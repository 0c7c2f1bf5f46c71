"""Apply a feed of row edits to any of the business tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators import edits
from platewise.operators.joins import join_on_groups, filter_by_keys
from platewise.operators.versions import current_reviews
from platewise.session import run_concurrently, spool, spool_by
from platewise.sources.chain import Chain
from platewise.sources.schema import (
    CUSTOMERS,
    UPDATE_KEY_COLUMNS,
    EXPENSES,
    RESTAURANTS,
    REVIEWS,
    SITE_KITCHENS,
    Table,
)
from platewise.sources.warehouse import Append, Change, Upsert, Warehouse

EDIT_OUTCOMES = "edit_outcomes"
REJECTED_EDITS = "rejected_edits"
CUSTOMER_EDIT_LOG = "customer_edit_log"

# Deduplication function for each table that may arrive with multiple rows per id.
_DEDUPLICATORS = {
    REVIEWS: current_reviews,
    EXPENSES: lambda expenses: expenses.dropDuplicates(["id"]),
}


def update_rows(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Apply edits with the ``row_updates`` schema in event-time order. Returns all recorded outcomes.

    A rejected edit ('unknown_row', 'bad_columns', 'bad_value', 'duplicate_email' or 'unknown_reference')
    changes nothing. An accepted edit sets its columns, including nulls, and updates the timestamp of its
    own row only. In its outcome, ``changed_columns`` lists the values it changed, ``final_columns`` those
    that match the row at the end of the run, and ``updated_at`` is the row's final timestamp.
    """
    chain = warehouse.chain()
    unprocessed = edits.partition_edits(
        warehouse.missing_from(
            EDIT_OUTCOMES, updates.dropDuplicates(["update_id"]), ["update_id"]
        )
    )

    def read_referenced_rows(table: Table) -> DataFrame:
        rows = (
            edits.explode_kitchens(chain.restaurants)
            if table is SITE_KITCHENS
            else chain.table(table.name)
        )
        referenced = filter_by_keys(rows, edits.get_referenced_ids(unprocessed, table))
        return spool(
            _DEDUPLICATORS[table](referenced) if table in _DEDUPLICATORS else referenced
        )

    stored = dict(
        zip(
            UPDATE_KEY_COLUMNS,
            run_concurrently(chain.spark, read_referenced_rows, UPDATE_KEY_COLUMNS),
        )
    )
    # Rejected edits get a null target table, so they are written to a separate partition.
    target_table = F.when(F.col("outcome") == "accepted", F.col("edited_table"))
    validated = edits.validate_edits(chain, unprocessed, stored).withColumn(
        "edited_table", target_table
    )
    validated = spool_by(validated, "edited_table", key="update_id")
    accepted = validated.where("edited_table IS NOT NULL")
    rejected = validated.where("edited_table IS NULL")
    non_site_tables = (
        table for table in stored if table not in (RESTAURANTS, SITE_KITCHENS)
    )
    warehouse.publish(
        partial(_audit_changes, validated, accepted, stored),
        partial(_site_changes, chain, stored, accepted),
        *(
            partial(_table_changes, chain, table, stored[table], accepted)
            for table in non_site_tables
        ),
        Append(
            REJECTED_EDITS,
            rejected.select(*updates.columns, F.col("outcome").alias("reason")),
        ),
    )
    return warehouse.read(EDIT_OUTCOMES)


def _table_changes(
    chain: Chain, table: Table, stored: DataFrame, accepted: DataFrame
) -> list[Change]:
    """Build the upsert for edited rows. Duplicate ids are also rewritten, leaving one row per id."""
    rows = edits.get_edited_rows(table, stored, accepted)
    previous_rows = stored
    if table in _DEDUPLICATORS:
        all_rows = chain.table(table.name)
        duplicate_ids = all_rows.groupBy("id").count().where("count > 1")
        deduplicated = spool(
            _DEDUPLICATORS[table](
                join_on_groups(all_rows, duplicate_ids, ["id"], "left_semi")
            )
        )
        rows = rows.unionByName(deduplicated.join(rows, "id", "left_anti"))
        previous_rows = stored.unionByName(deduplicated)
    return [
        Upsert(
            table.name,
            rows,
            ["id"],
            formerly=previous_rows.join(rows.select("id"), "id", "left_semi"),
        )
    ]


def _site_changes(
    chain: Chain, stored: dict[Table, DataFrame], accepted: DataFrame
) -> list[Change]:
    """Build the upsert for edited sites and the old and new parent sites of edited kitchens.

    A kitchen edit does not update the timestamp of its parent sites.
    """
    sites, kitchens = (
        spool(edits.get_edited_rows(table, stored[table], accepted))
        for table in (RESTAURANTS, SITE_KITCHENS)
    )
    parent_sites = filter_by_keys(
        chain.restaurants,
        kitchens.select(F.explode(F.array("restaurant_id", "home.site")).alias("id")),
    )
    affected_sites = sites.unionByName(parent_sites.join(sites, "id", "left_anti"))
    return [
        Upsert(RESTAURANTS.name, edits.merge_kitchens(affected_sites, kitchens), ["id"])
    ]


def _audit_changes(
    validated: DataFrame, accepted: DataFrame, stored: dict[Table, DataFrame]
) -> list[Change]:
    """Build appends for all edit outcomes and for customer audit rows with old and new values as JSON objects."""
    cell_changes = spool(edits.cell_changes(accepted, stored))
    changed_columns = edits.list_columns_where(
        ~F.col("new").eqNullSafe(F.col("old"))
    ).alias("changed_columns")
    final_columns = edits.list_columns_where(
        F.col("new").eqNullSafe(F.col("final"))
    ).alias("final_columns")
    timestamps = accepted.groupBy("table_name", "row_id", "outcome").agg(
        F.max("requested_at").alias("updated_at")
    )
    outcomes = (
        join_on_groups(
            validated, timestamps, ["table_name", "row_id", "outcome"], "left"
        )
        .join(
            cell_changes.groupBy("update_id").agg(changed_columns, final_columns),
            "update_id",
            "left",
        )
        .select(
            "update_id",
            "table_name",
            "outcome",
            "changed_columns",
            "final_columns",
            "updated_at",
        )
    )
    json_values = (
        F.to_json(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("column_name", value_col)))
            )
        ).alias(name)
        for value_col, name in (("old", "old_values"), ("new", "new_values"))
    )
    customer_edits = cell_changes.where(F.col("table_name") == CUSTOMERS.name).groupBy(
        "update_id",
        F.col("row_id").cast("long").alias("customer_id"),
        F.col("requested_at").alias("changed_at"),
    )
    return [
        Append(EDIT_OUTCOMES, outcomes),
        Append(CUSTOMER_EDIT_LOG, customer_edits.agg(changed_columns, *json_values)),
    ]
