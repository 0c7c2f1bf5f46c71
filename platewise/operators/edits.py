"""Apply row-level edits to any business table, with the same result as applying them sequentially.

An edit specifies a ``table_name``, a row key and ``set_columns``, and stores the new values in columns of
those names. Ids are immutable, so every check except e-mail uniqueness is independent of the other edits.
Changes are computed per cell (row and column) for all tables in a single pass.

``partition_edits`` first partitions the edits by table, so processing one table reads only its own edits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, TimestampType

from platewise.operators.claims import find_email_conflicts
from platewise.operators.joins import join_on_groups, union_all
from platewise.operators.running import SlicedWindow
from platewise.operators.updates import get_updated_rows
from platewise.operators.validation import violates_any_rule, column_rules
from platewise.session import spool, spool_by
from platewise.sources.chain import Chain
from platewise.sources.schema import (
    CUSTOMERS,
    UPDATE_KEY_COLUMNS,
    KITCHENS,
    ORDER_ITEMS,
    POINT,
    STAFF,
    Field,
    Table,
)

EDIT_ORDER = ("requested_at", "update_id")

_ROW_KEY = ["table_name", "row_id"]
_CELL_KEY = [*_ROW_KEY, "column_name"]

# Maps each settable foreign key column to the table it references.
_PARENT_TABLES = {
    field.name: field.parent
    for table in UPDATE_KEY_COLUMNS
    for field in table.settable
    if field.parent
}


def partition_edits(edits: DataFrame) -> DataFrame:
    """Spool the edits, partitioned by ``edited_table`` (null for unknown tables) and ``sets_reference``."""
    table_name = F.col("table_name")
    partition_columns = {
        "edited_table": F.when(
            table_name.isin([table.name for table in UPDATE_KEY_COLUMNS]), table_name
        ),
        "sets_reference": F.arrays_overlap(
            "set_columns", F.lit([*_PARENT_TABLES])
        ).eqNullSafe(True),
    }
    return spool_by(
        edits.withColumns(partition_columns), *partition_columns, key="update_id"
    )


def get_table_edits(edits: DataFrame, table: Table) -> DataFrame:
    """Return the edits for ``table``, with the row key as ``id``."""
    return edits.where(F.col("edited_table") == table.name).withColumn(
        "id", F.col(UPDATE_KEY_COLUMNS[table])
    )


def get_referenced_ids(edits: DataFrame, table: Table) -> DataFrame:
    """Return the ``id`` of each edited or newly referenced row of ``table``. Both come from the same edit column."""
    key = UPDATE_KEY_COLUMNS[table]
    return edits.where(
        (F.col("edited_table") == table.name) | _sets_foreign_key(key)
    ).select(F.col(key).alias("id"))


def validate_edits(
    chain: Chain, edits: DataFrame, existing: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add a string ``row_id`` and the validation ``outcome`` to each edit.

    ``existing`` contains each table's rows for ``get_referenced_ids``, without duplicates.
    """
    known_keys = union_all(
        df.select(*_row_key(table)) for table, df in existing.items()
    )
    errors = [
        F.when(F.col("table_name") == table.name, _validation_error(table))
        for table in UPDATE_KEY_COLUMNS
    ]
    row_ids = (
        F.when(F.col("table_name") == table.name, F.col(key).cast("string"))
        for table, key in UPDATE_KEY_COLUMNS.items()
    )
    filtered_chain = chain.with_tables(
        **{table.name: df for table, df in existing.items()}
    )
    checked = spool(
        edits.withColumn("row_id", F.coalesce(*row_ids))
        .join(known_keys.withColumn("is_known", F.lit(True)), _ROW_KEY, "left")
        .withColumn(
            "fault",
            F.coalesce(F.when(F.col("is_known").isNull(), "unknown_row"), *errors),
        )
        .join(_find_dangling_references(filtered_chain, edits), "update_id", "left")
    )

    claims = checked.where(F.col("fault").isNull() & _sets_column("email")).withColumn(
        "is_sound", F.col("dangles").isNull()
    )
    owners = union_all(
        chain.table(table.name).select(*_row_key(table), "email")
        for table in (CUSTOMERS, STAFF)
    )
    conflicts = spool(find_email_conflicts(owners, claims)).withColumn(
        "refusal", F.lit("duplicate_email")
    )
    outcome = F.coalesce("fault", "refusal", "dangles", F.lit("accepted")).alias(
        "outcome"
    )
    return checked.join(conflicts, "update_id", "left").select(
        *edits.columns, "row_id", outcome
    )


def get_edited_rows(
    table: Table, existing: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return the new version of each row with an accepted edit, using the latest value set for each column."""
    names = [field.name for field in table.settable]
    latest_values = (
        F.max_by(F.struct(name), F.when(_sets_column(name), F.struct(*EDIT_ORDER)))
        for name in names
    )
    net_changes = get_table_edits(accepted, table).groupBy("id")
    net_changes = net_changes.agg(
        F.max("requested_at").alias("changed_at"),
        *(v.alias(f"set_{n}") for n, v in zip(names, latest_values)),
    )

    def get_updated_value(name: str) -> Column:
        assignment = F.col(f"set_{name}")
        return F.when(
            assignment.isNotNull(),
            assignment[name].cast(existing.schema[name].dataType),
        ).otherwise(F.col(name))

    return get_updated_rows(
        existing, net_changes, {name: get_updated_value(name) for name in names}
    )


def cell_changes(accepted: DataFrame, existing: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per accepted edit and column it sets, with the ``old``, ``new`` and ``final`` values as strings."""
    new_values, existing_values = [], []
    for table, df in existing.items():
        cells = F.create_map(
            *(
                part
                for field in table.settable
                for part in (F.lit(field.name), _as_text(field))
            )
        )
        existing_values.append(
            df.select(*_row_key(table), F.explode(cells).alias("column_name", "stored"))
        )
        new_values.append(F.when(F.col("table_name") == table.name, cells))

    edited_cells = F.map_filter(
        F.coalesce(*new_values), lambda name, _: F.array_contains("set_columns", name)
    )
    window = SlicedWindow(
        accepted.select(
            *_ROW_KEY, *EDIT_ORDER, F.explode(edited_cells).alias("column_name", "new")
        ),
        _CELL_KEY,
        EDIT_ORDER,
    )
    final_values = window.rows.groupBy(*_CELL_KEY).agg(
        F.max_by("new", F.struct(*EDIT_ORDER)).alias("final")
    )
    initial_and_final = final_values.join(union_all(existing_values), _CELL_KEY)
    changes = join_on_groups(
        window.latest_before({"earlier": F.struct("new")}), initial_and_final, _CELL_KEY
    )
    old_value = F.when(F.col("earlier").isNotNull(), F.col("earlier.new")).otherwise(
        F.col("stored")
    )
    return changes.select(
        *_CELL_KEY, *EDIT_ORDER, old_value.alias("old"), "new", "final"
    )


def list_columns_where(condition: Column) -> Column:
    """Aggregate the ``cell_changes`` rows matching ``condition`` into a sorted, comma-separated list of column names."""
    return F.array_join(
        F.sort_array(F.collect_list(F.when(condition, F.col("column_name")))), ","
    )


def explode_kitchens(sites: DataFrame) -> DataFrame:
    """Return one row per kitchen with its ``restaurant_id`` and ``home`` (site id and array position).

    Kitchens are deduplicated by id, keeping the first entry.
    """
    entries = sites.select(
        "id", F.posexplode("kitchens").alias("place", "kitchen")
    ).dropna(subset="kitchen.id")
    position = F.struct(F.col("id").alias("site"), "place")
    deduplicated = entries.groupBy("kitchen.id").agg(
        F.min(position).alias("home"), F.min_by("kitchen", position).alias("kitchen")
    )
    return deduplicated.select(
        "kitchen.*", F.col("home.site").alias("restaurant_id"), "home"
    )


def merge_kitchens(sites: DataFrame, edited: DataFrame) -> DataFrame:
    """Merge ``edited`` kitchens into their sites. Each keeps its position, or is appended if it moved to another site."""
    has_moved = F.col("restaurant_id") != F.col("home.site")
    edited_entries = edited.select(
        F.col("restaurant_id").alias("id"),
        has_moved.alias("has_moved"),
        "home",
        F.struct(*KITCHENS.columns).alias("kitchen"),
    )
    entries = sites.select("id", F.posexplode("kitchens").alias("place", "kitchen"))
    position = F.struct(F.col("id").alias("site"), "place").alias("home")
    entries = entries.select("id", F.lit(False).alias("has_moved"), position, "kitchen")
    sorted_kitchens = F.sort_array(
        F.collect_list(F.struct("has_moved", "home", "kitchen"))
    )["kitchen"].alias("in_order")
    kitchens_by_site = (
        entries.join(edited, "home", "left_anti")
        .unionByName(edited_entries)
        .groupBy("id")
        .agg(sorted_kitchens)
    )
    kitchens = F.coalesce("in_order", F.slice("kitchens", 1, 0))
    return (
        sites.join(kitchens_by_site, "id", "left")
        .withColumn("kitchens", kitchens)
        .select(*sites.columns)
    )


def _sets_column(name: str) -> Column:
    return F.array_contains("set_columns", name)


def _sets_foreign_key(name: str) -> Column:
    """Return whether an edit sets the column ``name`` in a table where it is a foreign key."""
    child_tables = [
        table.name
        for table in UPDATE_KEY_COLUMNS
        if name in _PARENT_TABLES and name in table.columns
    ]
    return (
        F.col("edited_table").isin(child_tables)
        & F.col("sets_reference")
        & _sets_column(name)
    )


def _row_key(table: Table) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.col("id").cast("string").alias("row_id"),
    ]


def _validation_error(table: Table) -> Column:
    """Return an error code if an edit's columns or values are invalid for ``table``, otherwise null."""
    allowed_columns = F.array_intersect(
        "set_columns", F.lit([field.name for field in table.settable])
    )
    is_well_formed = (F.array_size("set_columns") > 0) & (
        F.array_size(allowed_columns) == F.array_size("set_columns")
    )
    rules = column_rules(Table(table.name, table.settable))
    if table is ORDER_ITEMS:
        rules["quantity", "whole"] = F.col("quantity") % 1 != 0
    has_invalid_value = violates_any_rule(
        {
            (name, rule): _sets_column(name) & is_violated
            for (name, rule), is_violated in rules.items()
        }
    )
    return F.when(~is_well_formed.eqNullSafe(True), "bad_columns").when(
        has_invalid_value, "bad_value"
    )


def _find_dangling_references(chain: Chain, edits: DataFrame) -> DataFrame:
    """Return the edits that set a foreign key to a nonexistent row. Archived orders count as existing."""
    unmatched_edits = (
        edits.where(_sets_foreign_key(name))
        .select("update_id", F.col(name).alias("id"))
        .join(
            chain.orders if parent == "food_orders" else chain.table(parent),
            "id",
            "left_anti",
        )
        .select("update_id")
        for name, parent in _PARENT_TABLES.items()
    )
    return (
        union_all(unmatched_edits)
        .distinct()
        .withColumn("dangles", F.lit("unknown_reference"))
    )


def _as_text(field: Field) -> Column:
    """Serialize a field to a canonical string, so edit and table strings match exactly when their values do."""
    value = F.col(field.name)
    if field.dtype == POINT:
        return F.when(
            value.isNotNull(), F.to_json(F.array(value.lon + 0.0, value.lat + 0.0))
        )
    if isinstance(field.dtype, ArrayType):
        return F.to_json(value)
    if isinstance(field.dtype, TimestampType):
        return F.unix_micros(value).cast("string")
    return (
        value.cast("decimal(22,2)") if isinstance(field.dtype, NumericType) else value
    ).cast("string")
