"""Full-table checks of the schema's column rules, unique constraints and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from platewise.operators.joins import (
    BROADCAST_BYTES,
    as_lookup,
    estimate_key_bytes,
    union_all,
)
from platewise.operators.validation import (
    rule_violations,
    violates_any_rule,
    column_rules,
)
from platewise.session import materialize, run_concurrently, spool
from platewise.sources.chain import Chain
from platewise.sources.schema import BUSINESS_TABLES, KITCHENS, Field, Table

_COLUMN_KEY = ["table_name", "column_name"]


def check_rows(chain: Chain) -> DataFrame:
    """Return each violation of a 'required', 'length', 'json' or 'value' rule, once per row id and column."""
    return union_all(
        df.where(violates_any_rule(column_rules(table))).select(
            F.lit(table.name).alias("table_name"),
            F.col("id").cast("string").alias("row_id"),
            F.inline(rule_violations(column_rules(table))),
        )
        for table, df in _checked_tables(chain)
    ).distinct()


def check_unique(chain: Chain) -> DataFrame:
    """Return each duplicate id or email address with its total and distinct row counts.

    ``distinct_rows`` is 1 for exact duplicates. Duplicates are detected from the key columns alone, and
    full rows are read only for tables that contain duplicates.
    """
    keyed_dfs = {
        (table.name, field.name): df.select(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.col(field.name).cast("string").alias("key_value"),
            F.struct(*table.columns).alias("row"),
        ).dropna(subset="key_value")
        for table, df in _checked_tables(chain)
        for field in table.fields
        if field.unique
    }
    group_key = [*_COLUMN_KEY, "key_value"]
    all_keys = union_all(df.select(*group_key) for df in keyed_dfs.values())
    duplicates = materialize(
        all_keys.groupBy(*group_key)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
    )

    variant_counts = []
    key_sizes = duplicates.groupBy(*_COLUMN_KEY).agg(estimate_key_bytes("key_value"))
    for table_name, column_name, size_bytes in key_sizes.collect():
        matches_column = (F.col("table_name") == table_name) & (
            F.col("column_name") == column_name
        )
        duplicate_keys = duplicates.where(matches_column).select("key_value")
        duplicate_keys = (
            F.broadcast(duplicate_keys)
            if size_bytes <= BROADCAST_BYTES
            else duplicate_keys
        )
        duplicate_rows = keyed_dfs[table_name, column_name].join(
            duplicate_keys, "key_value", "left_semi"
        )
        variant_counts.append(
            duplicate_rows.groupBy(*group_key, "row")
            .agg(F.count("*").alias("row_count"))
            .drop("row")
        )
    return (
        union_all(variant_counts or [duplicates])
        .groupBy(*group_key)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def check_references(chain: Chain) -> DataFrame:
    """Return every foreign key value with no matching parent row. Archived orders count as parents.

    Missing values are first detected from the key columns alone, so each is checked once no matter how many
    rows reference it. Only those values are then joined back to the child rows.
    """

    def find_orphans(table: Table, field: Field) -> DataFrame:
        foreign_key = (
            F.explode(field.name)
            if isinstance(field.dtype, ArrayType)
            else F.col(field.name)
        )
        children = _all_rows(chain, table.name).select(
            "id", foreign_key.alias("missing_id")
        )
        parents = _all_rows(chain, field.parent).select(
            F.col("id").alias("missing_id"), F.lit(True).alias("is_known")
        )
        keys = parents.union(children.select("missing_id", F.lit(False))).where(
            F.col("missing_id").isNotNull()
        )
        missing_keys = spool(
            keys.groupBy("missing_id")
            .agg(F.bool_or("is_known").alias("is_known"))
            .where("NOT is_known")
        )
        return children.join(
            as_lookup(missing_keys, missing_keys.count()), "missing_id", "left_semi"
        ).select(
            F.lit(table.name).alias("table_name"),
            F.col("id").cast("string").alias("row_id"),
            F.lit(field.name).alias("column_name"),
            F.col("missing_id").cast("string"),
        )

    references = [
        (table, field)
        for table in BUSINESS_TABLES
        for field in table.fields
        if field.parent
    ]
    return union_all(
        run_concurrently(
            chain.spark, lambda reference: find_orphans(*reference), references
        )
    ).distinct()


def _all_rows(chain: Chain, table: str) -> DataFrame:
    return chain.orders if table == "food_orders" else chain.table(table)


def _checked_tables(chain: Chain) -> list[tuple[Table, DataFrame]]:
    """Return the business tables, plus the sites' nested kitchens flattened into a separate table."""
    exploded = chain.restaurants.select(F.explode("kitchens").alias("kitchen"))
    kitchens = exploded.where(F.col("kitchen").isNotNull()).select("kitchen.*")
    return [
        *((table, _all_rows(chain, table.name)) for table in BUSINESS_TABLES),
        (KITCHENS, kitchens),
    ]
