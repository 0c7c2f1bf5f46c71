"""Load file extracts into typed tables. Rows that fail validation are quarantined with the reasons.

Duplicate ids, duplicate email addresses and dangling references are first detected from the key columns
alone. When there are few, as is typical, full rows are loaded without a shuffle and keep their
arrival order, which later scans rely on to skip old files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import zero_if_null
from platewise.operators.joins import (
    BROADCAST_BYTES,
    join_on_groups,
    estimate_key_bytes,
    union_all,
)
from platewise.operators.validation import rule_violations, column_rules
from platewise.session import materialize, run_concurrently, spool
from platewise.sources.chain import table_path
from platewise.sources.extracts import UNREADABLE, read_extract
from platewise.sources.schema import (
    BUSINESS_TABLES,
    EXPENSES,
    DEPENDENCY_TIERS,
    Field,
    Table,
)
from platewise.sources.warehouse import Append, Replace, StagedData, Warehouse

LOAD_SUMMARY = "load_summary"

# Maps validation rules to expense import outcomes. The first violated rule takes precedence.
IMPORT_OUTCOMES = {
    "unreadable": "unreadable",
    "required": "missing_value",
    "length": "too_long",
    "reference": "unknown_site",
    "unique": "id_taken",
}


def quarantine_table_name(table: Table) -> str:
    return f"{table.name}_quarantine"


def load_extracts(
    warehouse: Warehouse, folder: str, file_format: str, as_of: datetime
) -> DataFrame:
    """Atomically replace the ten business tables with the extracts in ``folder``.

    Parent tables load before their children, so a row that references a quarantined row is quarantined too.
    Returns per-table counts of rows read, superseded, quarantined and loaded.
    """
    spark = warehouse.spark

    def read_and_deduplicate(table: Table) -> DataFrame:
        path = table_path(folder, table.name, file_format)
        return deduplicate_by_id(read_extract(spark, path, table, file_format, as_of))

    def validate_and_stage(table: Table) -> tuple[StagedData, StagedData]:
        return _stage_validated_rows(
            warehouse, table, validate_rows(extracts[table], table, parents)
        )

    extracts = dict(
        zip(
            BUSINESS_TABLES,
            run_concurrently(spark, read_and_deduplicate, BUSINESS_TABLES),
        )
    )
    staged, parents = {}, {}
    for tier in DEPENDENCY_TIERS:
        staged |= dict(zip(tier, run_concurrently(spark, validate_and_stage, tier)))
        parents |= {
            table.name: warehouse.read_staged(staged[table][1]) for table in tier
        }

    changes = [
        Replace(
            LOAD_SUMMARY,
            _build_load_summary(
                warehouse, [split for splits in staged.values() for split in splits]
            ),
        )
    ]
    for table, (invalid, valid) in staged.items():
        changes += [
            Replace(table.name, valid.select(table.columns)),
            Replace(quarantine_table_name(table), invalid),
        ]
    warehouse.publish(*changes)
    return warehouse.read(LOAD_SUMMARY)


def import_expenses(
    warehouse: Warehouse, csv_folder: str, restaurants: DataFrame, as_of: datetime
) -> DataFrame:
    """Append expense CSV files to the expenses table. Returns every recorded expense with its outcome.

    A row is skipped only if an identical row is already loaded or quarantined. A corrected row is loaded,
    and its invalid version stays in quarantine for auditing. A row with conflicting values for an id loaded
    earlier or in the same run is quarantined. A file without ids is identified by its entire
    content, so only re-import it unchanged.
    """
    quarantine_table = quarantine_table_name(EXPENSES)
    records = read_extract(warehouse.spark, csv_folder, EXPENSES, "csv", as_of)
    content_cols = records.drop("created_at", "updated_at").columns
    loaded = warehouse.read_or_empty("expenses", records.drop(UNREADABLE))
    existing = union_all(
        [loaded, warehouse.read_or_empty(quarantine_table, records)]
    ).select(*content_cols)
    max_timestamps = (F.max(name).alias(name) for name in ("created_at", "updated_at"))
    deduplicated = records.groupBy(*content_cols).agg(
        *max_timestamps, F.count("*").alias("rows_received")
    )
    new_rows = spool(
        join_on_groups(deduplicated, existing, content_cols, "left_anti").select(
            *records.columns, "rows_received"
        )
    )
    validated = _reject_duplicate_ids(
        validate_rows(new_rows, EXPENSES, {"restaurants": restaurants}), loaded
    )
    invalid, valid = _stage_validated_rows(warehouse, EXPENSES, validated)
    warehouse.publish(
        Append("expenses", valid.select(EXPENSES.columns)),
        Append(quarantine_table, invalid),
    )

    outcome_exprs = (
        F.when(F.array_contains("reasons.rule", rule), outcome)
        for rule, outcome in IMPORT_OUTCOMES.items()
    )
    quarantined = warehouse.read(quarantine_table).select(
        *EXPENSES.columns, F.coalesce(*outcome_exprs).alias("outcome")
    )
    return (
        warehouse.read("expenses")
        .withColumn("outcome", F.lit("loaded"))
        .unionByName(quarantined)
    )


def deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Return the latest version of each id, with its input row count in ``rows_received``.

    For records that are unreadable or have no id, only exact duplicates are removed. Ties on
    ``updated_at`` are broken by a row hash, so the result does not depend on read order.
    """
    row = F.struct(*records.columns)
    lacks_usable_id = F.col("id").isNull() | F.col(UNREADABLE).isNotNull()
    latest = F.max_by(row, F.struct("updated_at", F.xxhash64(row)))

    def deduplicate(df: DataFrame) -> DataFrame:
        versions = df.groupBy(
            "id", F.when(lacks_usable_id, F.sha2(F.to_json(row), 256))
        )
        deduplicated = versions.agg(
            latest.alias("row"), F.count("*").alias("rows_received")
        )
        return materialize(deduplicated.select("row.*", "rows_received"))

    duplicate_ids = materialize(
        records.groupBy("id").count().where(F.col("count") > 1).select("id")
    )
    key_bytes = duplicate_ids.agg(estimate_key_bytes("id")).first()[0]
    with_counts = records.withColumn("rows_received", F.lit(1).cast("long"))
    if key_bytes == 0:
        return with_counts
    if key_bytes > BROADCAST_BYTES:
        return deduplicate(records)
    unique_rows = join_on_groups(
        with_counts, F.broadcast(duplicate_ids), ["id"], "left_anti"
    )
    return unique_rows.unionByName(
        deduplicate(
            join_on_groups(records, F.broadcast(duplicate_ids), ["id"], "left_semi")
        )
    )


def validate_rows(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``reasons`` column listing any column rule, unique constraint and foreign key violations.

    Among duplicates in a unique column, only the row with the lowest id passes. Nested columns are not validated.
    """

    def find_key_violations(field: Field) -> DataFrame:
        non_null_rows = rows.dropna(subset=field.name)
        if field.unique:
            return spool(_find_duplicate_values(non_null_rows, field.name))
        return spool(
            _find_dangling_references(non_null_rows, field.name, parents[field.parent])
        )

    joined = rows
    checks = {("*", "unreadable"): F.col(UNREADABLE).isNotNull(), **column_rules(table)}
    for field, violations in zip(
        table.keys, run_concurrently(rows.sparkSession, find_key_violations, table.keys)
    ):
        joined = joined.join(violations, field.name, "left")
        if field.unique:
            checks[field.name, "unique"] = F.col(f"owner_of_{field.name}") < F.col("id")
        else:
            checks[field.name, "reference"] = F.col(f"is_dangling_{field.name}")
    return joined.select(*rows.columns, rule_violations(checks).alias("reasons"))


def _reject_duplicate_ids(validated: DataFrame, loaded: DataFrame) -> DataFrame:
    """Reject all but the latest valid row per id, or every row if the id already exists in ``loaded``."""
    version = F.struct("updated_at", F.xxhash64(*loaded.columns).alias("content"))
    latest_versions = (
        validated.where(F.col("reasons").isNull())
        .groupBy("id")
        .agg(F.max(version).alias("owner"))
    )
    joined = join_on_groups(
        validated, latest_versions.join(loaded, "id", "left_anti"), ["id"], "left"
    )
    unique_violation = rule_violations(
        {("id", "unique"): ~F.col("owner").eqNullSafe(version)}
    )
    return joined.withColumn("reasons", F.coalesce("reasons", unique_violation)).drop(
        "owner"
    )


def _find_duplicate_values(rows: DataFrame, name: str) -> DataFrame:
    value_counts = rows.groupBy(name).agg(
        F.min("id").alias(f"owner_of_{name}"), F.count("*").alias("holders")
    )
    return value_counts.where(F.col("holders") > 1).drop("holders")


def _find_dangling_references(
    rows: DataFrame, name: str, parents: DataFrame
) -> DataFrame:
    unmatched_keys = (
        rows.select(name)
        .distinct()
        .join(parents.select(F.col("id").alias(name)), name, "left_anti")
    )
    return unmatched_keys.withColumn(f"is_dangling_{name}", F.lit(True))


def _stage_validated_rows(
    warehouse: Warehouse, table: Table, validated: DataFrame
) -> tuple[StagedData, StagedData]:
    """Stage the invalid and valid rows separately in a single pass."""
    flagged = validated.withColumns(
        {"table_name": F.lit(table.name), "is_faulty": F.col("reasons").isNotNull()}
    )
    return warehouse.stage_split(table.name, flagged, "is_faulty")


def _build_load_summary(
    warehouse: Warehouse, staged_splits: Sequence[StagedData]
) -> DataFrame:
    """Compute row counts for every table, including empty ones, in one scan of the staged files."""
    read_schema = (
        staged_splits[0].select(["table_name", "rows_received", "reasons"]).schema
    )
    staged_rows = warehouse.read_staged(
        StagedData(
            [folder for split in staged_splits for folder in split.folders], read_schema
        )
    )
    table_names = F.explode(F.lit([table.name for table in BUSINESS_TABLES])).alias(
        "table_name"
    )
    return (
        union_all(
            [staged_rows, warehouse.spark.range(1, numPartitions=1).select(table_names)]
        )
        .groupBy("table_name")
        .agg(
            zero_if_null(F.sum("rows_received")).alias("rows_read"),
            zero_if_null(F.sum(F.col("rows_received") - 1)).alias("rows_superseded"),
            F.count("reasons").alias("rows_quarantined"),
            (F.count("rows_received") - F.count("reasons")).alias("rows_loaded"),
        )
    )
