"""Read and write Parquet, CSV and JSON Lines extracts using the declared table schemas.

An extract may omit columns. Missing columns get the schema's default, while explicit nulls stay null.
Malformed records are retained, with their raw text in the ``unreadable`` column.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from platewise.functions.dates import to_utc, timestamp_literal
from platewise.operators.joins import union_all
from platewise.session import apply_defaults, spool
from platewise.sources import sheets
from platewise.sources.schema import TEXT, Field, GeneratedDefault, Table

FORMATS = ("parquet", "csv", "json")
UNREADABLE = "unreadable"

# Timestamps without an offset are treated as UTC. Spark's default output format would truncate to milliseconds.
_TIMESTAMP_READ_OPTIONS = {"timeZone": "UTC"}
_TIMESTAMP_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_JSON_WRITE_OPTIONS = {**_TIMESTAMP_WRITE_OPTIONS, "ignoreNullFields": "false"}

# Spreadsheet-style CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Each distinct header adds a branch to the query plan, so exceeding this limit is treated as an input error.
MAX_HEADERS = 500


def read_extract(
    spark: SparkSession, path: str, table: Table, file_format: str, as_of: datetime
) -> DataFrame:
    """Read the records under ``path`` into the table's columns plus ``unreadable`` (null for well-formed records).

    Text formats are parsed eagerly and spooled, so reusing the result does not parse them again.
    """
    readers = {"parquet": _read_parquet, "csv": _read_csv, "json": _read_json}
    records = readers[_validate_format(file_format)](
        apply_defaults(spark), path, table, as_of
    )
    return records if file_format == "parquet" else spool(records)


def write_extract(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to a new directory so that it round-trips losslessly through ``read_extract``.

    In CSV, nulls are written as empty fields, empty strings as a pair of quotes and nested values as JSON.
    """
    if _validate_format(file_format) == "parquet":
        df.write.parquet(path)
    elif file_format == "json":
        df.write.options(**_JSON_WRITE_OPTIONS).json(path)
    else:
        json_cols = {
            f.name: F.to_json(f.name, _JSON_WRITE_OPTIONS)
            for f in df.schema
            if _is_nested(f.dataType)
        }
        df.withColumns(json_cols).write.options(
            **_CSV_DIALECT, **_TIMESTAMP_WRITE_OPTIONS
        ).csv(path)


def _read_parquet(
    spark: SparkSession, path: str, table: Table, as_of: datetime
) -> DataFrame:
    """Read Parquet files, letting Spark fill each file's missing columns from ``EXISTS_DEFAULT`` metadata.

    These defaults must be constants, so a missing id is first read as a sentinel that appears in no file.
    """
    sentinel_id = (
        uuid.uuid4().hex
        if table.field("id").dtype == TEXT
        else -(uuid.uuid4().int >> 66)
    )
    literals = {
        GeneratedDefault.NOW: f"TIMESTAMP '{to_utc(as_of).isoformat()}'",
        GeneratedDefault.FRESH_ID: repr(sentinel_id),
    }

    def to_struct_field(field: Field) -> StructField:
        default_sql = f"CAST({literals.get(field.default, repr(field.default))} AS {field.dtype.simpleString()})"
        return StructField(
            field.name,
            field.dtype,
            metadata={"EXISTS_DEFAULT": default_sql} if field.default else {},
        )

    df = spark.read.schema(
        StructType([to_struct_field(field) for field in table.fields])
    ).parquet(path)
    df = _with_source_metadata(df, F.col("_metadata.row_index")).withColumn(
        UNREADABLE, F.lit(None).cast(TEXT)
    )
    is_present = dict.fromkeys(table.columns, F.lit(True)) | {
        "id": ~F.col("id").eqNullSafe(sentinel_id)
    }
    return _with_defaults(df, table, is_present, as_of)


def _read_json(
    spark: SparkSession, path: str, table: Table, as_of: datetime
) -> DataFrame:
    """Read JSON Lines files, applying defaults for the keys missing from each record."""
    lines = _with_source_metadata(
        spark.read.text(path).where(F.trim("value") != ""),
        F.monotonically_increasing_id(),
    )
    options = {**_TIMESTAMP_READ_OPTIONS, "columnNameOfCorruptRecord": UNREADABLE}
    record = F.from_json("value", table.schema.add(UNREADABLE, TEXT), options)
    df = lines.select(
        "_source",
        "_place",
        F.inline(F.array(record)),
        F.json_object_keys("value").alias("keys"),
    )
    is_present = {
        name: F.coalesce(F.array_contains("keys", name), F.lit(True))
        for name in table.columns
    }
    return _with_defaults(df, table, is_present, as_of)


def _read_csv(
    spark: SparkSession, path: str, table: Table, as_of: datetime
) -> DataFrame:
    """Read each CSV file using its own header, ignoring header case, surrounding whitespace and unknown columns."""
    records = sheets.read_records(spark, path)
    headers = (
        records.where("line = header_line")
        .groupBy("header")
        .agg(F.min("file"))
        .take(MAX_HEADERS + 1)
    )
    if len(headers) > MAX_HEADERS:
        raise ValueError(
            f"the files under {path} have more than {MAX_HEADERS} different headers"
        )

    parsed_dfs = [
        spark.createDataFrame([], table.schema.add(UNREADABLE, TEXT)).limit(0)
    ]
    for header, file in headers:
        column_names = [name.strip().lower() for name in next(csv.reader([header]))]
        known_cols = [name for name in column_names if name in table.columns]
        if not known_cols or len(set(known_cols)) < len(known_cols):
            raise ValueError(
                f"{file} must begin with a header that names columns of {table.name}, each once"
            )
        data_records = records.where(
            (F.col("header") == header) & (F.col("line") > F.col("header_line"))
        )
        parsed_dfs.append(_parse_csv_records(data_records, column_names, table, as_of))
    return union_all(parsed_dfs)


def _parse_csv_records(
    records: DataFrame, column_names: Sequence[str], table: Table, as_of: datetime
) -> DataFrame:
    """Parse CSV records into ``column_names``, marking a wrong field count or a type mismatch as unreadable."""
    parsed_cols = {}
    is_malformed = ~F.array_size("cells").eqNullSafe(len(column_names))
    for field in (field for field in table.fields if field.name in column_names):
        cell = F.get("cells", column_names.index(field.name))
        if _is_nested(field.dtype):
            parsed_cols[field.name], parse_failed = F.from_json(
                cell, field.dtype, _TIMESTAMP_READ_OPTIONS
            ), _has_type_mismatch(cell, field.dtype)
        else:
            parsed_cols[field.name] = sheets.try_cast_strict(cell, field.dtype)
            parse_failed = cell.isNotNull() & F.col(field.name).isNull()
        is_malformed |= parse_failed
    # Identify a CSV file by its content hash, so its identity survives a move but changes when it is overwritten.
    df = records.withColumnsRenamed({"digest": "_source", "line": "_place"})
    df = df.withColumn("cells", sheets.split_cells(F.col("text")))
    df = df.withColumns(parsed_cols).withColumn(
        UNREADABLE, F.when(is_malformed, F.col("text"))
    )
    return _with_defaults(df, table, dict.fromkeys(parsed_cols, F.lit(True)), as_of)


def _with_source_metadata(df: DataFrame, position: Column) -> DataFrame:
    return df.withColumns({"_source": F.col("_metadata.file_path"), "_place": position})


def _with_defaults(
    df: DataFrame, table: Table, is_present: Mapping[str, Column], as_of: datetime
) -> DataFrame:
    """Select the table's columns and ``unreadable``, using defaults where a column is missing from the source."""

    def value_or_default(field: Field) -> Column:
        default = _default_value(table, field, as_of).cast(field.dtype)
        return (
            F.when(is_present[field.name], F.col(field.name)).otherwise(default)
            if field.name in is_present
            else default
        )

    return df.select(
        *(value_or_default(field).alias(field.name) for field in table.fields),
        UNREADABLE,
    )


def _has_type_mismatch(json_text: Column, dtype: DataType) -> Column:
    """Check whether ``json_text`` fails to parse as ``dtype``."""
    wrapper_schema = StructType().add("value", dtype).add(UNREADABLE, TEXT)
    wrapped = F.concat(F.lit('{"value":'), json_text, F.lit("}"))
    parsed = F.from_json(
        wrapped,
        wrapper_schema,
        {**_TIMESTAMP_READ_OPTIONS, "columnNameOfCorruptRecord": UNREADABLE},
    )
    return parsed[UNREADABLE].isNotNull()


def _default_value(table: Table, field: Field, as_of: datetime) -> Column:
    if field.default is GeneratedDefault.NOW:
        return timestamp_literal(as_of)
    if field.default is not GeneratedDefault.FRESH_ID:
        return F.lit(field.default)
    # Derive the id from the record's source and position, so it is deterministic across task retries.
    hash_input = F.concat_ws(":", F.lit(table.name), "_source", "_place")
    if field.dtype == TEXT:
        return F.regexp_replace(
            F.md5(hash_input), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        )
    return F.shiftrightunsigned(F.xxhash64(hash_input), 2)


def _is_nested(dtype: DataType) -> bool:
    return isinstance(dtype, (ArrayType, StructType))


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    return file_format
