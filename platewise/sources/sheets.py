"""Strict parsing of spreadsheet CSV exports into records and typed cells.

Spark's CSV reader merges the rows after an unterminated quote into one value, converts quoted CRLF to LF,
parses "12,50" as 1250, and reads each multiline file in a single task. This module instead reads files as
lines, which can be split across tasks, and reassembles the lines into records according to RFC 4180.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, TimestampType

from platewise.operators.joins import join_on_groups
from platewise.operators.running import SlicedWindow
from platewise.session import spool

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'

# Match a complete record and a record that ends inside a quoted cell, respectively.
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\z"
_UNTERMINATED_RECORD_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'

_DATE_PATTERN = r"[+-]?\d{4,}-\d\d?-\d\d?"
_TIME_PATTERN = r"[T ]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per CSV record: its ``file``, the file's content ``digest``, its first ``line`` and ``text``.

    ``header`` and ``header_line`` hold the text and line number of the file's first record. A line with an
    unterminated quote and the lines after it become separate records, so only the malformed one is lost.
    """
    raw_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    lines = spool(_with_record_boundaries(spool(raw_df)))
    multiline_records = lines.where("is_inside AND NOT ends_inside").select(
        "file", "start", F.col("start").alias("record")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))["value"]
    records = spool(
        join_on_groups(lines, multiline_records, ["file", "start"], "left")
        .groupBy("file", F.coalesce("record", "line").alias("record"))
        .agg(
            F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                "text"
            )
        )
        .where(F.trim("text") != "")
        .withColumnRenamed("record", "line")
    )
    file_metadata = records.groupBy("file").agg(
        F.bit_xor(F.xxhash64("line", "text")).alias("digest"),
        F.min("line").alias("header_line"),
        F.min_by("text", "line").alias("header"),
    )
    return join_on_groups(records, spool(file_metadata), ["file"])


def split_cells(text: Column) -> Column:
    """Split a record into cells, or return null if its quoting is malformed. Only unquoted empty cells are null."""

    def parse_cell(cell: Column) -> Column:
        unquoted = F.replace(
            F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unquoted).when(cell != "", cell)

    cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    return F.when(text.rlike(_RECORD_PATTERN), F.transform(cells, parse_cell))


def try_cast_strict(cell: Column, dtype: DataType) -> Column:
    """Cast a cell to a scalar type, or return null if the cast is invalid or lossy. The default time zone is UTC."""
    if isinstance(dtype, StringType):
        return cell
    cell = F.trim(cell)
    value = cell.try_cast(dtype)
    if isinstance(dtype, DecimalType):
        return F.when(value == cell.try_cast("decimal(38,18)"), value)
    if isinstance(dtype, DateType):
        return F.when(cell.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"), value)
    if isinstance(dtype, TimestampType):
        utc_timestamp = F.concat(
            cell.try_cast("timestamp_ntz").cast("string"), F.lit("Z")
        ).try_cast(dtype)
        return F.when(
            cell.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"), utc_timestamp
        ).when(cell.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}"), value)
    return value


def _with_record_boundaries(raw_df: DataFrame) -> DataFrame:
    """Add each line's number, whether it begins and ends inside quotes, and the ``start`` line of its record.

    The quote state at the end of a line depends on the state at its start. Each line preserves the state,
    toggles it, or resets it to a fixed value. The state before a line is therefore the state after the last
    reset, inverted once per toggle since. A line that cannot continue a quoted cell starts a new record.
    """
    opens_quote = F.col("value").rlike(_UNTERMINATED_RECORD_PATTERN)
    continuation = F.concat(F.lit('"'), "value")
    continues_quote = continuation.rlike(_UNTERMINATED_RECORD_PATTERN)
    closes_quote = continuation.rlike(_RECORD_PATTERN)
    stays_open = continues_quote | (opens_quote & ~closes_quote)
    lines = raw_df.withColumns(
        {
            "opens": opens_quote,
            "can_continue": continues_quote | closes_quote,
            "stays_open": stays_open,
        }
    )
    toggles_state = F.col("opens") & ~F.col("stays_open")
    lines = SlicedWindow(lines, ["file"], ["block", "place"]).sums(
        {"line": F.lit(1), "flips": toggles_state.cast("long")}
    )

    has_odd_toggles = F.col("flips") % 2 == 1
    reset_state = F.when(
        F.col("opens") == F.col("stays_open"), F.col("opens") != has_odd_toggles
    )
    lines = SlicedWindow(lines, ["file"], ["line"]).latest_before(
        {"settled": reset_state}
    )
    was_open = F.coalesce("settled", F.lit(False)) != has_odd_toggles
    ends_inside = (
        F.when(was_open, F.col("stays_open"))
        .otherwise(F.col("opens"))
        .alias("ends_inside")
    )
    lines = lines.select(
        "file",
        "line",
        "value",
        (was_open & F.col("can_continue")).alias("is_inside"),
        ends_inside,
    )

    record_start = F.when(~F.col("is_inside"), F.col("line"))
    lines = SlicedWindow(lines, ["file"], ["line"]).latest_before(
        {"start": record_start}
    )
    return lines.withColumn("start", F.coalesce(record_start, "start"))
