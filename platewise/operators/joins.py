"""Join and union helpers that stay efficient with skewed keys or inputs of very different sizes."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.session import rows_per_task

# Maximum size of keys to broadcast, as measured by ``estimate_key_bytes``.
BROADCAST_BYTES = 32 * 2**20
BYTES_PER_ENTRY = 32

# The same threshold in rows, assuming narrow rows of about 128 bytes each in a hash table.
BROADCAST_ROWS = BROADCAST_BYTES // 128

# Approximate number of rows per aggregation task, as a multiple of ``rows_per_task``.
GROUPING_FACTOR = 5

# Lookup ids are summarized in about ``ID_BUCKETS`` buckets, then merged into at most ``MAX_RANGES`` scan ranges.
ID_BUCKETS = 4096
MAX_RANGES = 32


def estimate_key_bytes(key: str) -> Column:
    """Return an aggregate that estimates the hash table size of the ``key`` values in bytes, or 0 for empty input."""
    return F.zeroifnull(
        F.sum(F.zeroifnull(F.octet_length(F.col(key).cast("string"))) + BYTES_PER_ENTRY)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_lookup(rows: DataFrame, row_count: int) -> DataFrame:
    """Prepare a lookup table of at most ``row_count`` rows, with few per key, as the right side of a join.

    Spark estimates the size of a narrow projection from its share of the table's compressed files, so it
    could broadcast millions of keys through the driver. Above ``BROADCAST_ROWS``, hint a shuffle hash join
    instead. The left side is streamed without sorting, so even its hot keys need no extra memory.
    """
    return rows if row_count <= BROADCAST_ROWS else rows.hint("shuffle_hash")


def spread_by(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition at most ``row_count`` rows by ``key``, scaling the partition count to limit partition size.

    Grouping by columns that include ``key`` then needs no further shuffle, and its hash tables stay small.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(row_count / (GROUPING_FACTOR * rows_per_task(spark)))
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), key
    )


def join_on_groups(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back onto their rows. The join is null-safe, matching ``groupBy`` semantics.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A plain join would reuse the aggregated side's partitioning and leave the hot key
    in one task. Null-safe join keys are hashed differently, which forces a shuffle on both sides.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, (F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys)
    )
    return rows.join(aggregates.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_known_keys(
    rows: DataFrame, key: str, parents: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``key`` matches an id in ``parents``, whose ids must be unique."""
    known_keys = parents.select(F.col("id").alias(key), F.lit(True).alias(flag_col))
    return rows.join(known_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def min_max_predicate(lookup_keys: DataFrame) -> Column:
    """Build a predicate that restricts each column of ``lookup_keys`` to its min/max range in that DataFrame.

    The bounds are literals, so they are pushed down to the Parquet scan. Ids and dates increase as rows
    arrive, so a lookup of recent keys skips nearly all of a table's history.
    """
    bounds = lookup_keys.agg(
        *(
            F.array(F.min(key), F.max(key)).cast("array<string>")
            for key in lookup_keys.columns
        )
    ).first()
    predicates = (
        F.col(key.name).between(
            F.lit(low).cast(key.dataType), F.lit(high).cast(key.dataType)
        )
        for key, (low, high) in zip(lookup_keys.schema, bounds)
    )
    return reduce(operator.and_, predicates)


def id_ranges_predicate(lookup_keys: DataFrame, key: str) -> Column:
    """Build a predicate that restricts ``key`` to a few ranges covering its values in ``lookup_keys``.

    The widest gaps between values are excluded, which allows data skipping even when the ids are scattered.
    """
    ids = lookup_keys.select(key).dropna()
    low, high = ids.agg(F.min(key), F.max(key)).first()
    if low is None or high - low < ID_BUCKETS:
        return F.col(key).between(low, high)
    bucket = F.shiftright(key, ((high - low) // ID_BUCKETS).bit_length())
    bucket_ranges = sorted(
        row[1:] for row in ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [(previous[1], current[0]) for previous, current in pairwise(bucket_ranges)]
    widest_gaps = nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [low, *(bound for gap in sorted(widest_gaps) for bound in gap), high]
    return reduce(
        operator.or_,
        (
            F.col(key).between(start, end)
            for start, end in zip(bounds[::2], bounds[1::2])
        ),
    )


def filter_by_keys(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Filter a large table to the rows matching ``lookup_keys``, all of whose columns form the join key.

    If ``lookup_keys`` is small enough for Spark to broadcast, the table is filtered during the scan.
    """
    [(first_col, dtype), *other_cols] = lookup_keys.dtypes
    scan_filter = (
        id_ranges_predicate(lookup_keys, first_col)
        if dtype == "bigint" and not other_cols
        else min_max_predicate(lookup_keys)
    )
    return join_on_groups(
        df.where(scan_filter), lookup_keys.distinct(), lookup_keys.columns, "left_semi"
    )


def get_parent_rows(children: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Return the rows of ``parents`` referenced by the foreign key column ``key`` in ``children``."""
    return filter_by_keys(parents, children.select(F.col(key).alias("id")))
