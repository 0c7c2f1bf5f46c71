"""First-come, first-served matching of requests to the nearest available drivers.

Each match changes the driver pool for all later requests, so the result is defined by sequential
processing. Two properties let Spark compute exactly that result with parallel tasks of bounded size:

* **Markets are independent.** Markets can be processed in parallel as long as each request finds a
  driver in its own market who is closer than any driver outside it. Otherwise the market is merged with its
  nearest neighbours, and only those are recomputed, starting at that request. Other markets are unaffected.
* **A pool can be reduced in shards.** Removing drivers from a pool never frees another driver. A
  driver matched to a batch from the full pool is therefore also matched when the batch runs against
  that driver's shard alone. Each shard keeps only its matched drivers, which are then merged and
  matched again, as in a multi-level top-k aggregation.

Batches within a market run sequentially. Matching all sites concurrently and resolving conflicts
afterwards would not help: when drivers are scarce, it needs far more passes than there are batches.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.geo import (
    AXES,
    chord_length,
    distance_m,
    grid_cell,
    unit_vector,
)
from platewise.operators import driver_pool
from platewise.operators.joins import union_all
from platewise.operators.markets import CELL_METRES, Markets
from platewise.session import rows_per_task, register_module_by_value, write_spool

# Driver shard size as a multiple of the request batch size. Each task matches one batch against one shard.
BATCHES_PER_SHARD = 8

_MATCH_SCHEMA = "turn long, cell long, driver_id long, distance_m double"


def match_in_order(requests: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return ``turn``, ``driver_id`` and ``distance_m`` for each request matched to a driver.

    ``requests`` has a ``location`` and a contiguous, zero-based ``turn``; ``drivers`` has
    ``driver_id`` and ``location``. Both are read on every pass, and only matches are written. Ties are
    broken by the lowest driver id.
    """
    spark = requests.sparkSession
    batch_size = rows_per_task(requests.sparkSession)
    # There is no distance limit, so N drivers serve exactly the first N requests.
    requests = _with_grid_cell(requests.where(F.col("turn") < drivers.count()), "turn")
    drivers = _with_grid_cell(drivers, "driver_id")
    markets = Markets(_cell_summaries(requests, drivers))
    spool_paths = []
    has_merged = False
    matches = spark.createDataFrame([], _MATCH_SCHEMA).limit(0)

    while (state := markets.table()).is_open.any():
        cells = F.broadcast(spark.createDataFrame(pa.Table.from_pandas(state)))
        confirmed = (
            matches.join(cells, "cell")
            .where(F.col("turn") < F.col("resume"))
            .select(*matches.columns)
        )
        available_drivers = drivers.join(
            confirmed.select("driver_id"), "driver_id", "left_anti"
        )
        new_matches = _match_batches(
            requests,
            available_drivers,
            cells.where("is_open"),
            state[state.is_open].pool.max(),
            batch_size,
        )

        # After a merge, rewrite only the confirmed and new matches to discard those the merge invalidated.
        spool_paths = (
            [write_spool(new_matches.unionByName(confirmed))]
            if has_merged
            else [*spool_paths, write_spool(new_matches)]
        )
        matches = spark.read.schema(_MATCH_SCHEMA).parquet(*spool_paths)
        progress = _get_market_progress(
            spark.read.schema(_MATCH_SCHEMA).parquet(spool_paths[-1]),
            cells.where("is_open"),
        )
        markets.advance(progress)
        has_merged = progress.short_cell.notna().any()
    return matches.drop("cell")


def _with_grid_cell(rows: DataFrame, key: str) -> DataFrame:
    """Return each row's key and location with its unit-sphere coordinates and ``cell`` id."""
    grid = grid_cell(chord_length(CELL_METRES))
    cells_per_axis = math.ceil(2 / chord_length(CELL_METRES)) + 2
    points = rows.select(key, "location").withColumns(unit_vector("location"))
    return points.withColumn(
        "cell", (grid["x"] * cells_per_axis + grid["y"]) * cells_per_axis + grid["z"]
    )


def _cell_summaries(requests: DataFrame, drivers: DataFrame) -> pd.DataFrame:
    summaries = (
        union_all([requests, drivers])
        .groupBy("cell")
        .agg(
            *(
                agg_fn(axis).alias(f"{bound}_{axis}")
                for bound, agg_fn in (("low", F.min), ("high", F.max))
                for axis in AXES
            ),
            F.count("turn").alias("requests"),
            F.count("driver_id").alias("drivers"),
            F.coalesce(F.max("turn"), F.lit(-1)).alias("last_turn"),
        )
    )
    return summaries.toArrow().to_pandas()


def _match_batches(
    requests: DataFrame,
    drivers: DataFrame,
    cells: DataFrame,
    max_pool_size: int,
    batch_size: int,
) -> DataFrame:
    """Match the next batch of each market in ``cells``, adding whole buckets of turns until the batch is full."""
    shard_size = batch_size * BATCHES_PER_SHARD
    cells = cells.withColumn(
        "shards", F.greatest(F.ceil(F.col("pool") / shard_size), F.lit(1))
    )
    pending = requests.join(cells, "cell").where(F.col("turn") >= F.col("resume"))
    pending = pending.withColumn("stretch", F.floor(F.col("turn") / batch_size))
    preceding_count = F.sum("count").over(
        Window.partitionBy("market").orderBy("stretch")
    ) - F.col("count")
    bucket_counts = (
        pending.where(F.col("demand") > batch_size).groupBy("market", "stretch").count()
    )
    batch_buckets = bucket_counts.withColumn(
        "fits", preceding_count < batch_size
    ).where("fits")
    last_buckets = batch_buckets.groupBy("market").agg(F.max("stretch").alias("end"))
    batch = pending.join(F.broadcast(last_buckets), "market", "left").where(
        F.col("stretch") <= F.coalesce("end", "stretch")
    )

    matched_drivers = _taken_drivers(
        batch, drivers.join(cells, "cell"), math.ceil(max_pool_size / shard_size)
    )
    distance = distance_m("location", F.struct("lon", "lat")).alias("distance_m")
    return batch.join(matched_drivers, "turn", "left").select(
        "turn", "cell", "driver_id", distance
    )


def _get_market_progress(matches: DataFrame, cells: DataFrame) -> pd.DataFrame:
    """Return each market's ``resume`` turn, and its ``short_cell`` if another market may have a closer driver."""
    unresolved_turn = F.when(
        F.col("driver_id").isNull() | (F.col("distance_m") >= F.col("clearance")),
        F.col("turn"),
    )
    resume_turn = F.coalesce(F.min(unresolved_turn), F.max("turn") + 1).alias("resume")
    progress = (
        matches.join(cells, "cell")
        .groupBy("market")
        .agg(resume_turn, F.min_by("cell", unresolved_turn).alias("short_cell"))
    )
    return progress.toArrow().to_pandas()


def _taken_drivers(batch: DataFrame, drivers: DataFrame, max_shards: int) -> DataFrame:
    """Return ``driver_id``, ``lon``, ``lat`` and ``turn`` for the drivers matched to each market's batch."""
    register_module_by_value(driver_pool)
    shard = F.pmod(F.xxhash64("driver_id"), "shards").alias("shard")
    pool = drivers.select(
        F.col("market").alias("pool"), shard, "driver_id", "location.*"
    )
    merge_factor = 1
    while True:
        exploded_shard = F.explode(
            F.sequence(F.lit(0), F.floor((F.col("shards") - 1) / merge_factor))
        ).alias("shard")
        matched_drivers = (
            batch.select(
                F.col("market").alias("queue"), exploded_shard, "turn", "location.*"
            )
            .groupBy("queue", "shard")
            .cogroup(pool.groupBy("pool", "shard"))
            .applyInArrow(
                driver_pool.serve_in_turn, pool.schema.toNullable().add("turn", "long")
            )
        )
        if merge_factor >= max_shards:
            return matched_drivers
        pool = matched_drivers.drop("turn").withColumn(
            "shard", F.floor(F.col("shard") / BATCHES_PER_SHARD)
        )
        merge_factor *= BATCHES_PER_SHARD
