"""Write a sharded corpus and change its shard count or sizes with minimal data movement.

Documents are hash-partitioned by text into blocks. Each block is stored in one Parquet file, and each
file belongs to one shard. A shard folder contains:

``data/``
    The data files written for this folder.
``blocks/``
    The manifest, with one row per block: ``shard``, ``file``, ``rows`` and ``bytes``. After resharding, it
    also references unchanged files in earlier folders, so those folders must be retained.
``schema.json``
    The schema of the data files. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.llm.corpus import stage, text_hash, write_table
from platewise.llm.flows import plan_transfers
from platewise.operators.running import SlicedWindow
from platewise.session import apply_defaults
from platewise.sources.files import HadoopDirectory

BLOCKS_PER_FILE = 64
MIN_FILES_PER_SHARD = 8

# Approximate maximum number of blocks that one task assigns to target shards, regardless of shard size.
BLOCKS_PER_LOT = 16_384

BLOCK_SCHEMA = "block long, shard int, file string, rows long, bytes long"
SCHEMA_FILE = "schema.json"


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, target_file_bytes: int = 32 << 20
) -> None:
    """Write all rows and columns to ``num_shards`` shards of roughly equal size.

    Row size is the UTF-8 byte length of the text plus one, so null or empty text has size one. Identical
    texts share a block, and therefore a shard, unless together they exceed half a shard. Such skewed keys are
    distributed by ``doc_id``. Duplicate rows and null ids are preserved, and empty input produces empty shards.
    """
    apply_defaults(docs.sparkSession)
    size = F.zeroifnull(F.octet_length(F.col("text").cast("string"))).cast("long") + 1
    rows = docs.select(F.struct("*").alias("document"), size.alias("size"), text_hash())
    key_sizes_df = stage(rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")))
    total_bytes = key_sizes_df.agg(F.sum("bytes")).first()[0] or 0

    # Safe to collect: there are fewer than 2 * num_shards skewed keys.
    skewed_keys = [
        row.text_hash
        for row in key_sizes_df.where(
            F.col("bytes") > total_bytes / (2 * num_shards)
        ).collect()
    ]
    partition_key = F.when(
        F.col("text_hash").isin(skewed_keys), F.xxhash64("document.doc_id")
    ).otherwise(F.col("text_hash"))
    num_files = num_shards * max(
        MIN_FILES_PER_SHARD, math.ceil(total_bytes / num_shards / target_file_bytes)
    )
    rows = rows.select(
        "document",
        "size",
        F.pmod(partition_key, num_files * BLOCKS_PER_FILE).alias("block"),
    )
    assigned_df = rows.withColumns(
        {
            "shard": (F.col("block") % num_shards).cast("int"),
            "part": F.col("block") % num_files,
        }
    )
    _write_files_and_manifest(assigned_df, folder, untouched=None)


def get_shard_sizes(spark: SparkSession, folder: str) -> dict[int, int]:
    """Return the size in bytes of each non-empty shard."""
    return dict(_blocks(spark, folder).groupBy("shard").sum("bytes").collect())


def compute_balanced_capacities(
    spark: SparkSession, folder: str, num_shards: int
) -> list[int]:
    """Return capacities that force an even split across ``num_shards`` shards."""
    return [-(-sum(get_shard_sizes(spark, folder).values()) // num_shards)] * num_shards


def reshard(
    spark: SparkSession,
    folder: str,
    new_folder: str,
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> dict[tuple[int, int], int]:
    """Reshard the rows into ``new_folder`` with the given ``capacities`` and return the transfer plan.

    The plan comes from ``plan_transfers``. Only whole blocks are moved, so a shard may deviate from the plan
    by about one block per source shard. Only files that lose a block are read and rewritten, and
    ``folder`` is not modified.
    """
    transfers = plan_transfers(get_shard_sizes(spark, folder), capacities, zones)
    quotas: dict[int, dict[int, int]] = defaultdict(dict)
    for (source, target), num_bytes in sorted(
        transfers.items(), key=lambda item: item[0][0] != item[0][1]
    ):
        quotas[source][target] = num_bytes

    def assign_targets(group_pdf: pd.DataFrame) -> pd.DataFrame:
        return _assign_blocks(
            group_pdf.drop(columns=["lot", "offset"]),
            _compute_group_quotas(group_pdf, quotas[group_pdf.shard.iloc[0]]),
        )

    file_groups = _assign_file_groups(_blocks(spark, folder)).groupBy("shard", "lot")
    plan_df = stage(
        file_groups.applyInPandas(
            assign_targets, f"{BLOCK_SCHEMA}, target int, rewritten boolean"
        )
    )
    affected_df = plan_df.where("rewritten")
    moves_df = affected_df.select(
        "block", F.col("target").alias("shard"), F.xxhash64("file").alias("part")
    )
    rows = (
        _read_files(spark, folder, affected_df)
        .select("document", "size", "block")
        .join(moves_df, "block")
    )
    _write_files_and_manifest(
        rows,
        new_folder,
        untouched=plan_df.where("NOT rewritten").drop("target", "rewritten"),
    )
    return transfers


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each row as a ``document`` struct with its ``size``, ``shard`` and ``slot`` (contiguous index in the shard)."""
    blocks = _blocks(spark, folder)
    files_df = blocks.groupBy("shard", "file").agg(
        F.sum("rows").alias("rows"), F.min("block").alias("first_block")
    )
    files_df = SlicedWindow(files_df, ["shard"], ["first_block"]).sums(
        {"first_slot": F.col("rows")}
    )

    # Stage the file offsets so that Spark broadcasts them only if their actual size allows it.
    file_offsets_df = stage(files_df.select("file", "shard", "first_slot"))
    rows = _read_files(spark, folder, blocks).join(file_offsets_df, "file")
    return rows.select(
        "document", "size", "shard", (F.col("first_slot") + F.col("row")).alias("slot")
    )


def _assign_file_groups(blocks: DataFrame) -> DataFrame:
    """Hash each shard's files into groups (``lot``). ``offset`` is the total bytes of the shard's preceding groups."""
    max_blocks = blocks.groupBy("shard").count().agg(F.max("count")).first()[0] or 1
    first_block = F.min("block").over(Window.partitionBy("file"))
    assigned_df = blocks.withColumn(
        "lot", F.pmod(F.xxhash64(first_block), math.ceil(max_blocks / BLOCKS_PER_LOT))
    )
    group_sizes_df = assigned_df.groupBy("shard", "lot").agg(
        F.sum("bytes").alias("bytes")
    )
    offset = F.sum("bytes").over(Window.partitionBy("shard").orderBy("lot")) - F.col(
        "bytes"
    )
    return assigned_df.join(
        group_sizes_df.select("shard", "lot", offset.alias("offset")), ["shard", "lot"]
    )


def _compute_group_quotas(
    group_pdf: pd.DataFrame, quotas: Mapping[int, int]
) -> dict[int, int]:
    """Treat a shard's transfers as consecutive byte ranges and return each one's overlap with this file group."""
    start = int(group_pdf.offset.iloc[0])
    size = int(group_pdf["bytes"].sum())
    offsets = [
        min(max(end - start, 0), size) for end in accumulate(quotas.values(), initial=0)
    ]
    return {
        target: high - low
        for target, low, high in zip(quotas, offsets, offsets[1:])
        if high > low
    }


def _assign_blocks(
    blocks: pd.DataFrame, remaining_quotas: dict[int, int]
) -> pd.DataFrame:
    """Assign each block in a file group a ``target`` by first fit, falling back to the largest remaining quota.

    Processing file by file, with the source shard as the first target, keeps most files intact. Large blocks
    are assigned first so that small ones can fill the remaining capacity.
    """
    max_block_bytes = blocks.groupby("file")["bytes"].transform("max")
    first_block = blocks.groupby("file")["block"].transform("min")
    with_sort_keys = blocks.assign(largest=max_block_bytes, first=first_block)
    blocks = blocks.loc[
        with_sort_keys.sort_values(
            ["largest", "first", "bytes", "block"], ascending=False
        ).index
    ]
    targets = []
    for size in blocks["bytes"]:
        target = next(
            (shard for shard, quota in remaining_quotas.items() if quota >= size),
            max(remaining_quotas, key=remaining_quotas.get),
        )
        remaining_quotas[target] -= size
        targets.append(target)
    blocks = blocks.assign(target=targets)
    return blocks.assign(
        rewritten=(blocks.target != blocks.shard).groupby(blocks.file).transform("any")
    )


def _write_files_and_manifest(
    rows: DataFrame, folder: str, untouched: DataFrame | None
) -> None:
    """Write one file per ``shard`` and ``part``, then a manifest of the new and ``untouched`` blocks."""
    spark = rows.sparkSession
    output_df = rows.select("document", "size", "block", "shard", "part")
    partitioned_df = output_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "block", "document.doc_id"
    )
    write_table(partitioned_df, f"{folder}/data", "shard", "part")

    written_df = spark.read.schema(output_df.schema).parquet(f"{folder}/data")
    blocks = written_df.groupBy(
        "block", "shard", F.col("_metadata.file_path").alias("file")
    )
    blocks = blocks.agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    write_table(
        blocks if untouched is None else blocks.unionByName(untouched),
        f"{folder}/blocks",
    )
    HadoopDirectory(spark, folder).create_text(
        SCHEMA_FILE, output_df.drop("shard", "part").schema.json()
    )


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _read_files(spark: SparkSession, folder: str, blocks: DataFrame) -> DataFrame:
    """Read the files containing ``blocks``, adding each row's ``file`` path and ``row`` index within that file."""
    schema = StructType.fromJson(
        json.loads(HadoopDirectory(spark, folder).read_text(SCHEMA_FILE))
    )
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    rows = spark.read.schema(schema).parquet(
        *(row[0] for row in blocks.select(path).distinct().collect())
    )
    return rows.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
