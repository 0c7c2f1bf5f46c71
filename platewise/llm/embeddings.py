"""Near-duplicate detection for embeddings: generate candidates from lattice cells and verify by cosine similarity."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import to_numpy, pack_binary, unpack_binary
from platewise.llm.corpus import CORPUS_SETTINGS, stage
from platewise.llm.lattice import LatticeIndex
from platewise.llm.tiles import compare_in_tiles, assign_components
from platewise.operators.joins import join_on_groups
from platewise.session import apply_defaults

_NODE_SCHEMA = (
    "digest array<long>, copies long, first_id long, unit binary, cells array<long>"
)


def link_embeddings(
    vectors: DataFrame,
    within: str | None = None,
    min_cosine: float = 0.93,
    recall: float = 0.99,
    tile_side: int = 512,
) -> DataFrame:
    """Link rows with ``embedding`` cosine similarity of at least ``min_cosine``, keeping each component's lowest ID.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    and ``kept``. Every link is verified in double precision. The index is tuned to achieve ``recall`` for
    pairs exactly at the threshold, regardless of row count, and has higher recall for more similar pairs.
    Oversized cells are split into tiles of about ``tile_side`` vectors per side, without skipping any pairs.

    If ``within`` is set, only rows with the same non-null value in that column are compared. Vectors that are
    null, empty or zero, or contain null or non-finite values, are never linked, nor are vectors of different
    dimensions. Duplicate rows link to each other. A null ID is never chosen over a non-null ID to represent a
    component, and is kept only if all IDs in the component are null.
    """
    apply_defaults(vectors.sparkSession, CORPUS_SETTINGS)
    embedding = F.col("embedding").cast("array<double>")
    scope = F.col(within) if within else F.lit(0)
    input_df = vectors.select(
        F.col("vec_id").cast("long"), embedding.alias("embedding"), scope.alias("scope")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("scope").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.array(F.xxhash64("scope", "embedding"), F.xxhash64("embedding", "scope"))
    valid_df = input_df.where(is_valid).withColumn("digest", digest)
    max_scope_size = (
        valid_df.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    index = LatticeIndex.tuned(max_scope_size, min_cosine, recall)

    distinct_vectors = valid_df.groupBy(
        "digest", "embedding", F.xxhash64("scope", F.size("embedding")).alias("scope")
    )
    distinct_vectors = distinct_vectors.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    hashed_df = distinct_vectors.mapInArrow(
        partial(_hash_vectors, index=index, min_cosine=min_cosine), _NODE_SCHEMA
    )
    nodes_df = stage(hashed_df.withColumn("node", F.monotonically_increasing_id()))

    tiles_df = _assign_tiles(nodes_df, index.probes, tile_side).join(
        nodes_df.select("node", "copies", "unit", "cells"), "node"
    )
    tiles_df = tiles_df.withColumn(
        "cells", F.slice("cells", 1, F.col("table") * index.probes)
    )
    links_df = compare_in_tiles(
        tiles_df,
        partial(_make_tile_comparator, probes=index.probes, min_cosine=min_cosine),
    )

    linked_df = valid_df.join(
        assign_components(nodes_df.drop("unit", "cells"), links_df), "digest"
    )
    invalid_df = input_df.where(~F.coalesce(is_valid, F.lit(False))).select(
        "vec_id", F.lit(0), "vec_id"
    )
    components_df = linked_df.select("vec_id", "n_links", "component_id").union(
        invalid_df
    )
    return components_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _hash_vectors(
    batches: Iterable[pa.RecordBatch], index: LatticeIndex, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = to_numpy(pc.list_value_length(batch["embedding"]))
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            vectors = to_numpy(rows["embedding"].flatten()).reshape(-1, dim)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            cells = index.cells(vectors, to_numpy(rows["scope"]), min_cosine)
            offsets = np.arange(len(vectors) + 1)
            columns = {name: rows[name] for name in ("digest", "copies", "first_id")}
            columns["unit"] = pack_binary(vectors.ravel(), offsets * dim)
            columns["cells"] = pa.ListArray.from_arrays(
                offsets * cells[0].size, cells.ravel()
            )
            yield pa.record_batch(columns)


def _assign_tiles(nodes_df: DataFrame, probes: int, tile_side: int) -> DataFrame:
    """Assign a ``tile`` and ``table`` to each node with candidate pairs, as a host in its own cell or as a probe.

    A node only probes hosts with a lower node ID. Only IDs are processed here, which avoids shuffling
    vectors for the many cells that have no candidate pairs.
    """
    entries_df = nodes_df.select("node", F.posexplode("cells").alias("place", "cell"))
    entries_df = entries_df.withColumn("is_home", F.col("place") % probes == 0)
    cell_stats_df = entries_df.groupBy("cell").agg(
        F.ceil(F.count_if("is_home") / tile_side).alias("rows"),
        F.ceil(F.count("*") / tile_side).alias("columns"),
        (F.min(F.when(F.col("is_home"), F.col("node"))) < F.max("node")).alias(
            "has_pair"
        ),
    )
    tile_row = F.pmod(F.xxhash64("node"), "rows")
    tile_column = F.pmod(F.xxhash64("node"), "columns")

    def map_range(
        count_column: str, to_tile_index: Callable[[Column], Column]
    ) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count_column) - 1), to_tile_index)

    probe_tiles = map_range("rows", lambda i: i * F.col("columns") + tile_column)
    host_tiles = map_range("columns", lambda i: tile_row * F.col("columns") + i)
    tile_indices = F.when(
        F.col("is_home"), F.array_union(probe_tiles, host_tiles)
    ).otherwise(probe_tiles)
    assigned_df = join_on_groups(
        entries_df, cell_stats_df.where("has_pair"), ["cell"]
    ).withColumn("square", F.explode(tile_indices))
    return assigned_df.select(
        F.xxhash64("cell", "square").alias("tile"),
        "node",
        F.floor(F.col("place") / probes).cast("int").alias("table"),
        (
            F.col("is_home") & (F.floor(F.col("square") / F.col("columns")) == tile_row)
        ).alias("is_host"),
        (F.col("square") % F.col("columns") == tile_column).alias("is_probe"),
    )


def _make_tile_comparator(
    tiles: pa.Table, probes: int, min_cosine: float
) -> Callable[[slice], tuple[np.ndarray, np.ndarray]]:
    """Return a function that finds the linked pairs within a tile.

    A pair is emitted only in the first hash table where it collides, so each row carries its cells from earlier tables.
    """
    values, offsets = unpack_binary(tiles["unit"], np.float64)
    is_host = to_numpy(tiles["is_host"])
    is_probe = to_numpy(tiles["is_probe"])
    cells = tiles["cells"].combine_chunks()

    def find_linked_pairs(tile: slice) -> tuple[np.ndarray, np.ndarray]:
        num_rows = tile.stop - tile.start
        vectors = values[offsets[tile.start] : offsets[tile.stop]].reshape(num_rows, -1)
        host_rows = np.flatnonzero(is_host[tile])
        probe_rows = np.flatnonzero(is_probe[tile])
        left, right = np.nonzero(
            (vectors[host_rows] @ vectors[probe_rows].T >= min_cosine)
            & (host_rows[:, None] < probe_rows)
        )
        left, right = host_rows[left], probe_rows[right]
        earlier_cells = to_numpy(cells[tile].flatten()).reshape(num_rows, -1)
        for start in range(0, earlier_cells.shape[1], probes):
            if len(left):
                is_new = (
                    earlier_cells[right, start : start + probes]
                    != earlier_cells[left, start, None]
                ).all(axis=1)
                left, right = left[is_new], right[is_new]
        return left, right

    return find_linked_pairs
