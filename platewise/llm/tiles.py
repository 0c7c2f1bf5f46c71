"""Run a similarity join in tiles: bounded groups of rows that are compared within a single task.

Tiles do not emit matching pairs. Each matched row gets its link count within the tile and the root of
its tile-local component, which is enough to compute the global connected components afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import rebatch_by_key, to_numpy, find_run_offsets
from platewise.llm.corpus import stage
from platewise.operators.components import label_components
from platewise.operators.joins import join_on_groups

# Takes a batch of complete tiles and returns a function mapping a tile's slice to matching pairs of tile-local indices.
TileComparatorFactory = Callable[
    [pa.Table], Callable[[slice], tuple[np.ndarray, np.ndarray]]
]


def compare_in_tiles(
    rows: DataFrame, comparator_factory: TileComparatorFactory
) -> DataFrame:
    """Compare the rows within each ``tile`` and return ``node``, ``root`` and ``links`` for those that match.

    Each row is a ``node`` representing ``copies`` identical input rows, so links to it are weighted by ``copies``.
    """

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            find_pairs = comparator_factory(batch)
            nodes = to_numpy(batch["node"])
            copies = to_numpy(batch["copies"])
            roots = nodes.copy()
            link_counts = np.zeros(len(nodes), np.int64)
            offsets = find_run_offsets(to_numpy(batch["tile"])).tolist()
            for tile in (
                slice(start, end)
                for start, end in zip(offsets, offsets[1:])
                if end - start > 1
            ):
                left, right = find_pairs(tile)
                if len(left):
                    np.add.at(link_counts[tile], left, copies[tile][right])
                    np.add.at(link_counts[tile], right, copies[tile][left])
                    roots[tile] = _find_component_roots(nodes[tile], left, right)
            yield pa.record_batch(
                {"node": nodes, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)

    partitioned_df = rows.repartition("tile").sortWithinPartitions("tile", "node")
    return stage(
        partitioned_df.mapInArrow(compare_partition, "node long, root long, links long")
    )


def assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``n_links`` is counted per input row and includes the node's other copies.
    """
    edges_df = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    link_counts_df = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    labelled_df = label_components(link_counts_df, "node", edges_df)
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return (
        join_on_groups(labelled_df, component_ids_df, ["component"])
        .withColumn("n_links", n_links)
        .drop("links")
    )


def _find_component_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component. ``nodes`` must be sorted."""
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return nodes[roots]
