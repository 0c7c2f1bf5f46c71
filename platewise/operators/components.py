"""Find the connected components of a graph using randomized contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import spool


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of each row's node.

    ``edges`` has the node columns ``a`` and ``b``. Each iteration maps every node to whichever of itself
    and its neighbours has the lowest hash. This shrinks any graph by a constant factor on average,
    so even a long path takes a logarithmic number of iterations, each over fewer edges.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        representatives = spool(_choose_representatives(edges, seed=len(mappings)))
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", representatives), "b", representatives
            )
        )
        mappings.append(representatives)

    # Compose the mappings in reverse, starting with the smallest, so the input is joined only once.
    labelled = df.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _relabel_nodes(mappings.pop(), "host", final_mapping)
    return _relabel_nodes(labelled, "component", final_mapping)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return spool(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to the representative (``host``) that it is contracted into.

    The first iteration ranks by id instead of hash, which immediately collapses every star centred on its lowest id.
    """
    ranks = [
        F.xxhash64(endpoint, F.lit(seed)) if seed else F.col(endpoint)
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(ranks[0] <= ranks[1], F.col("a")).otherwise(F.col("b")).alias("host"),
        F.least(*ranks).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("host", "rank").alias("host"))


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, leaving unmapped nodes unchanged."""
    lookup = representatives.select(
        F.col("node").alias(node_col), F.col("host").alias("_moved_to")
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, F.coalesce("_moved_to", node_col))
        .drop("_moved_to")
    )
