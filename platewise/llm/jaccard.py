"""Exact Jaccard similarity self-join on word shingles, computed in size-banded tiles.

1. Prefix filtering: count shingle frequencies across the corpus. With each set sorted rarest first, two
   similar sets must share a shingle in their prefixes (Chaudhuri, Ganti and Kaushik, 2006). Documents
   with no shared prefix shingle are pruned. Identical sets are deduplicated into one node.
2. Blocking: partition nodes into blocks of bounded weight, by size band and minimum shared shingle.
   This co-locates near-duplicates, but does not affect which links are found.
3. Candidate generation: pair two blocks in a tile if they share a prefix shingle, and their set sizes and
   unshared shingle counts allow a match. This avoids comparing texts that only share a template.
4. Verification: within a tile, prune pairs using an upper bound on overlap from bitmap signatures, then
   compute exact intersections for the rest.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import (
    lengths_to_offsets,
    unique_with_counts,
    to_numpy,
    concat_ranges,
    row_sums,
    unpack_binary,
)
from platewise.llm.bitmaps import find_similar_pairs
from platewise.llm.bundles import Bundle, Bundles
from platewise.llm.corpus import join_on_document_key, stage, text_hash, select_texts
from platewise.llm.tiles import compare_in_tiles, assign_components
from platewise.llm.words import WordHashes, split_words
from platewise.operators.components import label_components
from platewise.operators.joins import join_on_groups

# A node's weight is its shingle count plus this overhead, which bounds a block's node count as well as its bytes.
NODE_WEIGHT = 512
BLOCK_WEIGHT = 1 << 19

_SET_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, unshared long, "
    "digest binary, cell long, prefix array<long>, shingles binary"
)


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    count_links: bool = True,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Link documents whose ``words``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the
    connected component), ``n_links`` (the number of other rows linked directly) and ``text_hash``. Text is
    split on whitespace, with A-Z lowercased. A text shorter than ``words`` words yields a single shingle.
    Null or blank texts have no shingles and never match. Rows with a duplicate or null ``doc_id`` are
    matched on their own text, and null ids are ignored when choosing the ``component_id``.

    Counting links requires comparing all near-duplicates of a text pairwise, across many tiles. If
    ``count_links`` is false, ``n_links`` is omitted. Large near-duplicate clusters are then connected through
    a few hub blocks first and skip further internal comparisons, so their cost grows linearly with size.
    """
    return _cluster_documents(docs, words, percent, count_links, block_weight).drop(
        "component"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` component, preserving all columns.

    If several rows in a component share that id, only one is kept. Repeated rows are also deduplicated.
    Rows with a null id are dropped if they link to a row with a non-null id.
    """
    representatives = _cluster_documents(
        docs, words, percent, False, BLOCK_WEIGHT
    ).where("doc_id <=> component_id")
    by_component = representatives.groupBy(
        "doc_id", F.coalesce("component", "text_hash")
    )
    retained_docs = join_on_document_key(
        docs, by_component.agg(F.min("text_hash").alias("text_hash"))
    )
    keyed_docs = retained_docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_hash()
    )
    return keyed_docs.dropDuplicates(["id", "text_hash"]).select("row.*")


def _cluster_documents(
    docs: DataFrame, words: int, percent: int, count_links: bool, block_weight: int
) -> DataFrame:
    """Return the ``jaccard_join`` result plus a ``component`` column that identifies clusters even if ids repeat."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    bundles = Bundles(select_texts(docs, text_hash()))
    # Overcounting is safe as long as every document sees the same count: it only changes the shingle order.
    frequencies = bundles.tally(
        lambda bundle: unique_with_counts(_build_shingle_sets(bundle, words).hashes),
        key_bytes=4,
    )
    shingle_sets = stage(
        bundles.map(
            partial(_build_set_records, words=words, percent=percent),
            _SET_SCHEMA,
            frequencies,
        )
    )
    nodes = stage(_deduplicate_sets(shingle_sets))
    node_cells = nodes.select(
        "node", "n_shingles", "unshared", "cell", F.lit(False).alias("is_connected")
    )
    tiling = _Tiling(nodes, node_cells, percent, block_weight)
    if count_links or not tiling.has_crowds():
        links = tiling.all_links()
    else:
        links = tiling.links_to_hubs()
        tiling = _Tiling(
            nodes,
            _repartition_by_component(node_cells, links, block_weight),
            percent,
            block_weight,
        )
        links = links.unionByName(tiling.all_links())

    components = assign_components(
        nodes.select("node", "digest", "copies", "first_id"), links
    )
    clustered_docs = shingle_sets.where("digest IS NOT NULL").join(components, "digest")
    singleton_defaults = {
        "component": F.lit(None),
        "component_id": F.col("doc_id"),
        "n_links": F.lit(0),
    }
    singleton_docs = shingle_sets.where("digest IS NULL").withColumns(
        singleton_defaults
    )
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
        "text_hash",
        "component",
    ]
    return clustered_docs.select(columns).unionByName(singleton_docs.select(columns))


def _build_shingle_sets(bundle: Bundle, words: int) -> WordHashes:
    """Return the sorted, distinct shingle hashes of each document."""
    tokens = split_words(bundle.docs["text"])
    counts = np.maximum(tokens.counts - words + 1, tokens.counts > 0)
    shingles = tokens.ngrams(words)[concat_ranges(tokens.bounds[1:] - counts, counts)]
    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return WordHashes(
        shingles[is_first_occurrence],
        lengths_to_offsets(row_sums(is_first_occurrence, offsets)),
    )


def _build_set_records(bundle: Bundle, words: int, percent: int) -> pa.Table:
    """Build one record per document.

    Documents that pass the prefix filter get a ``digest``. Only the first record per digest stores the set.
    """
    shingle_sets = _build_shingle_sets(bundle, words)
    frequencies = bundle.totals()[
        np.unique(shingle_sets.hashes, return_inverse=True)[1], 0
    ]
    sizes = shingle_sets.counts
    unshared_counts = row_sums(frequencies == 1, shingle_sets.bounds)
    prefix_sizes = sizes * (100 - percent) // 100 + 1

    digests, cells, prefixes, serialized_sets = ([None] * len(sizes) for _ in range(4))
    seen_digests = set()
    for row in np.flatnonzero((unshared_counts < prefix_sizes) & (sizes > 0)):
        doc_slice = slice(shingle_sets.bounds[row], shingle_sets.bounds[row + 1])
        shingles = shingle_sets.hashes[doc_slice].view(np.int64)
        digests[row] = xxhash.xxh3_128_digest(shingles)
        if digests[row] not in seen_digests:
            seen_digests.add(digests[row])
            frequency_order = np.argsort(frequencies[doc_slice], kind="stable")
            prefixes[row] = shingles[
                frequency_order[unshared_counts[row] : prefix_sizes[row]]
            ]
            cells[row], serialized_sets[row] = (
                shingles[np.argmax(frequencies[doc_slice] > 1)],
                shingles.tobytes(),
            )
    columns = {
        "doc_id": bundle.docs["doc_id"],
        "text_hash": bundle.docs["text_hash"],
        "n_shingles": sizes,
        "unshared": unshared_counts,
        "digest": pa.array(digests, pa.binary()),
        "cell": pa.array(cells, pa.int64()),
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "shingles": pa.array(serialized_sets, pa.binary()),
    }
    return pa.table(columns)


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    payload_aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("cell", "prefix", "shingles")
    )
    return (
        shingle_sets.where("digest IS NOT NULL")
        .groupBy("digest", "n_shingles", "unshared")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            *payload_aggs,
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + NODE_WEIGHT).alias("weight")


def _repartition_by_component(
    node_cells: DataFrame, links: DataFrame, block_weight: int
) -> DataFrame:
    """Move each large connected component of ``links`` into its own cell and flag it as ``is_connected``."""
    edges = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    labelled = label_components(node_cells, "node", edges)
    with_weights = join_on_groups(
        labelled, labelled.groupBy("component").agg(_total_weight()), ["component"]
    )
    is_large = F.col("weight") > block_weight / 8
    cell = F.when(is_large, F.xxhash64("component")).otherwise(F.col("cell"))
    return with_weights.withColumns({"cell": cell, "is_connected": is_large}).select(
        *node_cells.columns
    )


class _Tiling:
    """Hash-partitions the nodes of each ``cell`` (blocking key) and size band into blocks of bounded weight.

    A ``block`` is a struct that sorts by weight and holds bounds on its set sizes. Blocks with the same
    ``party`` key need not be compared with each other: the blocks of a connected cell share one key, and
    every other block has its own.
    """

    def __init__(
        self, nodes: DataFrame, node_cells: DataFrame, percent: int, block_weight: int
    ):
        self._nodes = nodes
        self._percent = percent
        self._block_weight = block_weight
        banded = node_cells.withColumn(
            "band", F.floor(F.log("n_shingles") / math.log(100 / min(percent, 99)))
        )
        size_aggs = {
            "smallest": F.min("n_shingles"),
            "most_shared": F.max(F.col("n_shingles") - F.col("unshared")),
            "least_own": F.min("unshared"),
        }
        band_stats = banded.groupBy("cell", "band").agg(
            _total_weight(), *(agg.alias(name) for name, agg in size_aggs.items())
        )
        with_stats = join_on_groups(banded, band_stats, ["cell", "band"])

        n_blocks = F.ceil(F.col("weight") / block_weight)
        block_id = F.xxhash64("cell", "band", F.pmod(F.xxhash64("node"), n_blocks))
        block = F.struct(
            F.ceil(F.col("weight") / n_blocks).alias("weight"),
            block_id.alias("id"),
            *size_aggs,
        )
        group_key = F.when(F.col("is_connected"), F.col("cell")).otherwise(block_id)
        columns = {"block": block, "party": group_key, "is_crowded": n_blocks > 1}
        self._blocks = stage(
            with_stats.withColumns(columns).select("node", "is_connected", *columns)
        )

    def has_crowds(self) -> bool:
        return not self._blocks.where("is_crowded").isEmpty()

    def links_to_hubs(self) -> DataFrame:
        """Find a subset of the links in skewed cells, where a size band spans multiple blocks.

        Each of these blocks is compared with the hub (highest-weight block) of each of its prefix shingles.
        """
        skewed_blocks = self._blocks.where("is_crowded")
        postings = self._postings(skewed_blocks).withColumnRenamed("block", "guest")
        hubs = postings.groupBy("shingle").agg(F.max("guest").alias("host"))
        return self._compare(skewed_blocks, join_on_groups(postings, hubs, ["shingle"]))

    def all_links(self) -> DataFrame:
        """Find all links except those within a connected cell. The higher-weight block of a pair is the ``host``."""
        postings = self._postings(self._blocks)
        shingle_groups = postings.select("shingle", "party").distinct()
        group_pairs = shingle_groups.join(
            shingle_groups.withColumnRenamed("party", "rival"), "shingle"
        ).where("party < rival")
        right_postings = postings.select(
            "shingle", F.col("party").alias("rival"), F.col("block").alias("other")
        )
        candidates = group_pairs.join(postings, ["shingle", "party"]).join(
            right_postings, ["shingle", "rival"]
        )
        block_pairs = candidates.select(
            F.greatest("block", "other").alias("host"),
            F.least("block", "other").alias("guest"),
        )
        return self._compare(self._blocks, block_pairs)

    def _postings(self, blocks: DataFrame) -> DataFrame:
        """Build an inverted index from prefix ``shingle`` to blocks, keeping shingles found in multiple blocks."""
        prefixes = blocks.join(self._nodes.select("node", "prefix"), "node")
        postings = prefixes.select(
            F.explode("prefix").alias("shingle"), "block", "party"
        ).distinct()
        shared_shingles = postings.groupBy("shingle").count().where(F.col("count") > 1)
        return stage(postings.join(shared_shingles, "shingle", "left_semi"))

    def _compare(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Compare the block pairs that pass the size filter and return their links.

        The ``guest`` (probe) blocks of each ``host`` are split into batches of bounded weight, one per tile.
        A block's self-join runs in its first batch, unless its cell is already connected.
        """
        max_overlap = F.least("host.most_shared", "guest.most_shared")
        union_size = F.greatest(
            "host.smallest",
            "guest.smallest",
            max_overlap + F.expr("host.least_own + guest.least_own"),
        )
        block_pairs = block_pairs.where(
            (F.col("host.id") != F.col("guest.id"))
            & (100 * max_overlap >= self._percent * union_size)
        )
        block_pairs = stage(
            block_pairs.select(
                F.col("host.id").alias("host"), "guest.id", "guest.weight"
            ).distinct()
        )
        batch_counts = block_pairs.groupBy("host").agg(
            F.ceil(F.sum("weight") / self._block_weight).alias("sittings")
        )
        block_nodes = blocks.select("block.id", "node", "is_connected")

        probe_nodes = block_nodes.join(block_pairs.join(batch_counts, "host"), "id")
        probe_nodes = probe_nodes.selectExpr(
            "node", "xxhash64(host, pmod(id, sittings)) AS tile", "false", "true"
        )
        host_nodes = block_nodes.join(
            batch_counts, F.col("id") == F.col("host"), "left"
        )
        host_nodes = host_nodes.withColumn(
            "sitting",
            F.explode(F.sequence(F.lit(0), F.coalesce("sittings", F.lit(1)) - 1)),
        )
        host_nodes = host_nodes.selectExpr(
            "node",
            "xxhash64(id, sitting) AS tile",
            "true AS is_host",
            "sitting = 0 AND NOT is_connected AS is_probe",
        )
        tiles = host_nodes.union(probe_nodes).join(
            self._nodes.select("node", "copies", "shingles"), "node"
        )
        return compare_in_tiles(
            tiles, partial(_make_tile_comparator, percent=self._percent)
        )


def _make_tile_comparator(
    tiles: pa.Table, percent: int
) -> Callable[[slice], tuple[np.ndarray, np.ndarray]]:
    shingles, offsets = unpack_binary(tiles["shingles"], np.uint64)
    sets = np.split(shingles, offsets[1:-1])
    is_host = to_numpy(tiles["is_host"])
    is_probe = to_numpy(tiles["is_probe"])
    return lambda tile: find_similar_pairs(
        sets[tile], is_host[tile], is_probe[tile], percent
    )
