"""Exact nearest-neighbour and radius searches using joins on a hierarchical grid.

Both searches summarize each cell with a bounding box and one sample point. The box gives a lower
bound on the distance to the cell's nearest point and the sample gives an upper bound, so most cells
are resolved without pairwise comparisons, regardless of their density or distance.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.geo import (
    AXES,
    chord_length,
    distance_m,
    grid_cell,
    has_valid_coordinates,
    unit_vector,
)
from platewise.operators.joins import join_on_groups, union_all
from platewise.session import materialize

# Cells are subdivided until they hold at most this many distinct points, which are then compared directly.
SPOTS_PER_LEAF = 64

# Lengths on the unit sphere: the octant edge, the coarsest cell edge (1,600 km), and the
# floating-point tolerance (6 micrometres), below which cells are not subdivided.
OCTANT_EDGE = 2.0
TOP_EDGE = 0.25
TOLERANCE = 1e-12


def find_nearest(
    origins: DataFrame, origin_key: str, targets: DataFrame, target_key: str, k: int = 1
) -> DataFrame:
    """Return the ``k`` nearest targets per origin at any distance, with a one-based ``rank`` and ``distance_m``.

    Both inputs have a ``location``, and ties are broken by the lowest key. An origin gets a single
    row of nulls if it has no valid location or if no target has one.
    """
    location_window = Window.partitionBy("location").orderBy(target_key)
    valid_targets = targets.where(has_valid_coordinates("location")).select(
        "location", target_key
    )
    top_k_per_location = valid_targets.withColumn(
        "rank", F.row_number().over(location_window)
    ).where(F.col("rank") <= k)
    points = materialize(
        top_k_per_location.drop("rank").withColumns(unit_vector("location"))
    )
    cell_sizes = [TOP_EDGE, TOP_EDGE / 8, TOP_EDGE / 64]
    while cell_sizes[-1] > TOLERANCE and _has_dense_cell(
        points, cell_sizes[-1], SPOTS_PER_LEAF * k
    ):
        cell_sizes.append(cell_sizes[-1] / 8)

    query_points = origins.where(has_valid_coordinates("location")).select(
        origin_key, F.col("location").alias("origin")
    )
    query_points = query_points.withColumns(unit_vector("origin"))
    octants = (
        F.xxhash64(*(F.lit(coord).cast("long") for coord in coords))
        for coords in product((-1, 0), repeat=3)
    )
    frontier = query_points.withColumns(
        {"parent": F.explode(F.array(*octants)), "reach": F.lit(math.inf)}
    )
    origin = F.struct(*AXES)
    sample = F.col("box.sample")
    sample_window = Window.partitionBy(origin_key).orderBy("to_sample")
    sample_window = sample_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_radius = F.col("gap") <= F.col("reach") + TOLERANCE
    for parent_size, cell_size in zip([OCTANT_EDGE, *cell_sizes], cell_sizes):
        frontier = (
            frontier.join(_bounding_boxes(points, parent_size, cell_size), "parent")
            .withColumn(
                "gap",
                _box_distance(origin, origin, F.col("box.low"), F.col("box.high")),
            )
            .where(within_radius)
            .select(
                *query_points.columns,
                "box.cell",
                "gap",
                "reach",
                _box_distance(origin, origin, sample, sample).alias("to_sample"),
            )
            .withColumn(
                "reach",
                F.least("reach", F.nth_value("to_sample", k).over(sample_window)),
            )
            .where(within_radius)
            .select(*query_points.columns, F.col("cell").alias("parent"), "reach")
        )

    leaves = points.select(
        _cell_id(cell_sizes[-1]).alias("parent"), "location", target_key
    )
    nearest = (
        frontier.join(leaves, "parent")
        .select(
            origin_key, target_key, distance_m("origin", "location").alias("distance_m")
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(origin_key).orderBy("distance_m", target_key)
            ),
        )
        .where(F.col("rank") <= k)
    )
    return (
        origins.select(origin_key)
        .join(nearest, origin_key, "left")
        .select(origin_key, "rank", target_key, "distance_m")
    )


def build_proximity_graph(
    df: DataFrame, key: str, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Build a compact graph with the same connected components as linking all rows within ``radius_m``.

    Returns the rows with their ``block``, and the edges ``(a, b)`` between blocks. A block is a cell
    small enough that all its rows are neighbours, and is identified by its lowest key. A row without
    a location forms its own block. Two blocks share an edge if a row in one neighbours a row in the other.
    """
    cell_size = chord_length(radius_m) / math.sqrt(3) * (1 - 1e-6)
    gridded = df.withColumns(unit_vector("location")).withColumn(
        "home", F.when(has_valid_coordinates("location"), grid_cell(cell_size))
    )
    block_ids = (
        gridded.where(F.col("home").isNotNull())
        .groupBy("home")
        .agg(F.min(key).alias("block"))
    )
    with_blocks = join_on_groups(gridded, block_ids, ["home"], "left").withColumn(
        "block", F.coalesce("block", key)
    )
    with_blocks = materialize(with_blocks.select(*df.columns, "block"))
    points = materialize(_distinct_locations(with_blocks, "block"))

    edges = []
    pairs = _neighbouring_cell_pairs(
        _bounding_boxes(points, OCTANT_EDGE, cell_size), "box", steps=2
    )
    endpoints = [F.col(f"{side}.sample.block").alias(side) for side in "ab"]
    while True:
        min_distance = _box_distance(
            F.col("a.low"), F.col("a.high"), F.col("b.low"), F.col("b.high")
        )
        is_leaf_pair = (F.col("a.spots") <= SPOTS_PER_LEAF) & (
            F.col("b.spots") <= SPOTS_PER_LEAF
        )
        pair_status = (
            F.when(
                distance_m("a.sample.location", "b.sample.location") <= radius_m,
                "linked",
            )
            .when(is_leaf_pair | F.lit(cell_size <= TOLERANCE), "compare")
            .otherwise("divide")
        )
        pairs = materialize(
            pairs.where(min_distance <= chord_length(radius_m) + TOLERANCE).select(
                "a", "b", pair_status.alias("verdict")
            )
        )
        linked_pairs, leaf_pairs, dense_pairs = (
            pairs.where(F.col("verdict") == status)
            for status in ("linked", "compare", "divide")
        )
        edges += [
            linked_pairs.select(*endpoints),
            _filter_pairs_by_distance(leaf_pairs, points, cell_size, radius_m).select(
                *endpoints
            ),
        ]
        if dense_pairs.isEmpty():
            return with_blocks, union_all(edges)
        block_pair = F.struct(*endpoints).alias("blocks")
        unresolved_pairs = dense_pairs.select("a", "b", block_pair).join(
            linked_pairs.select(block_pair).distinct(), "blocks", "left_anti"
        )
        pairs = _subdivide_pairs(
            unresolved_pairs, _bounding_boxes(points, cell_size, cell_size / 4)
        )
        cell_size /= 4


def _distinct_locations(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate valid locations, keeping the lowest key, so co-located rows are processed only once."""
    valid_rows = rows.where(has_valid_coordinates("location"))
    return (
        valid_rows.groupBy("location")
        .agg(F.min(key).alias(key))
        .withColumns(unit_vector("location"))
    )


def _cell_id(cell_size: float) -> Column:
    """Return a hashed join key for the row's cell. Hash collisions only add candidates."""
    return F.xxhash64(grid_cell(cell_size))


def _has_dense_cell(points: DataFrame, cell_size: float, max_per_cell: int) -> bool:
    return (
        not points.groupBy(_cell_id(cell_size))
        .count()
        .where(F.col("count") > max_per_cell)
        .isEmpty()
    )


def _bounding_boxes(
    points: DataFrame, parent_size: float, cell_size: float
) -> DataFrame:
    """Return one row per occupied cell with its ``parent`` cell and a ``box`` summary struct."""
    summary = F.struct(
        "cell",
        F.count("*").alias("spots"),
        F.struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        F.min(F.struct(*points.columns)).alias("sample"),
    )
    gridded = points.withColumns(
        {
            "parent": _cell_id(parent_size),
            "cell": _cell_id(cell_size),
            "grid": grid_cell(cell_size),
        }
    )
    return (
        gridded.groupBy("parent", "cell", "grid").agg(summary.alias("box")).drop("cell")
    )


def _box_distance(
    low_a: Column, high_a: Column, low_b: Column, high_b: Column
) -> Column:
    """Return the minimum Euclidean distance between two boxes. For a point, pass it as both corners."""
    axis_gaps = [
        F.greatest(low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], F.lit(0.0))
        for axis in AXES
    ]
    return F.sqrt(sum(gap * gap for gap in axis_gaps))


def _neighbouring_cell_pairs(cells: DataFrame, name: str, steps: int) -> DataFrame:
    """Return column ``name`` as ``a`` and ``b`` for each unordered pair of cells within ``steps`` on every axis."""
    forward_offsets = [
        list(offset)
        for offset in product(range(-steps, steps + 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    shifted = F.struct(
        *(
            (F.col("grid")[axis] + F.col("step")[i]).alias(axis)
            for i, axis in enumerate(AXES)
        )
    )
    return (
        cells.withColumn(
            "step",
            F.explode(F.from_json(F.lit(str(forward_offsets)), "array<array<int>>")),
        )
        .select(F.col(name).alias("a"), shifted.alias("grid"))
        .join(cells.select(F.col(name).alias("b"), "grid"), "grid")
    )


def _filter_pairs_by_distance(
    pairs: DataFrame, points: DataFrame, cell_size: float, radius_m: float
) -> DataFrame:
    """Keep the leaf cell pairs where a point in one cell is within ``radius_m`` of a point in the other."""
    points_a, points_b = (
        points.select(
            _cell_id(cell_size).alias(f"cell_{side}"),
            F.col("location").alias(f"at_{side}"),
        )
        for side in "ab"
    )
    within_radius = (F.col("b.cell") == F.col("cell_b")) & (
        distance_m("at_a", "at_b") <= radius_m
    )
    return pairs.join(points_a, F.col("a.cell") == F.col("cell_a")).join(
        points_b, within_radius, "left_semi"
    )


def _subdivide_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Replace both cells of each pair with their occupied child cells."""
    for side in "ab":
        child_boxes = children.select("parent", F.col("box").alias(side))
        pairs = (
            pairs.withColumn("parent", F.col(side).cell)
            .drop(side)
            .join(child_boxes, "parent")
        )
    return pairs
