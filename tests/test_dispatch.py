"""Tests for nearest-driver search, dispatch and proximity graphs against brute-force reference implementations."""

import json
import math
import random
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from platewise.operators import driver_pool, matching, proximity
from platewise.operators.components import label_components
from platewise.plans import ordering
from platewise.plans.ledger import REJECTED_REQUESTS
from platewise.session import ROWS_PER_TASK
from tests.building import NOON, NOW, point
from tests.comparing import group_members_by_label, to_sorted_rows

TOWNS = [(0.0, 0.0), (0.9, 0.1), (8.0, 1.0), (179.999, -20.0), (30.0, 89.99)]


def haversine_metres(start: tuple, end: tuple) -> float:
    sin_lat, sin_lon = (
        math.sin(math.radians(end[axis] - start[axis]) / 2) for axis in (1, 0)
    )
    haversine = (
        sin_lat * sin_lat
        + math.cos(math.radians(start[1]))
        * math.cos(math.radians(end[1]))
        * sin_lon
        * sin_lon
    )
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(haversine)))


def generate_points(
    rng: random.Random, count: int, towns: list[tuple] = TOWNS, spreads=(0, 1e-5, 0.03)
) -> list[tuple]:
    """Generate random points clustered around the towns, including many exact and near duplicates."""
    points = []
    for _ in range(count):
        (lon, lat), spread = rng.choice(towns), rng.choice(spreads)
        points.append(
            (
                (lon + rng.gauss(0, spread) + 180) % 360 - 180,
                min(lat + rng.gauss(0, spread), 89.9999),
            )
        )
    return points


def create_locations_df(spark, key: str, points: list[tuple | None]):
    return spark.createDataFrame(
        list(enumerate(points)),
        f"{key} bigint, location struct<lon: double, lat: double>",
    )


def assign_sequentially(
    sites: list[tuple], drivers: list[tuple]
) -> list[tuple[int, int]]:
    available = dict(enumerate(drivers))
    assignments = []
    for turn, site in enumerate(sites[: len(drivers)]):
        assignments.append(
            (
                turn,
                min(
                    available,
                    key=lambda driver: (
                        haversine_metres(site, available[driver]),
                        driver,
                    ),
                ),
            )
        )
        del available[assignments[-1][1]]
    return assignments


@pytest.mark.parametrize("count", [1, 4])
def test_find_nearest_is_exact_for_dense_antimeridian_and_distant_points(spark, count):
    rng = random.Random(1)
    drivers = [*generate_points(rng, 3000), (-90.0, -60.0)]
    sites = [*generate_points(rng, 200), (-100.0, -70.0), (180.0, 0.0)]
    sites_df = create_locations_df(spark, "site", [*sites, None])
    drivers_df = create_locations_df(spark, "driver", drivers)
    expected = []
    for site_id, site in enumerate(sites):
        closest = sorted(
            range(len(drivers)),
            key=lambda driver: haversine_metres(site, drivers[driver]),
        )[:count]
        expected += [(site_id, rank, driver) for rank, driver in enumerate(closest, 1)]
    nearest_df = proximity.find_nearest(sites_df, "site", drivers_df, "driver", count)
    assert to_sorted_rows(nearest_df, "site", "rank", "driver") == [
        *expected,
        (len(sites), None, None),
    ]


@pytest.mark.parametrize("spots_per_leaf", [2, 64])
def test_proximity_graph_components_match_brute_force(
    spark, monkeypatch, spots_per_leaf
):
    monkeypatch.setattr(proximity, "SPOTS_PER_LEAF", spots_per_leaf)
    points = generate_points(random.Random(2), 500, spreads=(0, 0.03, 0.2))
    blocks_df, edges_df = proximity.build_proximity_graph(
        create_locations_df(spark, "id", [*points, None]), "id", 5000
    )

    components = {point_id: {point_id} for point_id in range(len(points) + 1)}
    for i, j in combinations(range(len(points)), 2):
        if (
            components[i] is not components[j]
            and haversine_metres(points[i], points[j]) <= 5000
        ):
            merged = components[i] | components[j]
            components |= dict.fromkeys(merged, merged)
    assert group_members_by_label(
        label_components(blocks_df, "block", edges_df), "component", "id"
    ) == {*map(frozenset, components.values())}


@examples(max_examples=100, deadline=None, database=None)
@given(
    st.integers(),
    st.integers(0, 200),
    st.integers(0, 400),
    st.sampled_from([1, 4, 256]),
)
def test_single_task_matching_equals_sequential_assignment(
    seed, request_count, driver_count, spots_per_leaf
):
    rng = random.Random(seed)
    sites, drivers = (
        generate_points(rng, count, spreads=(0, 1e-5, 0.03, 15))
        for count in (request_count, driver_count)
    )
    # Exercise tie-breaking with distinct points equidistant from the first town.
    drivers += [(0.01, 0.0), (-0.01, 0.0), (0.0, 0.01)] * (driver_count // 100)

    def build_shuffled_table(key: str, points: list[tuple]) -> pa.Table:
        rows = [
            {key: index, "lon": lon, "lat": lat}
            for index, (lon, lat) in enumerate(points)
        ]
        rng.shuffle(rows)
        return pa.Table.from_pylist(
            rows, pa.schema({key: pa.int64(), "lon": pa.float64(), "lat": pa.float64()})
        )

    with patch.object(driver_pool, "SPOTS_PER_LEAF", spots_per_leaf):
        assignments = driver_pool.serve_in_turn(
            build_shuffled_table("turn", sites),
            build_shuffled_table("driver_id", drivers),
        )
    assert to_sorted_rows(assignments, "turn", "driver_id") == assign_sequentially(
        sites, drivers
    )


@pytest.mark.parametrize(
    ("request_count", "driver_count", "busy_towns"),
    [
        (60, 400, TOWNS),
        (90, 80, TOWNS),
        (60, 110, TOWNS[:1]),
        (30, 200, [(-60.0, -30.0)]),
    ],
    ids=[
        "drivers to spare",
        "too few drivers",
        "one town takes them all",
        "no driver anywhere near",
    ],
)
def test_distributed_matching_equals_sequential_assignment(
    spark, settings, monkeypatch, request_count, driver_count, busy_towns
):
    settings({ROWS_PER_TASK: "12"})
    monkeypatch.setattr(matching, "BATCHES_PER_SHARD", 3)
    rng = random.Random(request_count)
    sites = generate_points(rng, request_count, busy_towns)
    drivers = generate_points(rng, driver_count)
    matches_df = matching.match_in_order(
        create_locations_df(spark, "turn", sites),
        create_locations_df(spark, "driver_id", drivers),
    )
    assert to_sorted_rows(matches_df, "turn", "driver_id") == assign_sequentially(
        sites, drivers
    )


def test_matching_takes_one_iteration_with_surplus_drivers(spark, settings):
    settings({ROWS_PER_TASK: "40"})
    rng = random.Random(3)
    towns = [(float(lon), 45.0) for lon in range(-100, 100, 5)]
    sites = generate_points(rng, 400, towns)
    drivers = generate_points(rng, 1600, towns)
    with patch.object(
        matching, "_taken_drivers", wraps=matching._taken_drivers
    ) as step_spy:
        matches_df = matching.match_in_order(
            create_locations_df(spark, "turn", sites),
            create_locations_df(spark, "driver_id", drivers),
        )
    assert step_spy.call_count == 1
    assert to_sorted_rows(matches_df, "turn", "driver_id") == assign_sequentially(
        sites, drivers
    )


def test_local_driver_shortage_recomputes_only_nearby_markets(spark):
    rng = random.Random(4)
    towns = [(float(lon), 45.0) for lon in range(-100, 100, 5)]
    sites = generate_points(rng, 300, towns) + generate_points(rng, 70, towns[:1])
    drivers = generate_points(rng, 1600, towns)
    rng.shuffle(sites)
    with patch.object(
        matching, "_taken_drivers", wraps=matching._taken_drivers
    ) as step_spy:
        matches_df = matching.match_in_order(
            create_locations_df(spark, "turn", sites),
            create_locations_df(spark, "driver_id", drivers),
        )
    assert to_sorted_rows(matches_df, "turn", "driver_id") == assign_sequentially(
        sites, drivers
    )
    first_batch, *later_batches = (call.args[0] for call in step_spy.call_args_list)
    assert first_batch.select("market").distinct().count() == 40
    assert later_batches and all(
        batch.where("location.lon > -80").isEmpty() for batch in later_batches
    )


def test_widespread_driver_shortage_does_not_recompute_distant_market(spark):
    rng = random.Random(5)
    towns = [(0.0, 45.0), (5.0, 45.0), (10.0, 45.0), (100.0, 45.0)]
    drivers = [
        location
        for town, count in zip(towns, (40, 40, 10, 10))
        for location in generate_points(rng, count, [town])
    ]
    sites = generate_points(rng, 85, towns[:1]) + generate_points(rng, 5, towns[-1:])
    with patch.object(
        matching, "_taken_drivers", wraps=matching._taken_drivers
    ) as step_spy:
        matches_df = matching.match_in_order(
            create_locations_df(spark, "turn", sites),
            create_locations_df(spark, "driver_id", drivers),
        )
    assert to_sorted_rows(matches_df, "turn", "driver_id") == assign_sequentially(
        sites, drivers
    )
    _, *later_batches = (call.args[0] for call in step_spy.call_args_list)
    assert later_batches and all(
        batch.where("location.lon > 50").isEmpty() for batch in later_batches
    )


def test_dispatch_assigns_each_driver_once_across_runs(
    warehouse_of, stop_before_release
):
    address = {"location": "POINT(0.5 0.5)", "instructions": None}
    warehouse = warehouse_of(
        restaurants=[{}],
        food_orders=[{"status": "cancelled"}, {"status": "ready"}, {"status": "ready"}],
        deliveries=[{"id": 30}],
        driver_locations=[
            {"location": point(0.2, 0.0)},
            {"location": point(0.1, 0.0)},
            {"status": "offline"},
        ],
        requests=[
            {"kind": "dispatch", "order_id": order_id, "payload": json.dumps(address)}
            for order_id in (1, 9, 2, 3)
        ],
    )
    requests_df = warehouse.base.requests
    with stop_before_release():
        ordering.dispatch_orders(warehouse, requests_df)
    ordering.dispatch_orders(warehouse, requests_df.where("request_id = 1"))
    outcomes_df = ordering.dispatch_orders(warehouse, requests_df)

    assert to_sorted_rows(outcomes_df, "request_id", "outcome", "driver_id") == [
        (1, "assigned", 2),
        (2, "unknown_order", None),
        (3, "assigned", 1),
        (4, "no_driver", None),
    ]
    new_deliveries = to_sorted_rows(
        warehouse.read("deliveries").where("id > 30"),
        "id",
        "order_id",
        "status",
        "delivery_address",
    )
    assert [(*row[:3], json.loads(row[3])) for row in new_deliveries] == [
        (31, 1, "assigned", address),
        (32, 2, "assigned", address),
    ]
    states = to_sorted_rows(
        warehouse.read(ordering.DRIVER_STATES), "driver_id", "status"
    )
    assert states == [(1, "assigned"), (2, "assigned"), (3, "offline")]
    orders = to_sorted_rows(warehouse.read("food_orders"), "id", "status", "updated_at")
    assert orders == [
        (1, "in_delivery", NOW),
        (2, "in_delivery", NOW),
        (3, "ready", NOON),
    ]
    assert to_sorted_rows(warehouse.read(REJECTED_REQUESTS), "request_id") == [
        (2,),
        (4,),
    ]
