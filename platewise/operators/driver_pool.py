"""Greedy driver matching that processes a bounded batch of requests sequentially within a single task."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPOTS_PER_LEAF = 256

# Extra candidate locations to fetch beyond a site's request count, since other sites may exhaust some.
SPARE_LOCATIONS = 16

# Floating-point tolerance, as a distance on the unit sphere.
TOLERANCE = 1e-9


def serve_in_turn(requests: pa.Table, drivers: pa.Table) -> pa.Table:
    """Assign each request ``(turn, lon, lat)`` the nearest available driver ``(driver_id, lon, lat)``.

    Returns the rows of the assigned drivers, each with the ``turn`` of its matching request.
    """
    requests = requests.sort_by("turn").slice(0, len(drivers))
    sites = list(zip(requests["lon"].to_pylist(), requests["lat"].to_pylist()))
    drivers = drivers.sort_by(
        [(name, "ascending") for name in ("lon", "lat", "driver_id")]
    )
    assigned_indices = []
    if sites:
        pool = _DriverPool(drivers)
        driver_iterators = {
            site: pool.nearest_first(site, demand)
            for site, demand in Counter(sites).items()
        }
        assigned_indices = [next(driver_iterators[site]) for site in sites]
    return drivers.take(pa.array(assigned_indices, pa.int64())).append_column(
        "turn", requests["turn"]
    )


class _DriverPool:
    """Spatial index of available drivers, queued by id at each distinct location. Nearby locations share a leaf."""

    def __init__(self, drivers: pa.Table):
        lon = drivers["lon"].to_numpy()
        lat = drivers["lat"].to_numpy()
        starts = np.flatnonzero(
            np.r_[True, (lon[1:] != lon[:-1]) | (lat[1:] != lat[:-1])]
        )
        self.ids = drivers["driver_id"].to_pylist()
        self.lon, self.lat = lon[starts], lat[starts]
        self.next_row = starts.tolist()
        self.end_row = [*starts[1:].tolist(), len(lon)]

        points = _unit_vectors(self.lon, self.lat)
        self.leaves = list(_split_into_leaves(points, np.arange(len(points))))
        self.leaf_of = {
            location: leaf_idx
            for leaf_idx, leaf in enumerate(self.leaves)
            for location in leaf.tolist()
        }
        self.open_spots = np.array([len(leaf) for leaf in self.leaves])
        self.centres = np.array([points[leaf].mean(axis=0) for leaf in self.leaves])
        offsets = (
            points[leaf] - centre for leaf, centre in zip(self.leaves, self.centres)
        )
        self.radii = np.array(
            [np.linalg.norm(offset, axis=1).max() for offset in offsets]
        )

    def nearest_first(self, site: tuple[float, float], demand: int) -> Iterator[int]:
        """Repeatedly remove the driver nearest ``site`` and yield their row index, breaking ties by lowest id."""
        while True:
            candidates = self._nearest_spots(
                site, min(demand + SPARE_LOCATIONS, SPOTS_PER_LEAF)
            )
            while candidates:
                distance, cached_driver_id, location = candidates[0]
                row_idx = self.next_row[location]
                if row_idx == self.end_row[location]:
                    heapq.heappop(candidates)
                elif self.ids[row_idx] != cached_driver_id:
                    heapq.heapreplace(
                        candidates, (distance, self.ids[row_idx], location)
                    )
                else:
                    self._advance(location)
                    yield row_idx

    def _advance(self, location: int) -> None:
        self.next_row[location] += 1
        if self.next_row[location] == self.end_row[location]:
            leaf_idx = self.leaf_of[location]
            self.leaves[leaf_idx] = self.leaves[leaf_idx][
                self.leaves[leaf_idx] != location
            ]
            self.open_spots[leaf_idx] -= 1

    def _nearest_spots(self, site: tuple[float, float], k: int) -> list[tuple]:
        """Return a heap of the ``k`` nearest locations with available drivers, including ties.

        Each entry is ``(haversine, next driver id, location index)``. The driver id is resolved lazily.
        """
        centre_distances = np.linalg.norm(self.centres - _unit_vectors(*site), axis=1)
        upper_bounds = centre_distances + self.radii
        leaf_order = upper_bounds.argsort()
        cutoff_idx = self.open_spots[leaf_order].cumsum().searchsorted(k)
        search_radius = (
            upper_bounds[leaf_order[min(cutoff_idx, len(upper_bounds) - 1)]] + TOLERANCE
        )
        candidate_leaves = np.flatnonzero(
            (centre_distances - self.radii <= search_radius) & (self.open_spots > 0)
        )
        locations = np.concatenate(
            [self.leaves[leaf_idx] for leaf_idx in candidate_leaves.tolist()]
        )

        (lon, lat), lats = site, self.lat[locations]
        sin_half_dlat = np.sin(np.radians(lats - lat) / 2)
        sin_half_dlon = np.sin(np.radians(self.lon[locations] - lon) / 2)
        haversine = (
            sin_half_dlat * sin_half_dlat
            + np.cos(np.radians(lat))
            * np.cos(np.radians(lats))
            * sin_half_dlon
            * sin_half_dlon
        )
        kth = min(k, len(locations)) - 1
        nearest = np.flatnonzero(haversine <= np.partition(haversine, kth)[kth])
        nearest = nearest[np.lexsort((locations[nearest], haversine[nearest]))]
        return list(
            zip(
                haversine[nearest].tolist(),
                [-np.inf] * len(nearest),
                locations[nearest].tolist(),
            )
        )


def _unit_vectors(lon, lat) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    ).T


def _split_into_leaves(points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect the bounding box on its widest axis until each part fits in a leaf.

    Splitting at the midpoint separates clusters such as towns.
    """
    widths = np.ptp(points[indices], axis=0)
    if len(indices) <= SPOTS_PER_LEAF or widths.max() < TOLERANCE:
        yield indices
        return
    axis_values = points[indices, widths.argmax()]
    in_lower_half = axis_values < axis_values.min() + widths.max() / 2
    yield from _split_into_leaves(points, indices[in_lower_half])
    yield from _split_into_leaves(points, indices[~in_lower_half])
