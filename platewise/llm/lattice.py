"""Locality-sensitive hashing (LSH) of unit vectors to points of the E8 lattice.

Decoding follows Conway and Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and
codes" (1982). For its use in search, see Jégou et al., "Query adaptative locality sensitive hashing" (2008).
"""

from __future__ import annotations

import math
from itertools import product
from typing import NamedTuple

import numpy as np

from platewise.llm.arrays import mix64

# Mean squared quantization error per coordinate.
E8_SECOND_MOMENT = 929 / 12960

# Maximum average number of unrelated vectors per cell before another lattice is added.
TARGET_CELL_OCCUPANCY = 16

_TRIAL_PAIRS = 4000


def e8_roots() -> np.ndarray:
    """Return the 240 root vectors, the offsets from a lattice point to its nearest neighbours."""
    integers = np.array(list(product((-1.0, 0.0, 1.0), repeat=8)))
    half_integers = np.array(list(product((-0.5, 0.5), repeat=8)))
    return np.concatenate(
        [
            integers[(integers**2).sum(axis=1) == 2],
            half_integers[half_integers.sum(axis=1) % 2 == 0],
        ]
    )


ROOTS = e8_roots()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: all-integer or all-half-integer coordinates with an even sum."""
    integers = _nearest_d8(points)
    half_integers = _nearest_d8(points - 0.5) + 0.5
    integer_is_closer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(integer_is_closer[:, None], integers, half_integers)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each row to integers. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    flip_cols = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, flip_cols] += np.where(
        points[odd_rows, flip_cols] >= rounded[odd_rows, flip_cols], 1, -1
    )
    return rounded


class LatticeIndex(NamedTuple):
    """A multi-probe LSH index with ``tables`` hash tables.

    Each table randomly projects a vector onto ``lattices`` copies of E8, and the nearest lattice points
    identify its cell (hash bucket). A query checks ``probes`` cells per table: the vector's home cell and
    the closest cells that are adjacent to it in one lattice.

    Projections are scaled so that two vectors at the cosine threshold differ by ``spread`` per coordinate
    on average. More tables or probes increase recall. Each additional lattice reduces random collisions
    by roughly two orders of magnitude.
    """

    tables: int
    lattices: int = 2
    probes: int = 8
    spread: float = 0.2
    seed: int = 0

    @classmethod
    def tuned(cls, n_vectors: int, min_cosine: float, recall: float) -> LatticeIndex:
        """Create an index with enough lattices to limit random collisions and enough tables to reach ``recall``.

        The probability that one table finds a pair at the threshold depends only on the pair's angle. It is
        estimated by simulating pairs of projected points, so no input data is sampled.
        """
        index = cls(tables=1)
        variance = 2 * index._scale(min_cosine) ** 2 + 2 * E8_SECOND_MOMENT
        reduction_factor = max((2 * math.pi * variance) ** 4, 2)
        index = index._replace(
            lattices=max(
                index.lattices,
                math.ceil(
                    math.log(n_vectors / TARGET_CELL_OCCUPANCY + 1, reduction_factor)
                ),
            )
        )

        rng = np.random.default_rng(index.seed)
        shape = (_TRIAL_PAIRS, 8 * index.lattices)
        points = rng.uniform(0, 2, shape)
        hash_coeffs = index._random_factors(rng)
        queries = points + rng.normal(0, index.spread, shape)
        point_cells = index._probe(points, hash_coeffs)
        query_cells = index._probe(queries, hash_coeffs)
        hit_rate = (point_cells[:, :1] == query_cells).any(axis=1).mean()
        return index._replace(
            tables=math.ceil(
                math.log(1 - recall) / math.log(1 - np.clip(hit_rate, 1e-3, recall))
            )
        )

    def cells(
        self, unit_vectors: np.ndarray, scopes: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return cell ids by (vector, table, probe), home cell first. Different ``scopes`` never share a cell."""
        rng = np.random.default_rng(self.seed)
        n_dims = 8 * self.lattices
        cell_ids = np.empty((len(unit_vectors), self.tables, self.probes), np.int64)
        for table in range(self.tables):
            points = unit_vectors @ rng.normal(
                0, self._scale(min_cosine), (unit_vectors.shape[1], n_dims)
            )
            cell_ids[:, table] = (
                self._probe(
                    points + rng.uniform(0, 2, n_dims), self._random_factors(rng)
                )
                + table
            )
        return mix64((cell_ids + scopes[:, None, None]).view(np.uint64)).view(np.int64)

    def _scale(self, min_cosine: float) -> float:
        return self.spread / math.sqrt(max(2 - 2 * min_cosine, 1e-6))

    def _random_factors(self, rng: np.random.Generator) -> np.ndarray:
        return rng.integers(-(1 << 63), 1 << 63, (self.lattices, 8))

    def _probe(self, points: np.ndarray, hash_coeffs: np.ndarray) -> np.ndarray:
        """Return the cell ids to probe. Ids are linear in the coordinates, so each adjacent id takes one addition."""
        subvectors = points.reshape(-1, 8)
        quantized = nearest_e8(subvectors)
        root_scores = ((subvectors - quantized) @ ROOTS.T).reshape(len(points), -1)
        top_roots = np.argpartition(-root_scores, self.probes - 1, axis=1)[
            :, : self.probes - 1
        ]
        home_ids = (2 * quantized).astype(np.int64).reshape(
            points.shape
        ) @ hash_coeffs.ravel()
        id_deltas = (hash_coeffs @ (2 * ROOTS).astype(np.int64).T).ravel()
        return np.column_stack([home_ids, home_ids[:, None] + id_deltas[top_roots]])
