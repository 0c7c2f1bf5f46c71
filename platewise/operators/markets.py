"""Group regions that must share a driver pool into markets. Operates on coarse grid cells, never on individual rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from platewise.functions.geo import AXES, EARTH_RADIUS_M

# Grid cell edge length. The globe has fewer than 20,000 cells, regardless of the size of the chain.
CELL_METRES = 200_000

# Cells whose bounding boxes are closer than this are initially assigned to the same market.
TOWN_GAP_METRES = 30_000

# A market short of drivers merges with neighbours until demand is met or its pool has grown by this factor.
GROWTH_FACTOR = 2

_TOLERANCE_METRES = 0.01


class Markets:
    """Occupied grid cells, grouped into markets that are matched independently.

    ``cells`` has one row per ``cell`` with the bounding box of its sites and drivers (``low_x`` to ``high_z``),
    its ``requests`` and ``drivers`` counts, and its ``last_turn`` (-1 if it has no requests).
    """

    def __init__(self, cells: pd.DataFrame):
        self._cells = cells.sort_values("cell", ignore_index=True)
        self._low, self._high = (
            self._cells[[f"{bound}_{axis}" for axis in AXES]].to_numpy()
            for bound in ("low", "high")
        )
        self._requests, self._drivers = (
            self._cells.requests.to_numpy(),
            self._cells.drivers.to_numpy(),
        )
        self._market = np.arange(len(cells))
        self._resume = np.zeros(len(cells), np.int64)
        for cell in range(len(cells)):
            self._market[
                np.isin(self._market, self._market[self._gaps(cell) < TOWN_GAP_METRES])
            ] = self._market[cell]
        self._clearance = np.array(
            [self._gaps_to_foreign_drivers(cell).min() for cell in range(len(cells))]
        )

    def table(self) -> pd.DataFrame:
        """Return each ``cell`` with its ``market`` and the state needed for the next pass.

        ``resume`` is the market's first pending turn, ``is_open`` is true if it has pending turns, and
        ``demand`` and ``pool`` are its request and driver counts. ``clearance`` is a lower bound on the
        distance in metres from the cell to any driver in another market.
        """
        by_market = self._cells.groupby(self._market)
        return self._cells[["cell"]].assign(
            market=self._market,
            resume=self._resume,
            is_open=by_market.last_turn.transform("max") >= self._resume,
            demand=by_market.requests.transform("sum"),
            pool=by_market.drivers.transform("sum"),
            clearance=self._clearance - _TOLERANCE_METRES,
        )

    def advance(self, progress: pd.DataFrame) -> None:
        """Advance each ``market`` to its ``resume`` turn after a pass, and expand those with a ``short_cell``."""
        for market, resume_turn in zip(progress.market, progress.resume):
            self._resume[self._market == market] = resume_turn
        self._resume[~self.table().is_open] = np.iinfo(np.int64).max
        merged_mask = np.zeros(len(self._market), bool)
        for cell in self._cells.cell.searchsorted(
            progress.sort_values("resume").short_cell.dropna()
        ):
            if not merged_mask[cell]:
                merged_mask |= self._grow(cell)

    def _grow(self, cell: int) -> np.ndarray:
        """Merge a cell's market with its nearest neighbours and rewind to their earliest pending turn."""
        member_mask, distances = self._market == self._market[
            cell
        ], self._gaps_to_foreign_drivers(cell)
        target_pool_size = GROWTH_FACTOR * self._drivers[member_mask].sum()
        for neighbour in pd.unique(
            self._market[
                np.argsort(distances, kind="stable")[: np.isfinite(distances).sum()]
            ]
        ):
            member_mask |= self._market == neighbour
            if self._drivers[member_mask].sum() >= min(
                target_pool_size, self._requests[member_mask].sum()
            ):
                break
        self._market[member_mask], self._resume[member_mask] = (
            self._market[cell],
            self._resume[member_mask].min(),
        )
        self._clearance[member_mask] = [
            self._gaps_to_foreign_drivers(i).min() for i in np.flatnonzero(member_mask)
        ]
        return member_mask

    def _gaps_to_foreign_drivers(self, cell: int) -> np.ndarray:
        return np.where(
            (self._market != self._market[cell]) & (self._drivers > 0),
            self._gaps(cell),
            np.inf,
        )

    def _gaps(self, cell: int) -> np.ndarray:
        """Return a lower bound on the distance in metres from this cell's points to those of every cell."""
        axis_gaps = np.maximum(
            self._low - self._high[cell], self._low[cell] - self._high
        ).clip(min=0)
        return (
            2
            * EARTH_RADIUS_M
            * np.arcsin((np.linalg.norm(axis_gaps, axis=1) / 2).clip(max=1))
        )
