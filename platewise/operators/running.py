"""Skew-tolerant window calculations over groups that may be too large for one task.

A window partitioned by key sends all rows of a hot key to one task. To avoid this, large groups are
range-partitioned into slices. Windows run within each slice, and one summary row per slice propagates
state between slices. Results are exact regardless of where the boundaries fall.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platewise.operators.joins import join_on_groups
from platewise.session import materialize, rows_per_task

SLICE_COLUMN = "_slice"

# Maximum number of slice boundaries to broadcast. If more are needed, the resulting slices are split again.
MAX_CUTS = 65_536

# Boundaries are sampled at random, so take several per task's worth of rows to make oversized slices rare.
BOUNDARIES_PER_TASK = 5

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class SlicedWindow:
    """A window over ``rows``, partitioned by ``keys`` and sorted by ``order``, which must be unique per group.

    With no ``keys``, all rows form one group. ``self.rows`` adds a ``_slice`` column that is
    non-decreasing in each group's sort order. The input is materialized because it is read more than once.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._columns = rows.columns
        self._order = list(order)
        self._keys = list(keys) or ["_whole"]
        rows = materialize(rows if keys else rows.withColumn("_whole", F.lit(0)))

        # Sample boundaries by row hash, so each group's boundary count is proportional to its size.
        row_hash = F.xxhash64(*self._keys, *order)
        is_sampled = (
            F.pmod(
                row_hash,
                math.ceil(rows_per_task(rows.sparkSession) / BOUNDARIES_PER_TASK),
            )
            == 0
        )
        sampled = rows.select(*self._keys, *order).where(is_sampled)
        boundaries, self._most_cuts, sample_count = self._listed(
            sampled.orderBy(row_hash).limit(MAX_CUTS), self._keys
        )
        self.rows = self._located(
            rows, F.broadcast(boundaries), self._keys, self._most_cuts
        )

        self._has_many_slices = sample_count == MAX_CUTS
        if self._has_many_slices:
            coarse = self.rows.withColumnsRenamed(
                {SLICE_COLUMN: "_coarse", "_is_cut": "_was_cut"}
            )
            boundaries, max_boundaries, _ = self._listed(
                coarse.where(is_sampled), [*self._keys, "_coarse"]
            )
            fine = self._located(
                coarse, boundaries, [*self._keys, "_coarse"], max_boundaries
            )
            slice_id = F.col("_coarse").cast("long") * (max_boundaries + 1) + F.col(
                SLICE_COLUMN
            )
            self.rows = fine.withColumns(
                {
                    SLICE_COLUMN: slice_id,
                    "_is_cut": F.col("_was_cut") | F.col("_is_cut"),
                }
            )
            self._most_cuts = max(self._most_cuts, max_boundaries)

    def sums(
        self, before: Mapping[str, Column], totals: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add sums over the group's preceding rows (``before``) and all its rows (``totals``). Nulls count as 0."""
        totals = totals or {}
        row_window, summary_window = self._windows()
        local_sums = {
            name: F.sum(value).over(row_window.rowsBetween(*_PRECEDING_FRAME))
            for name, value in before.items()
        }
        local_sums |= {
            name: F.sum(value).over(row_window.rowsBetween(*_UNBOUNDED_FRAME))
            for name, value in totals.items()
        }
        offsets = {
            name: F.sum(name).over(summary_window.rowsBetween(*_PRECEDING_FRAME))
            for name in before
        }
        offsets |= {
            name: F.sum(name).over(summary_window.rowsBetween(*_UNBOUNDED_FRAME))
            - F.col(name)
            for name in totals
        }
        return self._combine(
            {
                name: F.zeroifnull(F.sum(value))
                for name, value in {**before, **totals}.items()
            },
            offsets,
            {
                name: F.zeroifnull(local_sums[name])
                + F.zeroifnull(self._inherited(name))
                for name in local_sums
            },
            fixed_width=True,
        )

    def latest_before(self, values: Mapping[str, Column]) -> DataFrame:
        """Add the last non-null value of each expression over the group's preceding rows."""
        row_window, summary_window = (
            window.rowsBetween(*_PRECEDING_FRAME) for window in self._windows()
        )
        sort_key = F.struct(*self._order)
        return self._combine(
            {
                name: F.max_by(value, F.when(value.isNotNull(), sort_key))
                for name, value in values.items()
            },
            {
                name: F.last(name, ignorenulls=True).over(summary_window)
                for name in values
            },
            {
                name: F.coalesce(
                    F.last(value, ignorenulls=True).over(row_window),
                    self._inherited(name),
                )
                for name, value in values.items()
            },
            fixed_width=False,
        )

    def _listed(
        self, sampled: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, int, int]:
        """Return each large group's sorted boundaries (``_cuts``), the maximum count per group, and the sample size.

        A group with only a few sampled rows fits in one task and is not split.
        """
        sorted_boundaries = F.sort_array(F.collect_list(F.struct(*self._order)))
        boundaries = materialize(
            sampled.groupBy(*keys).agg(sorted_boundaries.alias("_cuts"))
        )
        boundary_count = F.size("_cuts")
        is_large = F.size("_cuts") >= BOUNDARIES_PER_TASK
        max_boundaries, sample_count = boundaries.agg(
            F.max(F.when(is_large, boundary_count)), F.sum(boundary_count)
        ).first()
        return boundaries.where(is_large), max_boundaries or 0, sample_count or 0

    def _located(
        self,
        rows: DataFrame,
        boundaries: DataFrame,
        keys: Sequence[str],
        max_boundaries: int,
    ) -> DataFrame:
        """Assign each row to a slice using a binary search, unrolled so that it is compiled with the join.

        Each step is wrapped in a generator to stop Spark from inlining the steps into one huge expression.
        """
        slice_id = F.col(SLICE_COLUMN)
        rows = join_on_groups(rows, boundaries, keys, "left").withColumns(
            {SLICE_COLUMN: F.lit(0), "_place": F.struct(*self._order)}
        )
        for bit in reversed(range(max(max_boundaries.bit_length(), 1))):
            at_or_after_boundary = F.get("_cuts", slice_id + (2**bit - 1)) <= F.col(
                "_place"
            )
            rows = rows.withColumn(
                SLICE_COLUMN,
                F.explode(
                    F.array(
                        F.when(at_or_after_boundary, slice_id + 2**bit).otherwise(
                            slice_id
                        )
                    )
                ),
            )
        return rows.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop(
            "_cuts", "_place"
        )

    def _windows(self) -> tuple[WindowSpec, WindowSpec]:
        """Return the window specs over the rows of a slice and over the slice summaries of a group."""
        return (
            Window.partitionBy(*self._keys, SLICE_COLUMN).orderBy(*self._order),
            Window.partitionBy(*self._keys).orderBy(SLICE_COLUMN),
        )

    def _inherited(self, name: str) -> Column:
        return F.col(f"_inherited_{name}") if self._most_cuts else F.lit(None)

    def _combine(
        self,
        summary_exprs: Mapping,
        state_exprs: Mapping,
        result_exprs: Mapping,
        fixed_width: bool,
    ) -> DataFrame:
        """Aggregate the slices of split groups, join the cross-slice state back, and compute the results."""
        rows = self.rows
        slice_key = [*self._keys, SLICE_COLUMN]
        if self._most_cuts:
            slice_state = (
                rows.where("_is_cut")
                .groupBy(*slice_key)
                .agg(*(expr.alias(name) for name, expr in summary_exprs.items()))
                .select(
                    *slice_key,
                    *(
                        expr.alias(f"_inherited_{name}")
                        for name, expr in state_exprs.items()
                    ),
                )
            )
            can_broadcast = fixed_width and not self._has_many_slices
            rows = join_on_groups(
                rows,
                F.broadcast(slice_state) if can_broadcast else slice_state,
                slice_key,
                "left",
            )
        return rows.select(
            *self._columns, *(expr.alias(name) for name, expr in result_exprs.items())
        )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based bigint row number within each group."""
    return SlicedWindow(rows, keys, order).sums({name: F.lit(1)})


def rank_values(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with ``rows_below``, ``rows_equal`` and ``group_rows``."""
    counts = rows.groupBy(*keys, value_col).agg(F.count("*").alias("rows_equal"))
    frequency = F.col("rows_equal")
    return SlicedWindow(counts, keys, [value_col]).sums(
        {"rows_below": frequency}, {"group_rows": frequency}
    )


def exact_percentile(value_col: str, quantile: float) -> Column:
    """Aggregate ``rank_values`` output to the interpolated value at position ``(n - 1) * quantile``.

    Avoids Spark's exact ``percentile``, which holds all distinct values of a group in one task's memory.
    """
    position = (F.col("group_rows") - 1) * quantile

    def get_value_at_rank(rank: Column) -> Column:
        offset = rank - F.col("rows_below")
        return F.max(
            F.when(
                (offset >= 0) & (offset < F.col("rows_equal")),
                F.col(value_col).cast("double"),
            )
        )

    low = get_value_at_rank(F.floor(position))
    high = get_value_at_rank(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))
