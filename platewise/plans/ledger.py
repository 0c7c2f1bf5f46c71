"""Bookkeeping shared by the request-processing jobs."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.documents import to_json
from platewise.operators.joins import union_all
from platewise.operators.versions import REQUEST_ORDER
from platewise.sources.warehouse import Append, SetCounter, Warehouse

REJECTED_REQUESTS = "rejected_requests"


def filter_unprocessed(
    warehouse: Warehouse, outcomes_table: str, requests: DataFrame
) -> DataFrame:
    """Return the requests that have no row in ``outcomes_table`` yet."""
    return warehouse.missing_from(outcomes_table, requests, ["request_id"])


def record_rejections(
    kind: str,
    requests: DataFrame,
    outcomes: DataFrame,
    is_rejected: Column | None = None,
) -> Append:
    """Build an append of the rejected rows in ``outcomes``, with their reason and the request arguments as JSON."""
    argument_cols = [name for name in requests.columns if name not in REQUEST_ORDER]
    rejections = outcomes.where(
        F.col("outcome") != "accepted" if is_rejected is None else is_rejected
    ).select(
        "request_id",
        F.lit(kind).alias("kind"),
        "requested_at",
        F.col("outcome").alias("reason"),
        to_json(*argument_cols).alias("arguments"),
    )
    return Append(REJECTED_REQUESTS, rejections)


def get_high_water_marks(warehouse: Warehouse, *id_dfs: DataFrame) -> list[SetCounter]:
    """Compute the maximum id of each kind (at least 0) in one pass. Columns of ``id_dfs`` are named by kind.

    New ids start above the high-water mark. Publishing the marks lets the next scan skip files with only lower ids.
    """
    all_ids = union_all(id_dfs)
    counter_names = {kind: f"highest {kind} id" for kind in all_ids.columns}
    current_marks = {
        kind: warehouse.marks.get(name, 0) for kind, name in counter_names.items()
    }
    ids_above_mark = all_ids.where(
        reduce(
            operator.or_, (F.col(kind) > current_marks[kind] for kind in counter_names)
        )
    )
    max_ids = ids_above_mark.agg(
        *(F.greatest(F.max(kind), F.lit(current_marks[kind])) for kind in counter_names)
    ).first()
    return [
        SetCounter(name, value) for name, value in zip(counter_names.values(), max_ids)
    ]
