"""Detect e-mail uniqueness conflicts when updates move addresses between rows.

A claim (an update that sets an address) succeeds if no other row holds the address at that time, and
releases the row's old address for later claims. These dependency chains can be arbitrarily long, so rows
and addresses are grouped into connected components, and each component is replayed once in order.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.components import label_components
from platewise.operators.joins import union_all
from platewise.session import register_module_by_value, spool

_ROW = ["table_name", "row_id"]
_ADDRESS = ["table_name", "email"]


def find_email_conflicts(owners: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the ``update_id`` of each claim whose ``email`` is then held by another row of the same table.

    ``owners`` contains the addresses before the first claim. Claims where ``is_sound`` is false are checked
    for conflicts but not applied. Claims to an address that is never released, or that no other row holds
    or claims, are resolved without being linked into a component.
    """
    claims = spool(
        claims.select(*_ROW, "email", "requested_at", "update_id", "is_sound")
    )
    owners = owners.join(claims, _ADDRESS, "left_semi")
    claiming_rows = claims.select(*_ROW).distinct().withColumn("may_move", F.lit(True))
    owners = spool(owners.join(claiming_rows, _ROW, "left"))
    static_owners = owners.where(F.col("may_move").isNull())

    events = union_all([owners.drop("may_move"), claims]).join(
        static_owners, _ADDRESS, "left_anti"
    )
    events = spool(
        events.withColumns(
            {"a": F.xxhash64(*_ROW), "b": F.xxhash64(*_ADDRESS, F.lit("address"))}
        )
    )
    contested = (
        events.groupBy("b")
        .agg((F.min("row_id") < F.max("row_id")).alias("has_rivals"))
        .where("has_rivals")
    )
    edges = spool(events.select("a", "b").join(contested, "b", "left_semi"))
    labelled_events = label_components(events.join(edges, "a", "left_semi"), "a", edges)
    sorted_events = labelled_events.repartition("component").sortWithinPartitions(
        "component", "requested_at", "update_id"
    )

    register_module_by_value(sys.modules[__name__])
    replay_conflicts = sorted_events.select(
        "component", *_ROW, "email", "update_id", "is_sound"
    ).mapInArrow(_replay_claims, "update_id long")
    return (
        claims.join(static_owners, _ADDRESS, "left_semi")
        .select("update_id")
        .union(replay_conflicts)
    )


def _replay_claims(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay each component's claims in order and yield the ids of the rejected updates.

    Initial owners have a null ``update_id`` and sort first. Only the current component's addresses are kept in memory.
    """
    current_component = None
    address_by_row = {}
    owner_counts = Counter()
    for batch in batches:
        rejected_ids = []
        for component, table, row_id, email, update_id, is_valid in zip(
            *batch.to_pydict().values()
        ):
            if component != current_component:
                current_component = component
                address_by_row = {}
                owner_counts = Counter()
            old_address = address_by_row.get((table, row_id))
            new_address = (table, email)
            if update_id is not None and owner_counts[new_address] > (
                old_address == new_address
            ):
                rejected_ids.append(update_id)
            elif update_id is None or is_valid:
                owner_counts[old_address] -= 1
                owner_counts[new_address] += 1
                address_by_row[table, row_id] = new_address
        yield pa.record_batch({"update_id": pa.array(rejected_ids, pa.int64())})
