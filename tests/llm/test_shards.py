from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from platewise.llm import shards
from platewise.llm.flows import SINK, SOURCE, minimum_cost_flow, plan_transfers
from platewise.llm.shards import (
    compute_balanced_capacities,
    read_shards,
    reshard,
    get_shard_sizes,
    write_shards,
)
from platewise.session import ROWS_PER_TASK
from tests.comparing import to_sorted_rows
from tests.llm.texts import make_edge_case_rows, generate_text


def test_minimum_cost_flow_reroutes_to_reduce_total_cost():
    network = {
        (SOURCE, "a"): (1, 0),
        (SOURCE, "b"): (1, 0),
        ("x", SINK): (1, 0),
        ("y", SINK): (1, 0),
    }
    network |= {
        ("a", "x"): (1, 1),
        ("a", "y"): (1, 2),
        ("b", "x"): (1, 2),
        ("b", "y"): (1, 9),
    }
    assert {("a", "y"), ("b", "x")} <= set(minimum_cost_flow(network))


@given(
    st.lists(st.integers(0, 50), max_size=7),
    st.lists(st.integers(0, 50), min_size=1, max_size=7),
)
def test_plan_moves_only_surplus_and_minimizes_cross_zone_transfers(sizes, capacities):
    capacities[-1] += max(sum(sizes) - sum(capacities), 0)
    plan = plan_transfers(
        dict(enumerate(sizes)),
        capacities,
        zones={shard: shard % 2 for shard in range(7)},
    )
    surpluses = [
        sum(sizes[shard : shard + 1]) - sum(capacities[shard : shard + 1])
        for shard in range(7)
    ]
    assert all(
        sum(n for (src, _), n in plan.items() if src == shard) == size
        for shard, size in enumerate(sizes)
    )
    assert all(
        sum(n for (_, dst), n in plan.items() if dst == shard) <= capacity
        for shard, capacity in enumerate(capacities)
    )
    assert sum(n for (src, dst), n in plan.items() if src != dst) == sum(
        max(surplus, 0) for surplus in surpluses
    )
    assert sum(n for (src, dst), n in plan.items() if (src - dst) % 2) == max(
        sum(surpluses[::2]), sum(surpluses[1::2]), 0
    )


def test_plan_raises_on_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 10}, [4, 5])


@pytest.mark.parametrize("lot_size", [100, shards.BLOCKS_PER_LOT])
def test_adding_shard_rebalances_data_and_reuses_most_files(
    spark, docs_of, tmp_path, monkeypatch, lot_size
):
    monkeypatch.setattr(shards, "BLOCKS_PER_LOT", lot_size)
    hot_text = generate_text("crowd", 50)
    docs = docs_of(
        [
            (i, hot_text if i % 3 == 0 else generate_text(i % 900, 50))
            for i in range(1800)
        ]
    )
    source_dir = str(tmp_path / "old + 100%")
    target_dir = str(tmp_path / "new")
    write_shards(docs, source_dir, 4)
    sizes = get_shard_sizes(spark, source_dir)
    capacities = compute_balanced_capacities(spark, source_dir, 5)
    reshard(spark, source_dir, target_dir, capacities)

    before = read_shards(spark, source_dir)
    after = read_shards(spark, target_dir)
    assert to_sorted_rows(after.select("document.*")) == to_sorted_rows(docs)
    assert all(
        abs(size / capacities[0] - 1) < 0.03
        for size in get_shard_sizes(spark, target_dir).values()
    )

    original_shards = dict(to_sorted_rows(before.select("document.doc_id", "shard")))
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    moved_bytes = 0
    assignments = after.select(
        "shard", "slot", "size", "document.doc_id", "document.text"
    )
    for shard, slot, size, doc_id, text in to_sorted_rows(assignments):
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
        moved_bytes += size * (shard != original_shards[doc_id])
    assert len(slots_by_shard) == 5 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(shards_by_text.pop(hot_text)) == 5 and all(
        len(shard_ids) == 1 for shard_ids in shards_by_text.values()
    )
    assert moved_bytes == pytest.approx(
        sum(max(size - capacities[0], 0) for size in sizes.values()), rel=0.03
    )
    assert sum("/old" in file for file in after.inputFiles()) >= 16


def test_resharding_up_and_down_preserves_edge_case_rows(spark, docs_of, tmp_path):
    folders = [str(tmp_path / name) for name in "abc"]
    write_shards(docs_of(make_edge_case_rows()), folders[0], 3)
    for source_dir, target_dir, num_shards in zip(folders, folders[1:], (6, 2)):
        reshard(
            spark,
            source_dir,
            target_dir,
            compute_balanced_capacities(spark, source_dir, num_shards),
        )
    stored = to_sorted_rows(
        read_shards(spark, folders[-1]).select(
            "document.doc_id", "document.text", "size", "shard"
        )
    )
    assert Counter(row[:3] for row in stored) == Counter(
        (*row, len((row[1] or "").encode()) + 1) for row in make_edge_case_rows()
    )
    assert {row[3] for row in stored} == {0, 1}


def test_slots_are_unchanged_when_file_list_exceeds_broadcast_threshold(
    spark, docs_of, tmp_path, settings
):
    folder = str(tmp_path / "shards")
    columns = ("document.doc_id", "shard", "slot")
    write_shards(docs_of([(i, generate_text(i, 20)) for i in range(300)]), folder, 2)
    expected = to_sorted_rows(read_shards(spark, folder).select(*columns))
    settings({"spark.sql.autoBroadcastJoinThreshold": "100", ROWS_PER_TASK: "2"})
    shuffled = read_shards(spark, folder).select(*columns)
    assert "Broadcast" not in shuffled._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_rows(shuffled) == expected


def test_empty_input_produces_empty_shards(spark, docs_of, tmp_path):
    source_dir = str(tmp_path / "old")
    target_dir = str(tmp_path / "new")
    write_shards(docs_of([]), source_dir, 3)
    assert (
        reshard(
            spark,
            source_dir,
            target_dir,
            compute_balanced_capacities(spark, source_dir, 8),
        )
        == {}
    )
    assert read_shards(spark, target_dir).isEmpty()
