"""Test that data held in memory by a task or the driver stays bounded as the input grows."""

from datetime import date

from pyspark.sql import functions as F

from platewise.dashboards import combinations
from platewise.dashboards.stock import ingredient_usage
from platewise.operators.stock import consumption_per_request
from platewise.quality.constraints import check_references
from platewise.session import ROWS_PER_TASK
from platewise.sources.warehouse import Upsert
from tests.comparing import to_sorted_rows


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_ingredient_usage_partition_count_scales_with_order_items(
    chain_of, settings, capsys
):
    settings({ROWS_PER_TASK: "1"})
    chain = chain_of(
        inventory_items=[{}, {}],
        menu_items=[{"ingredient_ids": ["1", "1", "2"]}, {"ingredient_ids": ["1"]}],
        food_orders=[{}] * 250,
        order_items=[
            {"order_id": order_id, "menu_item_id": dish}
            for order_id in range(1, 251)
            for dish in "12"
        ],
    )
    usage_df = ingredient_usage(chain)
    week_start = date(2024, 4, 29)
    num_partitions = max(100, chain.spark.sparkContext.defaultParallelism)
    assert f", {num_partitions}), REPARTITION_BY_NUM" in capture_plan(usage_df, capsys)
    actual = to_sorted_rows(
        usage_df, "inventory_item_id", "week_start", "units_used", "order_count"
    )
    assert actual == [("1", week_start, 500, 250), ("2", week_start, 250, 250)]


def test_basket_aggregation_partition_count_scales_with_order_items(
    chain_of, settings, monkeypatch, capsys
):
    settings({ROWS_PER_TASK: "3"})
    line_items = [
        {"order_id": order_id, "menu_item_id": dish}
        for order_id in range(1, 151)
        for dish in "abca"
    ]
    chain = chain_of(food_orders=[{}] * 150, order_items=line_items)
    plans = []
    materialize = combinations.materialize

    def materialize_spy(df):
        plans.append(capture_plan(df, capsys))
        return materialize(df)

    monkeypatch.setattr(combinations, "materialize", materialize_spy)
    assert to_sorted_rows(combinations.frequent_dish_sets(chain)) == [
        (1, "a,b,c", 3, 150, 1.0)
    ]
    contents_plan, _, baskets_plan, *_ = plans
    expected_repartition = (
        f", {max(40, chain.spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
    )
    assert (
        expected_repartition in contents_plan and expected_repartition in baskets_plan
    )


def test_foreign_key_check_avoids_sort_merge_join_for_large_parent_with_few_orphans(
    chain_of, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    chain = chain_of(
        restaurants=[{}],
        customers=[{}],
        menu_items=[{"ingredient_ids": ["gone", None, "gone"]}],
        food_orders=[{}] * 20_000,
        order_items=[
            {"order_id": order_id} for order_id in (1, 20_000, 20_001, 20_001, None)
        ],
    )
    orphans_df = check_references(chain)
    assert "SortMergeJoin" not in capture_plan(orphans_df, capsys)
    assert to_sorted_rows(orphans_df) == [
        ("menu_items", "1", "ingredient_ids", "gone"),
        ("order_items", "3", "order_id", "20001"),
        ("order_items", "4", "order_id", "20001"),
    ]


def test_upsert_keys_are_broadcast_only_within_row_limit(
    warehouse_of, monkeypatch, capsys
):
    monkeypatch.setattr("platewise.operators.joins.BROADCAST_ROWS", 2)
    warehouse = warehouse_of(order_items=[{}] * 4)
    updates_df = warehouse.base.order_items.withColumn("quantity", F.lit(2))
    warehouse.publish(Upsert("order_items", updates_df.where("id <= 2"), ["id"]))
    assert "Broadcast" in capture_plan(warehouse.read("order_items"), capsys)
    warehouse.publish(Upsert("order_items", updates_df.where("id <= 3"), ["id"]))
    assert "Broadcast" not in capture_plan(warehouse.read("order_items"), capsys)
    assert to_sorted_rows(warehouse.read("order_items"), "id", "quantity") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 1),
    ]


def test_recipes_and_inventory_are_not_broadcast_above_row_limit(
    chain_of, monkeypatch, capsys
):
    monkeypatch.setattr("platewise.operators.joins.BROADCAST_ROWS", 2)
    chain = chain_of(
        inventory_items=[{}, {"restaurant_id": 2}, {}],
        menu_items=[{"ingredient_ids": ["1", "2", "9"]}] * 3,
        requests=[{"restaurant_id": 1, "payload": "1"}],
    )
    line_items_df = chain.requests.withColumns(
        {"menu_item_id": F.col("payload"), "quantity": F.lit(5)}
    )
    consumption_df = consumption_per_request(chain, line_items_df)
    assert "Broadcast" not in capture_plan(consumption_df, capsys)
    assert to_sorted_rows(consumption_df, "inventory_item_id", "units") == [("1", 5)]
