"""Tests that the small-basket and large-basket code paths produce the same counts."""

import pytest

from platewise.dashboards import combinations
from tests.comparing import to_sorted_rows


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by all exchanges in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    children = plan.children()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_counts_small_basket_pairs_without_reshuffling(chain_of):
    order_items = [
        {"order_id": order_id, "menu_item_id": dish}
        for order_id in range(1, 301)
        for dish in "abc"
    ]
    pairs = combinations.dish_pairs(
        chain_of(food_orders=[{}] * 300, order_items=order_items)
    )
    assert to_sorted_rows(pairs, "dish_a", "dish_b", "pair_orders") == [
        ("a", "b", 300),
        ("a", "c", 300),
        ("b", "c", 300),
    ]
    assert 0 < count_shuffled_rows(pairs._jdf.queryExecution().executedPlan()) < 30


@pytest.mark.parametrize("small_order_lines", [0, 16, 100])
def test_code_paths_agree_on_nulls_duplicates_and_rare_dishes(
    chain_of, monkeypatch, small_order_lines
):
    monkeypatch.setattr(combinations, "SMALL_ORDER_LINES", small_order_lines)
    rare_dishes = [f"rare {i}" for i in range(30)]
    baskets = {
        1: "ab",
        2: [*"baab", None],
        3: [*"cba", *rare_dishes],
        4: [None],
        5: "ac",
        6: "ab",
        7: "ab",
        None: "ab",
    }
    chain = chain_of(
        food_orders=[
            *[{}] * 5,
            *[{"restaurant_id": None}] * 2,
            {},
            {"id": 1},
            {"id": None},
        ],
        order_items=[
            {"order_id": order_id, "menu_item_id": dish}
            for order_id, dishes in baskets.items()
            for dish in dishes
        ],
    )
    assert to_sorted_rows(combinations.dish_pairs(chain, min_baskets=2)) == [
        (1, "a", "b", 3, 4, 3, 0.75, 1.25),
        (1, "a", "c", 2, 4, 2, 0.5, 1.25),
    ]
    itemsets = combinations.frequent_dish_sets(chain, min_baskets=2, min_size=2)
    assert to_sorted_rows(itemsets) == [(1, "a,b", 2, 3, 0.6), (1, "a,c", 2, 2, 0.4)]
