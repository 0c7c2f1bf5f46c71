"""Market basket analysis of dishes. A basket is the set of dishes in a delivered order.

Itemsets are extended one dish at a time, in dish id order. Intermediate rows are *branches* of the search
tree: a frequent prefix in ``dishes``, a suffix of candidate dishes in ``rest``, and a support count in
``baskets``. Identical branches are merged, infrequent dishes are pruned before they cause a combinatorial
explosion, and the branches of a large basket are distributed across tasks. Pair counting skips these steps
for small baskets, which are already partitioned by site and can be aggregated locally.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import ratio
from platewise.operators.joins import (
    as_lookup,
    flag_known_keys,
    join_on_groups,
    spread_by,
    union_all,
)
from platewise.session import materialize, spool
from platewise.sources.chain import Chain, order_headers

# Orders with at most this many line items generate few pairs, even without pruning infrequent dishes.
SMALL_ORDER_LINES = 16


def dish_pairs(chain: Chain, min_baskets: int = 5) -> DataFrame:
    """Return each site's dish pairs that occur in at least ``min_baskets`` baskets, with confidence and lift."""
    frequent_items, small_baskets, large_baskets = _initialize_frequent_itemsets(
        chain, F.lit(min_baskets)
    )
    branches = _expand_branches(small_baskets).unionByName(
        _merge_basket_counts(_expand_branches(large_baskets.drop("site_baskets")))
    )
    pairs = _find_frequent_extensions(branches, F.lit(min_baskets)).selectExpr(
        "restaurant_id",
        "dishes[0] AS dish_a",
        "dish AS dish_b",
        "baskets AS pair_orders",
    )
    for side in "ab":
        item_counts = frequent_items.withColumnsRenamed(
            {"dish": f"dish_{side}", "baskets": f"orders_{side}"}
        )
        pairs = pairs.drop("site_baskets").join(
            item_counts, ["restaurant_id", f"dish_{side}"]
        )
    confidence = ratio("pair_orders", "orders_a")
    return pairs.select(
        "restaurant_id",
        "dish_a",
        "dish_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        (confidence * ratio("site_baskets", "orders_b")).alias("lift"),
    )


def frequent_dish_sets(
    chain: Chain, min_baskets: int = 10, min_percent: int = 2, min_size: int = 3
) -> DataFrame:
    """Return each site's frequent itemsets of at least ``min_size`` dishes, with no maximum size.

    The minimum support varies by site, which Spark's built-in FP-growth cannot express.
    """
    min_support = F.greatest(
        F.lit(min_baskets), F.ceil(F.col("site_baskets") * min_percent / 100)
    )
    frequent_items, small_baskets, large_baskets = _initialize_frequent_itemsets(
        chain, min_support
    )
    levels = [frequent_items.withColumn("dishes", F.array().cast("array<string>"))]
    branches = _prune_branches(small_baskets, levels[0]).unionByName(large_baskets)
    while True:
        branches = materialize(_merge_basket_counts(_expand_branches(branches)))
        if branches.isEmpty():
            break
        levels.append(spool(_find_frequent_extensions(branches, min_support)))
        branches = _prune_branches(branches.drop("site_baskets"), levels[-1])

    itemset = F.array_append("dishes", F.col("dish"))
    return (
        union_all(levels)
        .where(F.size(itemset) >= min_size)
        .select(
            "restaurant_id",
            F.array_join(itemset, ",").alias("dish_ids"),
            F.size(itemset).alias("set_size"),
            F.col("baskets").alias("order_count"),
            ratio("baskets", "site_baskets").alias("support"),
        )
    )


def _initialize_frequent_itemsets(
    chain: Chain, min_support: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the frequent 1-itemsets, plus the small and large baskets as branches with an empty prefix.

    Large baskets are collected into arrays only after pruning, so they contain only the site's frequent dishes.
    Steps that hold state per order or line item are partitioned by order id into small tasks.
    """
    partition_by_order = partial(
        spread_by,
        key="order_id",
        row_count=max(chain.row_count("order_items"), chain.orders.count()),
    )
    line_items = chain.order_items.select(
        "order_id", F.col("menu_item_id").alias("dish")
    )
    line_counts = (
        partition_by_order(line_items.drop("dish")).groupBy("order_id").count()
    )
    large_orders = spool(
        line_counts.where(F.col("count") > SMALL_ORDER_LINES).select(
            F.col("order_id").alias("id")
        )
    )
    large_orders = as_lookup(large_orders, large_orders.count())
    headers = flag_known_keys(
        order_headers(chain.delivered_orders), "order_id", large_orders, "is_large"
    )

    # The join and the aggregation share one shuffle on order_id. Large orders keep one row per dish.
    is_large = F.col("is_large")
    baskets = materialize(
        partition_by_order(line_items)
        .join(partition_by_order(headers).hint("shuffle_hash"), "order_id")
        .distinct()
        .groupBy(
            "restaurant_id", "order_id", "is_large", F.when(is_large, F.col("dish"))
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("dish"))["dish"]).alias("rest")
        )  # The struct preserves null dishes.
        .select(
            "restaurant_id",
            "is_large",
            F.when(is_large, F.col("order_id")).alias("order_id"),
            "rest",
        )
        .hint("rebalance", "restaurant_id")
    )
    basket_items = baskets.withColumn("dish", F.explode("rest")).drop("rest")
    basket_count = F.count_if(~is_large) + F.count_distinct("order_id")
    site_counts = baskets.groupBy("restaurant_id").agg(
        basket_count.alias("site_baskets")
    )
    item_counts = basket_items.groupBy("restaurant_id", "dish").agg(
        F.count("*").alias("baskets")
    )
    frequent_items = materialize(
        join_on_groups(item_counts, site_counts, ["restaurant_id"]).where(
            F.col("baskets") >= min_support
        )
    )

    small_baskets = baskets.where(~is_large).select(
        "restaurant_id", F.array_compact("rest").alias("rest")
    )
    frequent_lookup = as_lookup(frequent_items.drop("baskets"), frequent_items.count())
    large_baskets = (
        partition_by_order(
            basket_items.where(is_large).join(
                frequent_lookup, ["restaurant_id", "dish"]
            )
        )
        .groupBy("restaurant_id", "site_baskets", "order_id")
        .agg(F.sort_array(F.collect_list("dish")).alias("rest"))
        .drop("order_id")
    )
    root_cols = {"dishes": F.array().cast("array<string>"), "baskets": F.lit(1)}
    return (
        frequent_items,
        small_baskets.dropna(subset="restaurant_id").withColumns(root_cols),
        large_baskets.withColumns(root_cols),
    )


def _prune_branches(branches: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Restrict ``rest`` to the prefix's frequent extensions in ``itemsets``, and add ``site_baskets``."""
    extensions = itemsets.groupBy("restaurant_id", "site_baskets", "dishes").agg(
        F.collect_list("dish").alias("viable")
    )
    matched = join_on_groups(
        branches, extensions.where(F.size("viable") > 1), ["restaurant_id", "dishes"]
    )
    return matched.withColumn("rest", F.array_intersect("rest", "viable")).drop(
        "viable"
    )


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Extend the prefix with each dish in ``rest`` except the last, using the dishes after it as the new suffix."""
    candidates = F.slice("rest", 1, F.greatest(F.size("rest") - 1, F.lit(0)))
    child_cols = {
        "dishes": F.array_append("dishes", F.col("dish")),
        "rest": F.slice("rest", F.col("position") + 2, F.size("rest")),
    }
    exploded = branches.select("*", F.posexplode(candidates).alias("position", "dish"))
    return exploded.withColumns(child_cols).select(*branches.columns)


def _merge_basket_counts(rows: DataFrame) -> DataFrame:
    """Sum ``baskets``, grouping by all other columns."""
    return rows.groupBy(*rows.drop("baskets").columns).agg(
        F.sum("baskets").alias("baskets")
    )


def _find_frequent_extensions(branches: DataFrame, min_support: Column) -> DataFrame:
    """Return each combination of prefix and additional ``dish`` that meets ``min_support``, with its basket count."""
    return _merge_basket_counts(
        branches.withColumn("dish", F.explode("rest")).drop("rest")
    ).where(F.col("baskets") >= min_support)
