"""Test the generic operators against Spark's built-in window functions and plain Python."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.operators import running
from platewise.operators.components import label_components
from platewise.operators.joins import id_ranges_predicate, filter_by_keys
from platewise.operators.updates import apply_updates
from platewise.session import ROWS_PER_TASK
from tests.building import NOON, NOW
from tests.comparing import assert_same_rows, group_members_by_label, to_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a third have a null key."""
    row_id = F.col("id")
    return spark.range(30_000).select(
        F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 4000).alias("key"),
        F.pmod(F.hash(row_id), 500).alias("moment"),
        row_id,
        F.when(row_id % 97 == 0, F.pmod(F.hash(-row_id), 41) - 20).alias("value"),
    )


@pytest.mark.parametrize(
    ("keys", "rows_per_task"),
    [(["key"], 1), (["key"], 300), (["key"], 10**9), ([], 300)],
)
def test_sliced_window_sums_match_native_window(skewed, settings, keys, rows_per_task):
    settings({ROWS_PER_TASK: str(rows_per_task)})
    window = Window.partitionBy(*keys)
    preceding = window.orderBy("moment", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = {
        "before": F.zeroifnull(F.sum("value").over(preceding)),
        "all": F.zeroifnull(F.sum("value").over(window)),
    }
    sliced = running.SlicedWindow(skewed, keys, ["moment", "id"])
    assert_same_rows(
        sliced.sums({"before": F.col("value")}, {"all": F.col("value")}),
        skewed.withColumns(sums),
    )


def test_latest_before_forward_fills_across_all_null_slices(skewed, settings):
    settings({ROWS_PER_TASK: "20"})
    preceding = (
        Window.partitionBy("key")
        .orderBy("moment", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        running.SlicedWindow(skewed, ["key"], ["moment", "id"]).latest_before(
            {"last": F.col("value")}
        ),
        skewed.withColumn("last", F.last("value", ignorenulls=True).over(preceding)),
    )


def test_hot_keys_are_split_into_small_slices(skewed, settings):
    settings({ROWS_PER_TASK: "100"})
    sizes_df = (
        running.SlicedWindow(skewed, ["key"], ["moment", "id"])
        .rows.groupBy("key", running.SLICE_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 1000


def test_slices_stay_small_when_boundaries_exceed_broadcast_limit(
    skewed, settings, monkeypatch
):
    settings({ROWS_PER_TASK: "100"})
    monkeypatch.setattr(running, "MAX_CUTS", 16)
    sliced = running.SlicedWindow(skewed, ["key"], ["moment", "id"])
    assert (
        sliced.rows.groupBy("key", running.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )
    row_index = (
        F.row_number()
        .over(Window.partitionBy("key").orderBy("moment", "id"))
        .cast("long")
        - 1
    )
    assert_same_rows(
        sliced.sums({"place": F.lit(1)}), skewed.withColumn("place", row_index)
    )


def test_id_ranges_predicate_matches_sparse_ids_and_skips_gaps(spark):
    sparse_ids_df = spark.range(20).select((F.col("id") * 50_000 - 7).alias("id"))
    assert (
        spark.range(-10, 1_000_000)
        .where(id_ranges_predicate(sparse_ids_df, "id"))
        .count()
        == 20
    )
    hashed_ids_df = spark.range(3000).select(F.xxhash64("id").alias("id"))
    assert hashed_ids_df.where(id_ranges_predicate(hashed_ids_df, "id")).count() == 3000


def test_exact_percentile_matches_spark_percentile(skewed, settings):
    settings({ROWS_PER_TASK: "30"})
    ranked_df = running.rank_values(skewed, ["key"], "moment")
    quantiles = {"lowest": 0, "median": 0.5, "high": 0.9, "highest": 1}
    assert_same_rows(
        ranked_df.groupBy("key").agg(
            *(
                running.exact_percentile("moment", p).alias(n)
                for n, p in quantiles.items()
            )
        ),
        skewed.groupBy("key").agg(
            *(F.percentile("moment", p).alias(n) for n, p in quantiles.items())
        ),
    )


def test_connected_components_handle_long_paths_and_large_stars(spark):
    path = list(range(40_000))
    star = range(40_000, 45_000)
    random.Random(1).shuffle(path)
    edges = [*zip(path, path[1:]), *((star[-1], leaf) for leaf in star)]
    labelled_df = label_components(
        spark.range(45_001), "id", spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert group_members_by_label(labelled_df, "component", "id") == {
        frozenset(path),
        frozenset(star),
        frozenset([45_000]),
    }


def test_filter_by_keys_supports_mixed_key_types(spark):
    schema = "site bigint, day date, item string"
    rows = [
        (site, date(2024, 1, day), item)
        for site in (9, 10, 11)
        for day in (1, 2, 3)
        for item in ("a", "é", "z")
    ]
    df = spark.createDataFrame(rows, schema)
    lookup_keys = [rows[1], rows[1], rows[17], (12, date(2024, 1, 1), "a")]
    assert to_sorted_rows(
        filter_by_keys(df, spark.createDataFrame(lookup_keys, schema))
    ) == [rows[1], rows[17]]
    assert filter_by_keys(df, df.limit(0)).isEmpty()


def test_apply_updates_sets_updated_at_on_matched_rows_and_allows_nulls(spark):
    target_df = spark.createDataFrame(
        [(key, "x", NOON) for key in (1, 2, 3)],
        "id int, note string, updated_at timestamp",
    )
    updates_df = spark.createDataFrame(
        [(1, None, NOW), (2, "x", NOW)], "id int, new string, changed_at timestamp"
    )
    assert to_sorted_rows(
        apply_updates(target_df, updates_df, {"note": F.col("new")})
    ) == [
        (1, None, NOW),
        (2, "x", NOW),
        (3, "x", NOON),
    ]
