"""Tests for atomic multi-table publishing and storage of intermediate results."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from platewise import Warehouse
from platewise.session import (
    clearing_spools,
    materialize,
    run_concurrently,
    shared_folder,
    spool,
)
from platewise.sources.partitioning import IDS_PER_PARTITION
from platewise.sources.warehouse import Append, Delete, SetCounter, Replace, Upsert
from tests.building import offset_time
from tests.comparing import to_sorted_rows


def create_versioned_df(spark, first_id: int, last_id: int, version: int = 0):
    return spark.range(first_id, last_id + 1, numPartitions=1).withColumn(
        "version", F.lit(version)
    )


def test_failed_write_publishes_no_changes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(Replace("good", create_versioned_df(spark, 1, 1)))
    failing_df = create_versioned_df(spark, 1, 1).select(
        F.raise_error("failed for the test").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="failed for the test"):
        warehouse.publish(
            Replace("good", create_versioned_df(spark, 2, 2)),
            Replace("bad", failing_df),
            SetCounter("batch", 1),
        )
    reader = Warehouse(spark, tmp_path)
    assert (reader.tables, reader.marks, to_sorted_rows(reader.read("good"))) == (
        ["good"],
        {},
        [(1, 0)],
    )


def test_stale_writer_cannot_publish_after_concurrent_commit(spark, tmp_path):
    stale_writer = Warehouse(spark, tmp_path)
    concurrent_writer = Warehouse(spark, tmp_path)
    concurrent_writer.publish(SetCounter("batch", 1))
    with pytest.raises(FileExistsError):
        stale_writer.publish(SetCounter("batch", 2))
    assert Warehouse(spark, tmp_path).marks == {"batch": 1}


def test_small_writes_are_compacted_into_few_directories(spark, tmp_path, settings):
    settings({IDS_PER_PARTITION: "3"})
    latest_versions = {}
    for step in range(15):
        warehouse = Warehouse(spark, tmp_path)
        assert warehouse.release == step
        first_id = step * 7 % 10
        warehouse.publish(
            Append("log", create_versioned_df(spark, step, step)),
            Upsert(
                "state",
                create_versioned_df(spark, first_id, first_id + 2, step),
                ["id"],
            ),
        )
        latest_versions |= dict.fromkeys(range(first_id, first_id + 3), step)
    assert to_sorted_rows(warehouse.read("log"), "id") == [
        (step,) for step in range(15)
    ]
    assert to_sorted_rows(warehouse.read("state")) == sorted(latest_versions.items())
    assert (len(warehouse.paths("log")), len(warehouse.paths("state"))) == (5, 4)

    warehouse.compact("state")
    assert to_sorted_rows(spark.read.parquet(*warehouse.paths("state"))) == sorted(
        latest_versions.items()
    )


def test_append_rewrites_only_affected_partition(spark, tmp_path, settings):
    settings({IDS_PER_PARTITION: "10"})
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(Append("log", create_versioned_df(spark, 0, 14)))
    warehouse.publish(Append("log", create_versioned_df(spark, 15, 24)))
    paths_before = set(warehouse.paths("log"))
    warehouse.publish(Append("log", create_versioned_df(spark, 25, 26)))
    warehouse.publish(Append("log", create_versioned_df(spark, 0, 0).limit(0)))
    paths_after = set(warehouse.paths("log"))
    assert (len(paths_before), len(paths_after), len(paths_before & paths_after)) == (
        3,
        3,
        2,
    )
    assert to_sorted_rows(warehouse.read("log"), "id") == [
        (row_id,) for row_id in range(27)
    ]


def test_writes_and_lookups_prune_partitions_and_obsolete_paths_are_safe_to_delete(
    spark, tmp_path, settings
):
    settings({IDS_PER_PARTITION: "10"})
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(Replace("state", create_versioned_df(spark, 0, 49)))
    warehouse.publish(Delete("state", create_versioned_df(spark, 40, 49), ["id"]))
    paths_before = set(warehouse.paths("state"))
    warehouse.publish(
        Upsert("state", create_versioned_df(spark, 12, 13, version=1), ["id"])
    )
    assert (
        len(paths_before) == 4
        and len(paths_before & set(warehouse.paths("state"))) == 3
    )

    matched_df = warehouse.look_up(
        "state", spark.createDataFrame([(12,), (35,)], "id long")
    )
    assert (
        to_sorted_rows(matched_df) == [(12, 1), (35, 0)]
        and len(matched_df.inputFiles()) == 2
    )

    assert [
        len(warehouse.obsolete_paths(retained_releases))
        for retained_releases in (3, 2, 1)
    ] == [0, 1, 2]
    for path in warehouse.obsolete_paths(keep=1):
        shutil.rmtree(path)
    assert to_sorted_rows(Warehouse(spark, tmp_path).read("state")) == [
        (n, int(n in (12, 13))) for n in range(40)
    ]


def test_upsert_removes_moved_row_from_old_partition(spark, warehouse_of):
    warehouse = warehouse_of(food_orders=[{}, {}])
    for days in (1, 2, 3):
        existing_df = warehouse.read("food_orders").where("id = 1")
        updated_df = existing_df.withColumn("order_time", F.lit(offset_time(days=days)))
        warehouse.publish(
            Upsert("food_orders", updated_df, ["id"], formerly=existing_df)
        )
    assert to_sorted_rows(warehouse.read("food_orders"), "id", "order_time") == [
        (1, offset_time(days=3)),
        (2, offset_time()),
    ]


def test_changes_overlay_base_dataset_without_modifying_it(spark, warehouse_of):
    warehouse = warehouse_of(staff=[{}, {}])
    snapshot = warehouse.chain()
    updated_df = warehouse.read("staff").where("id = 2").withColumn("name", F.lit("Cy"))
    warehouse.publish(Upsert("staff", updated_df, ["id"]))
    assert to_sorted_rows(warehouse.read("staff"), "id", "name") == [
        (1, "Bo"),
        (2, "Cy"),
    ]
    assert to_sorted_rows(snapshot.staff, "name") == [("Bo",), ("Bo",)]
    with pytest.raises(KeyError, match="no base"):
        Warehouse(spark, warehouse.folder).read("staff")


def test_publish_rejects_schema_mismatch_and_multiple_changes_per_table(
    spark, warehouse_of
):
    warehouse = warehouse_of()
    with pytest.raises(ValueError, match="columns and types"):
        warehouse.publish(Append("staff", create_versioned_df(spark, 1, 1)))
    with pytest.raises(ValueError, match="one change per table"):
        warehouse.publish(
            Append("log", create_versioned_df(spark, 1, 1)),
            Append("log", create_versioned_df(spark, 2, 2)),
        )


@pytest.mark.parametrize("keep", [materialize, spool])
def test_intermediate_results_survive_loss_of_shuffle_output_and_cache(spark, keep):
    random_uuid = F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID")).alias(
        "token"
    )
    materialized_df = keep(spark.range(100).select(random_uuid).repartition(4))
    rows_before = to_sorted_rows(materialized_df)
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert to_sorted_rows(materialized_df) == rows_before


def test_clearing_spools_deletes_only_files_created_in_its_scope(spark):
    def all_exist(files: list[str]) -> bool:
        return all(Path(urlparse(file).path).exists() for file in files)

    preexisting_files = spool(spark.range(1)).inputFiles()
    with clearing_spools(spark):
        [scoped_files] = run_concurrently(
            spark, lambda size: spool(spark.range(size)).inputFiles(), [1]
        )
        assert all_exist(scoped_files)
    assert all_exist(preexisting_files) and not all_exist(scoped_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
