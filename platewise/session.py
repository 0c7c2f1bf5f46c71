"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from types import ModuleType
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

# Applied to every session the library uses, unless already set by the user.
DEFAULT_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow duplicate keys in JSON objects and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike INT96, microsecond timestamps carry statistics, so readers can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied only to sessions started by the library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams checkpoint every micro-batch and would otherwise fill the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # No job adds JARs to its session, so all sessions can share one codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

ROWS_PER_TASK = "spark.platewise.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000

CONCURRENT_ACTIONS = 10

_spool_paths: ContextVar[list[str]] = ContextVar("spools made within clearing_spools")


def start_session(
    app_name: str = "platewise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(
    spark: SparkSession, settings: Mapping[str, str] = DEFAULT_SETTINGS
) -> SparkSession:
    """Apply ``settings`` to the session without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for splitting up order-dependent work."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting, and then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if checkpoint_dir is None:
            checkpoint_dir = tempfile.mkdtemp(prefix="platewise-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so they are computed once and survive executor loss."""
    shared_folder(rows.sparkSession)
    # toDF assigns new attribute ids, so the result can be joined back to its source without ambiguity.
    return rows.toDF(*rows.columns).checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, so the optimizer sees their actual size.

    Below the broadcast threshold, Spark then broadcasts the rows without first shuffling the other side
    of the join; otherwise it shuffles both sides. A checkpoint (see ``materialize``) keeps its source
    plan's size estimate, which every join multiplies. In a loop, that estimate grows until planning stalls.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(write_spool(rows))


def spool_by(rows: DataFrame, *partition_cols: str, key: str) -> DataFrame:
    """Spool ``rows`` partitioned by the low-cardinality ``partition_cols`` to enable partition pruning.

    A partitioned write requires a sort, so rows are first rebalanced by ``key`` into dedicated tasks of bounded size.
    """
    path = fresh_folder(rows.sparkSession, "spool")
    rows.hint("rebalance", key).write.partitionBy(*partition_cols).parquet(path)
    _spool_paths.get([]).append(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_spool(rows: DataFrame) -> str:
    """Write intermediate rows to a new Parquet directory and return its path."""
    path = fresh_folder(rows.sparkSession, "spool")
    rows.write.parquet(path)
    _spool_paths.get([]).append(path)
    return path


@contextmanager
def clearing_spools(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the spools written inside the block. DataFrames that depend on them become unreadable."""
    created_paths: list[str] = []
    token = _spool_paths.set(created_paths)
    try:
        yield
    finally:
        _spool_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run one Spark action per input concurrently to keep the cluster busy."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in inputs
        ]
        return [future.result() for future in futures]


def register_module_by_value(module: ModuleType) -> None:
    """Register a self-contained module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(module)
