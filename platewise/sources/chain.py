"""A consistent snapshot of a restaurant chain's tables."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.business import has_status
from platewise.operators.joins import as_lookup
from platewise.session import apply_defaults
from platewise.sources.schema import ORDER_ARCHIVE, TABLES


def table_path(data_dir: str, table_name: str, file_format: str = "parquet") -> str:
    """Return the path of a table's file or directory, named after the table and its format."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.{file_format}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, avoiding schema inference from the file footers."""
    return spark.read.schema(TABLES[table_name].schema).parquet(
        table_path(data_dir, table_name)
    )


class Chain:
    """A restaurant chain's tables as DataFrames: ``chain.food_orders``, ``chain.reviews`` and so on.

    A table's files are listed once, on first use, so everything computed from one ``Chain`` sees
    the same rows even if new files arrive later.
    """

    def __init__(
        self,
        spark: SparkSession,
        reader: Callable[[str], DataFrame],
        has_archive: bool = False,
        reopen: Callable[[], Chain] | None = None,
    ):
        self.spark = apply_defaults(spark)
        self.has_archive = has_archive
        self._read = cache(reader)
        self._reading = threading.Lock()
        self._count = cache(lambda name: self.table(name).count())
        self._reopen = reopen or (lambda: Chain(spark, reader, has_archive))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Chain:
        """Create a chain backed by the Parquet tables in ``data_dir``."""
        return cls(spark, lambda table_name: read_table(spark, data_dir, table_name))

    def table(self, name: str) -> DataFrame:
        with self._reading:
            return self._read(name)

    def row_count(self, name: str) -> int:
        return self._count(name)

    def lookup(self, name: str, df: DataFrame) -> DataFrame:
        """Apply ``as_lookup`` to ``df``, using the named table's row count as an approximate upper bound."""
        return as_lookup(df, self.row_count(name))

    def reopened(self) -> Chain:
        """Return a new snapshot of the same tables, including files and releases added since this one."""
        return self._reopen()

    def with_tables(self, **tables: DataFrame) -> Chain:
        """Return a copy of this chain with the named tables overridden by the given DataFrames."""
        return Chain(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
            self.has_archive,
            reopen=lambda: self.reopened().with_tables(**tables),
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    @property
    def orders(self) -> DataFrame:
        """Live and archived orders. Reports read both, so they retain full history after a daily close."""
        live_orders = self.food_orders
        return (
            live_orders.unionByName(self.table(ORDER_ARCHIVE))
            if self.has_archive
            else live_orders
        )

    @property
    def delivered_orders(self) -> DataFrame:
        """Delivered orders, which count toward revenue."""
        return self.orders.where(has_status("delivered"))

    @property
    def sites(self) -> DataFrame:
        """``restaurants`` with ``id`` and ``name`` renamed to match other tables and reports."""
        return self.restaurants.withColumnsRenamed(
            {"id": "restaurant_id", "name": "restaurant_name"}
        )

    @property
    def site_names(self) -> DataFrame:
        return self.sites.select("restaurant_id", "restaurant_name")

    @property
    def active_sites(self) -> DataFrame:
        return self.sites.where(has_status("active")).select("restaurant_id")


def order_headers(orders: DataFrame, *columns) -> DataFrame:
    """Select ``id`` as ``order_id`` (the join key of child tables), ``restaurant_id`` and ``columns``."""
    return orders.select(F.col("id").alias("order_id"), "restaurant_id", *columns)
