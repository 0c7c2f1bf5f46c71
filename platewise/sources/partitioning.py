"""Partitioning scheme for stored tables, so updates and lookups touch only the relevant partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from platewise.functions.dates import utc_date

IDS_PER_PARTITION = "spark.platewise.idsPerPartition"
DEFAULT_IDS_PER_PARTITION = 2**20

# Days and id ranges map to partitions modulo this value, which bounds the partition count.
MAX_PARTITIONS = 4096

# Tables not listed here are partitioned by ``id``, or by their first column if they have no ``id``.
PARTITION_COLUMNS = {
    "food_orders": "order_time",
    "order_archive": "order_time",
    "expenses": "expense_date",
    "closed_days": "business_date",
    "daily_summaries": "business_date",
    "purchase_orders": "business_date",
    "inventory_logs": "business_date",
    "performance_reports": "start_date",
    "running_daily_revenue": "order_date",
    "counted_visits": "order_date",
    "delivery_punctuality": "order_date",
    "hourly_sales": "hour_start",
    "menu_items": "restaurant_id",
    "inventory_items": "restaurant_id",
    "stock_draws": "restaurant_id",
    "stock_deductions": "restaurant_id",
    "stock_returns": "restaurant_id",
    "low_stock_alerts": "restaurant_id",
    "status_request_log": "order_id",
    "customer_update_log": "customer_id",
    "customer_audit_log": "customer_id",
}


def get_partition_column(table_name: str, schema: StructType) -> StructField:
    return schema[
        PARTITION_COLUMNS.get(table_name, "id" if "id" in schema.names else 0)
    ]


def compute_partition_number(field: StructField, ids_per_partition: int) -> Column:
    """Compute a row's partition from its UTC date or id range. Both grow over time, so recent rows are colocated."""
    builders_by_type = {
        TimestampType(): lambda: F.unix_date(utc_date(field.name)),
        DateType(): lambda: F.unix_date(field.name),
        LongType(): lambda: F.call_function(
            "div", F.col(field.name), F.lit(ids_per_partition)
        ),
    }
    bucket = builders_by_type.get(field.dataType, lambda: F.lit(0))()
    return F.pmod(F.zeroifnull(bucket), F.lit(MAX_PARTITIONS)).cast("int")
