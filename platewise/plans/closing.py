"""End-of-day close and order archiving jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import (
    explode_date_range,
    to_utc,
    timestamp_literal,
    utc_date,
)
from platewise.functions.numbers import zero_if_null
from platewise.operators.archive import closed_orders, archivable_orders
from platewise.operators.joins import union_all
from platewise.plans.purchasing import PURCHASE_ORDERS, purchase_changes
from platewise.plans.reporting import PERFORMANCE_REPORTS, build_report_append
from platewise.reports.days import SITE_DAY_KEY, revenue_for_days
from platewise.reports.periods import with_headlines
from platewise.reports.scope import Scope
from platewise.session import materialize
from platewise.sources.chain import Chain, order_headers
from platewise.sources.schema import ORDER_ARCHIVE
from platewise.sources.warehouse import (
    Append,
    Change,
    Delete,
    SetCounter,
    Upsert,
    Warehouse,
)

DAILY_SUMMARIES = "daily_summaries"

# Days that have completed every step of a close. A backfill writes a summary but adds no row here.
CLOSED_DAYS = "closed_days"

# The run id shared by the daily reports of all closes.
CLOSING_RUN = "close"


def close_days(
    warehouse: Warehouse, site_days: DataFrame, as_of: datetime
) -> DataFrame:
    """Atomically close every (``restaurant_id``, ``business_date``) pair that is still open.

    Closing a day reorders the site's low stock, writes a daily report and a summary, and archives the
    day's finished orders, regardless of earlier reports or backfills. Returns the stored closing records
    for all of ``site_days``.
    """
    chain = warehouse.chain()
    site_days = materialize(site_days.select(*SITE_DAY_KEY).dropna().distinct())
    requested_scope = Scope(site_days, "business_date")
    open_days, scope = site_days, requested_scope
    if warehouse.has(CLOSED_DAYS):
        open_days = materialize(
            warehouse.missing_from(CLOSED_DAYS, site_days, SITE_DAY_KEY)
        )
        scope = Scope(open_days, "business_date")
    # Materialize the orders so the report, summary and archive steps share a single scan.
    scoped_chain = chain.with_tables(
        food_orders=materialize(
            closed_orders(scope.of_orders(chain.food_orders), open_days)
        )
    )
    day = F.col("business_date")
    periods = open_days.select(
        "restaurant_id", day.alias("start_date"), day.alias("end_date")
    )
    warehouse.publish(
        lambda: [
            build_report_append(chain, periods, CLOSING_RUN, as_of, scope, scoped_chain)
        ],
        lambda: [
            Upsert(
                DAILY_SUMMARIES,
                revenue_for_days(scoped_chain, open_days, scope),
                SITE_DAY_KEY,
            )
        ],
        lambda: _build_archive_changes(warehouse, scoped_chain, open_days, scope),
        lambda: purchase_changes(
            warehouse,
            chain,
            open_days.withColumn("ordered_on", utc_date(timestamp_literal(as_of))),
        ),
        Append(CLOSED_DAYS, open_days),
    )
    return _build_closing_record(warehouse, site_days, requested_scope)


def close_chain(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Run the nightly ``close_days`` job for all active sites and the UTC day before ``as_of``."""
    yesterday = to_utc(as_of).date() - timedelta(days=1)
    return close_days(
        warehouse,
        warehouse.chain().active_sites.withColumn("business_date", F.lit(yesterday)),
        as_of,
    )


def backfill(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    days_per_release: int | None = None,
) -> DataFrame:
    """Backfill missed closes by summarizing and archiving each day in a date range for all active sites.

    Creates no purchase orders, since they would duplicate today's. With ``days_per_release`` the range
    is published in batches, so an interruption loses at most one batch. Summaries are computed from both
    live and archived orders, so reprocessing a day corrects its summary and never resets it to zero.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    num_days = (end_date - start_date).days + 1
    batch_size = days_per_release or num_days
    sites = warehouse.chain().active_sites
    checkpoint_key = f"backfill {start_date} {end_date}"
    for offset in range(
        warehouse.marks.get(checkpoint_key, 0) % num_days, num_days, batch_size
    ):
        end_offset = min(offset + batch_size, num_days)
        batch_start = start_date + timedelta(offset)
        batch_end = start_date + timedelta(end_offset - 1)
        chain = warehouse.chain()
        site_days = sites.withColumn(
            "business_date", explode_date_range(batch_start, batch_end)
        )
        warehouse.publish(
            Upsert(DAILY_SUMMARIES, revenue_for_days(chain, site_days), SITE_DAY_KEY),
            partial(
                _build_archive_changes,
                warehouse,
                chain,
                sites,
                Scope(site_days, "business_date"),
            ),
            SetCounter(checkpoint_key, end_offset),
        )
    in_range = warehouse.read(DAILY_SUMMARIES).where(
        F.col("business_date").between(start_date, end_date)
    )
    summaries = in_range.join(sites, "restaurant_id", "left_semi")
    return _with_archived_orders(warehouse, summaries, Scope(in_range, "business_date"))


def archive_orders(warehouse: Warehouse, site_days: DataFrame) -> DataFrame:
    """Move the finished orders of the given days to the archive. Returns where each order is stored.

    Order lines, deliveries and reviews are not archived.
    """
    site_day_keys = site_days.select(*SITE_DAY_KEY)
    warehouse.publish(
        *_build_archive_changes(
            warehouse,
            warehouse.chain(),
            site_day_keys,
            Scope(site_day_keys, "business_date"),
        )
    )
    all_orders = union_all(
        warehouse.read(table).withColumn("stored_in", F.lit(location))
        for location, table in (("live", "food_orders"), ("archive", ORDER_ARCHIVE))
    )
    detail_cols = ["order_time", "status", "total_amount", "updated_at"]
    return order_headers(all_orders, "stored_in", *detail_cols).select(
        "order_id", "stored_in", "restaurant_id", *detail_cols
    )


def _build_archive_changes(
    warehouse: Warehouse, chain: Chain, closed_keys: DataFrame, scope: Scope
) -> list[Change]:
    """Build the archive changes. Only days in ``scope`` are read, and only those with deletions are rewritten."""
    staged_orders = warehouse.stage(
        ORDER_ARCHIVE,
        archivable_orders(scope.of_orders(chain.food_orders), closed_keys),
    )
    return [
        Append(ORDER_ARCHIVE, staged_orders),
        Delete("food_orders", staged_orders, ["id"]),
    ]


def _with_archived_orders(
    warehouse: Warehouse, summaries: DataFrame, scope: Scope
) -> DataFrame:
    archived_counts = (
        scope.of_orders(warehouse.read(ORDER_ARCHIVE))
        .groupBy("restaurant_id", utc_date("order_time").alias("business_date"))
        .agg(F.count("*").alias("archived_orders"))
    )
    return summaries.join(archived_counts, SITE_DAY_KEY, "left").withColumn(
        "archived_orders", zero_if_null("archived_orders")
    )


def _build_closing_record(
    warehouse: Warehouse, site_days: DataFrame, scope: Scope
) -> DataFrame:
    """Join each daily summary with its archived order count, purchase order count and reported revenue."""

    def read_in_scope(table: str, date_col: str = "business_date") -> DataFrame:
        return warehouse.read(table).where(scope.has_site & scope.has_day(date_col))

    purchase_counts = (
        read_in_scope(PURCHASE_ORDERS)
        .groupBy(*SITE_DAY_KEY)
        .agg(F.count("*").alias("purchase_orders"))
    )
    reports = with_headlines(
        read_in_scope(PERFORMANCE_REPORTS, "start_date").where(
            F.col("run_id") == CLOSING_RUN
        )
    )
    report_revenue = reports.select(
        "restaurant_id",
        F.col("start_date").alias("business_date"),
        F.col("total_revenue").alias("report_revenue"),
    )
    return (
        _with_archived_orders(
            warehouse,
            read_in_scope(DAILY_SUMMARIES).join(site_days, SITE_DAY_KEY, "left_semi"),
            scope,
        )
        .join(purchase_counts, SITE_DAY_KEY, "left")
        .join(report_revenue, SITE_DAY_KEY, "left")
        .withColumn("purchase_orders", zero_if_null("purchase_orders"))
    )
