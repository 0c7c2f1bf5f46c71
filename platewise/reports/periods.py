"""Period reports, keyed by ``restaurant_id``, ``start_date`` and ``end_date`` (both dates inclusive).

Periods may overlap, so joining them to orders would duplicate a busy site's orders once per period.
Instead, each section pre-aggregates its facts into additive metrics per site and day, and periods are
joined to those. The full report unions the metrics of all sections and joins once. The join key is the
site and a date bucket, so a site with years of history is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.business import (
    arrived_on_time,
    has_status,
    is_satisfied,
    needs_reorder,
)
from platewise.functions.dates import MICROS_PER_MINUTE, utc_date
from platewise.functions.documents import to_json
from platewise.functions.numbers import (
    TOTAL_TYPE,
    zero_if_null,
    percent,
    ratio,
    total,
    sum_where,
)
from platewise.operators.joins import min_max_predicate, join_on_groups, union_all
from platewise.operators.kitchen import orders_with_prep_stats
from platewise.operators.versions import get_valid_expenses, get_valid_reviews
from platewise.reports.scope import Scope
from platewise.session import run_concurrently
from platewise.sources.chain import Chain, order_headers

PERIOD_KEY = ["restaurant_id", "start_date", "end_date"]

# Date buckets wrap modulo NUM_BUCKET_KEYS, which bounds the number of join keys for a period of any length.
DAYS_PER_BUCKET = 16
NUM_BUCKET_KEYS = 128


@dataclass(frozen=True)
class Section:
    """One section of the performance report.

    ``figures`` holds additive metrics per ``restaurant_id`` and ``day``; a null day applies to every period.
    ``measures`` are expressions over a period's summed metrics, which are all null if the period has no rows.
    """

    figures: DataFrame
    measures: dict[str, Column]


def requested_periods(requests: DataFrame) -> DataFrame:
    """Return the distinct periods in report requests."""
    return (
        requests.where(F.col("kind") == "report")
        .select(*PERIOD_KEY)
        .dropna()
        .distinct()
    )


def revenue_section(chain: Chain, scope: Scope) -> Section:
    """Build revenue, order and customer metrics from orders of every status.

    The distinct customer count is made additive by counting only each customer's first visit in the
    period: the visit whose previous visit (``seen_on``), if any, falls before the period.
    """
    visit_window = Window.partitionBy("restaurant_id", "customer_id").orderBy("day")
    return Section(
        scope.of_orders(chain.orders)
        .groupBy("restaurant_id", "customer_id", utc_date("order_time").alias("day"))
        .agg(total("total_amount").alias("revenue"), F.count("*").alias("orders"))
        .withColumn("seen_on", F.lag("day").over(visit_window))
        .groupBy("restaurant_id", "day", "seen_on")
        .agg(
            total("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.count("*").alias("visits"),
        ),
        {
            "total_revenue": F.col("revenue").cast(TOTAL_TYPE),
            "total_orders": zero_if_null("orders"),
            "unique_customers": zero_if_null("visits"),
            "avg_order_value": ratio("revenue", "orders"),
        },
    )


def satisfaction_section(chain: Chain, scope: Scope) -> Section:
    """Build rating metrics for each site's orders, by review date.

    An edit can move a review out of the period, so review versions are filtered by id rather than by date.
    """
    reviews_in_range = chain.reviews.where(scope.has_time("review_date"))
    orders = order_headers(chain.orders).where(
        scope.has_site & min_max_predicate(reviews_in_range.select("order_id"))
    )
    return Section(
        get_valid_reviews(
            chain.reviews.where(min_max_predicate(reviews_in_range.select("id")))
        )
        .join(orders, "order_id")
        .groupBy("restaurant_id", utc_date("review_date").alias("day"))
        .agg(
            F.count("*").alias("reviews"),
            F.sum("rating").alias("stars"),
            F.count_if(is_satisfied()).alias("satisfied"),
        ),
        {
            "avg_rating": ratio("stars", "reviews"),
            "satisfaction_rate": percent("satisfied", "reviews"),
        },
    )


def operations_section(chain: Chain, scope: Scope) -> Section:
    """Build preparation time and on-time delivery metrics for orders with at least one line.

    Each line is weighted by its order's number of delivery attempts, or 1 if there are none. An attempt
    counts against the on-time rate unless it was delivered by the estimated time.
    """
    orders = scope.of_orders(chain.orders)
    in_order_id_range = min_max_predicate(order_headers(orders).select("order_id"))
    delivery_stats = (
        chain.deliveries.where(in_order_id_range)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(has_status("delivered") & arrived_on_time()).alias("punctual"),
        )
    )
    weight = F.coalesce("attempts", F.lit(1)).cast("double")
    return Section(
        orders_with_prep_stats(orders, chain.order_items.where(in_order_id_range))
        .join(delivery_stats, "order_id", "left")
        .groupBy("restaurant_id", utc_date("order_time").alias("day"))
        .agg(
            *(
                F.sum(F.col(name) * weight).alias(name)
                for name in ("preparation_micros", "timed_lines")
            ),
            *(F.sum(name).alias(name) for name in ("attempts", "punctual")),
        ),
        {
            "avg_preparation_time": ratio("preparation_micros", "timed_lines")
            / MICROS_PER_MINUTE,
            "on_time_delivery_rate": percent("punctual", "attempts"),
        },
    )


def stock_section(chain: Chain, scope: Scope) -> Section:
    """Build metrics for each site's current stock, regardless of the period."""
    fill = ratio("quantity", "reorder_level")
    return Section(
        chain.inventory_items.where(scope.has_site)
        .groupBy("restaurant_id")
        .agg(
            F.count_if(needs_reorder()).alias("low_items"),
            F.sum(fill).alias("fill"),
            F.count(fill).alias("fills"),
        )
        .withColumn("day", F.lit(None).cast("date")),
        {
            "low_stock_items": zero_if_null("low_items"),
            "avg_stock_level": percent("fill", "fills"),
        },
    )


def expense_section(chain: Chain, scope: Scope) -> Section:
    """Build total, staff and inventory expense metrics. All three are null if there are no expenses."""
    amounts = {
        "total_expenses": total("amount"),
        "staff_expenses": sum_where(F.col("category") == "staff", "amount"),
        "inventory_expenses": sum_where(F.col("category") == "inventory", "amount"),
    }
    return Section(
        get_valid_expenses(
            chain.expenses.where(scope.has_site & scope.has_day("expense_date"))
        )
        .groupBy("restaurant_id", F.col("expense_date").alias("day"))
        .agg(*(amount.alias(name) for name, amount in amounts.items())),
        {name: F.col(name).cast(TOTAL_TYPE) for name in amounts},
    )


# Section builders by JSON key, in the order they appear in the full report.
SECTIONS = {
    "revenue": revenue_section,
    "customer_satisfaction": satisfaction_section,
    "operations": operations_section,
    "inventory": stock_section,
    "expenses": expense_section,
}


def report_section(
    chain: Chain, periods: DataFrame, build_section: Callable[[Chain, Scope], Section]
) -> DataFrame:
    """Compute one section's measures for each of the distinct ``periods``, including empty or reversed ones."""
    section = build_section(chain, Scope(periods, "start_date", "end_date"))
    return _compute_measures(
        _sum_metrics_by_period(periods, [section]), PERIOD_KEY, [section]
    )


def performance_reports(
    chain: Chain,
    periods: DataFrame,
    deltas: DataFrame | None = None,
    scope: Scope | None = None,
    narrowed: Chain | None = None,
) -> DataFrame:
    """Add the full report to each row of ``periods`` as a JSON string in ``report_data``, one object per section.

    If ``deltas`` is given, rows must have a ``request_id`` and may repeat a period. Each request's deltas
    are added to the stored metrics. Callers may pass a precomputed ``scope`` for the periods, and
    ``narrowed``, the chain already filtered to the orders placed in them.
    """
    scope = scope or Scope(periods, "start_date", "end_date")
    # Reviews need the unfiltered chain, since they may refer to orders placed before the period.
    sources = dict.fromkeys(SECTIONS.values(), narrowed or chain) | {
        satisfaction_section: chain
    }
    sections = run_concurrently(
        chain.spark, lambda builder: builder(sources[builder], scope), SECTIONS.values()
    )
    report_fields = {"period": ["start_date", "end_date"]}
    report_fields |= {
        name: list(section.measures) for name, section in zip(SECTIONS, sections)
    }
    margin = percent(F.col("total_revenue") - F.col("total_expenses"), "total_revenue")
    report_fields["expenses"].append(margin.alias("profit_margin"))
    report = to_json(
        *(F.struct(*fields).alias(name) for name, fields in report_fields.items())
    )

    if deltas is None:
        sums = _sum_metrics_by_period(periods, sections)
    else:
        stored = join_on_groups(
            periods,
            _sum_metrics_by_period(periods.select(*PERIOD_KEY).distinct(), sections),
            PERIOD_KEY,
        )
        delta_cols = deltas.drop("request_id").columns
        sums = stored.join(
            deltas.select("request_id", F.struct(*delta_cols).alias("more")),
            "request_id",
            "left",
        )
        sums = sums.withColumns(
            {
                c: F.coalesce(F.col(c) + F.col("more")[c], c, F.col("more")[c])
                for c in delta_cols
            }
        )
    return _compute_measures(sums, periods.columns, sections).select(
        *periods.columns, report.alias("report_data")
    )


def with_headlines(reports: DataFrame) -> DataFrame:
    """Extract the key measures from each stored report's JSON into typed columns."""
    headline_schema = """
        revenue struct<total_revenue: decimal(20,2), total_orders: bigint, unique_customers: bigint>,
        customer_satisfaction struct<avg_rating: double>,
        operations struct<avg_preparation_time: double, on_time_delivery_rate: double>,
        inventory struct<low_stock_items: bigint>,
        expenses struct<total_expenses: decimal(20,2), profit_margin: double>
    """
    parsed = reports.withColumn("report", F.from_json("report_data", headline_schema))
    measure_cols = [
        f"report.{section}.*" for section in parsed.schema["report"].dataType.names
    ]
    return parsed.select(
        *reports.drop("report_data").columns, *measure_cols, "report_data"
    )


def is_in_period() -> Column:
    return F.col("day").isNull() | F.col("day").between(
        F.col("start_date"), F.col("end_date")
    )


def is_first_visit() -> Column:
    return F.col("seen_on").isNull() | (F.col("seen_on") < F.col("start_date"))


def _sum_metrics_by_period(
    periods: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    """Sum the sections' metrics for each row of ``periods``. Metrics with a null day use bucket key -1."""

    def date_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / DAYS_PER_BUCKET)

    metrics = union_all(section.figures for section in sections).withColumnRenamed(
        "restaurant_id", "site"
    )
    metric_exprs = {
        name: F.col(name) for name in metrics.drop("site", "day", "seen_on").columns
    }
    if "visits" in metric_exprs:
        metric_exprs["visits"] = F.when(is_first_visit(), F.col("visits"))

    start = date_bucket("start_date")
    buckets = F.sequence(
        start,
        F.greatest(
            start, F.least(date_bucket("end_date"), start + NUM_BUCKET_KEYS - 1)
        ),
    )
    bucket_keys = F.array_append(
        F.transform(buckets, lambda bucket: F.pmod(bucket, NUM_BUCKET_KEYS)), -1
    )
    same_bucket = F.col("stretch") == F.coalesce(
        F.pmod(date_bucket("day"), NUM_BUCKET_KEYS), F.lit(-1)
    )
    return (
        periods.withColumn("stretch", F.explode(bucket_keys))
        .join(
            metrics,
            (F.col("site") == F.col("restaurant_id")) & same_bucket & is_in_period(),
            "left",
        )
        .groupBy(*periods.columns)
        .agg(*(F.sum(expr).alias(name) for name, expr in metric_exprs.items()))
    )


def _compute_measures(
    sums: DataFrame, keys: Sequence[str], sections: Sequence[Section]
) -> DataFrame:
    return sums.select(
        *keys,
        *(
            expr.alias(name)
            for section in sections
            for name, expr in section.measures.items()
        ),
    )
