"""Executive dashboard datasets: chain-wide KPIs and site comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.business import arrived_on_time, has_status
from platewise.functions.dates import utc_month
from platewise.functions.geo import has_valid_coordinates
from platewise.functions.numbers import (
    TOTAL_TYPE,
    growth_percent,
    zero_if_null,
    percent,
    percent_of_rows,
    total,
)
from platewise.operators.accounts import monthly_profit, aggregate_sales
from platewise.operators.components import label_components
from platewise.operators.joins import join_on_groups
from platewise.operators.proximity import build_proximity_graph
from platewise.operators.running import exact_percentile, rank_values
from platewise.operators.versions import get_valid_expenses, get_valid_reviews
from platewise.session import materialize
from platewise.sources.chain import Chain


def executive_summary(chain: Chain) -> DataFrame:
    """Compute chain-wide KPIs for each month with a delivered order."""
    sales = chain.delivered_orders.groupBy(utc_month("order_time").alias("month")).agg(
        F.count("*").alias("total_orders"),
        total("total_amount").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    expenses = get_valid_expenses(chain.expenses).groupBy(
        F.trunc("expense_date", "month").alias("month")
    )
    reviews = get_valid_reviews(chain.reviews).groupBy(
        utc_month("review_date").alias("month")
    )
    deliveries = chain.deliveries.where(has_status("delivered")).groupBy(
        utc_month("pickup_time").alias("month")
    )
    total_expenses = zero_if_null("spent", TOTAL_TYPE)
    # An unpartitioned window is safe here because there is only one row per calendar month.
    previous_revenue = F.lag("total_revenue").over(Window.orderBy("month"))
    return (
        sales.join(expenses.agg(total("amount").alias("spent")), "month", "left")
        .join(reviews.agg(F.avg("rating").alias("avg_rating")), "month", "left")
        .join(
            deliveries.agg(percent_of_rows(arrived_on_time()).alias("on_time_rate")),
            "month",
            "left",
        )
        .select(
            *sales.columns,
            total_expenses.alias("total_expenses"),
            (F.col("total_revenue") - total_expenses)
            .cast(TOTAL_TYPE)
            .alias("net_profit"),
            "avg_rating",
            "on_time_rate",
            growth_percent("total_revenue", previous_revenue).alias(
                "revenue_growth_percent"
            ),
        )
    )


def site_peer_benchmark(chain: Chain) -> DataFrame:
    """Compare each site's monthly revenue and profit with the medians for sites of the same type and cuisine.

    Sites with equal profit share a ``profit_rank``.
    """
    peer_keys = ["month", "type", "cuisine_type"]
    site_months = materialize(
        monthly_profit(chain.delivered_orders, chain.expenses)
        .join(chain.sites, "restaurant_id")
        .select("restaurant_id", *peer_keys, "revenue", "net_profit")
    )
    amounts = site_months.unpivot(
        peer_keys, ["revenue", "net_profit"], "measure", "amount"
    )
    ranked = materialize(rank_values(amounts, [*peer_keys, "measure"], "amount"))
    medians = (
        ranked.groupBy(*peer_keys, "measure")
        .agg(exact_percentile("amount", 0.5).alias("median"))
        .groupBy(*peer_keys)
        .agg(
            F.max(F.when(F.col("measure") == "revenue", F.col("median"))).alias(
                "peer_median_revenue"
            ),
            F.max(F.when(F.col("measure") == "net_profit", F.col("median"))).alias(
                "peer_median_profit"
            ),
        )
    )
    profit_ranks = ranked.where(F.col("measure") == "net_profit").select(
        *peer_keys,
        F.col("amount").alias("net_profit"),
        F.col("group_rows").alias("peer_count"),
        (F.col("group_rows") - F.col("rows_below") - F.col("rows_equal") + 1).alias(
            "profit_rank"
        ),
    )
    return join_on_groups(
        join_on_groups(site_months, profit_ranks, [*peer_keys, "net_profit"]),
        medians,
        peer_keys,
    ).select(
        "restaurant_id",
        "month",
        "revenue",
        "net_profit",
        "peer_count",
        "peer_median_revenue",
        "peer_median_profit",
        "profit_rank",
    )


def sales_by_area(chain: Chain, cell_degrees: float = 0.25) -> DataFrame:
    """Compute revenue and revenue share per latitude/longitude grid cell, based on site location."""
    cells = (
        aggregate_sales(chain.delivered_orders, "restaurant_id")
        .join(chain.sites.where(has_valid_coordinates("location")), "restaurant_id")
        .groupBy(
            F.floor(F.col("location.lon") / cell_degrees).alias("cell_x"),
            F.floor(F.col("location.lat") / cell_degrees).alias("cell_y"),
        )
        .agg(
            F.count("*").alias("site_count"),
            F.sum("order_count").alias("order_count"),
            total("revenue").alias("revenue"),
        )
    )
    cells = materialize(cells)
    return cells.withColumn(
        "revenue_share_percent",
        percent("revenue", cells.agg(F.sum("revenue")).scalar()),
    )


def site_market_areas(chain: Chain, radius_m: float = 5000) -> DataFrame:
    """Compute each site's market share, where a market is a connected component of the site proximity graph.

    A market is identified by its lowest site id. A site without a location forms its own market.
    """
    sites, edges = build_proximity_graph(
        chain.sites.select("restaurant_id", "location"), "restaurant_id", radius_m
    )
    labeled_sites = materialize(
        label_components(sites, "block", edges)
        .join(
            aggregate_sales(chain.delivered_orders, "restaurant_id"),
            "restaurant_id",
            "left",
        )
        .select(
            "restaurant_id",
            "component",
            zero_if_null("revenue", TOTAL_TYPE).alias("site_revenue"),
        )
    )
    markets = labeled_sites.groupBy("component").agg(
        F.min("restaurant_id").alias("market_id"),
        F.count("*").alias("market_sites"),
        total("site_revenue").alias("market_revenue"),
    )
    return join_on_groups(labeled_sites, markets, ["component"]).select(
        "restaurant_id",
        "market_id",
        "market_sites",
        "site_revenue",
        "market_revenue",
        percent("site_revenue", "market_revenue").alias("market_share_percent"),
    )
