"""Customer dashboard datasets: customer value, retention and profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import documents
from platewise.functions.business import customer_segment, has_status, normalize_label
from platewise.functions.dates import utc_date, utc_month, utc_week
from platewise.functions.numbers import TOTAL_TYPE, zero_if_null, percent, ratio, total
from platewise.operators.accounts import purchases_per_customer, aggregate_sales
from platewise.operators.components import label_components
from platewise.operators.joins import join_on_groups
from platewise.operators.running import rank_values
from platewise.session import materialize
from platewise.sources.chain import Chain, order_headers

SCORE_BANDS = 5

# Statuses of orders that have not been dispatched yet.
PRE_DISPATCH_STATUSES = ("pending", "confirmed", "preparing", "ready")


def compute_rfm_metrics(chain: Chain, as_of_date: date) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``total_spent`` for each known customer with a delivered order."""
    return (
        purchases_per_customer(chain.delivered_orders)
        .join(
            chain.customers.select(F.col("id").alias("customer_id")),
            "customer_id",
            "left_semi",
        )
        .withColumn(
            "recency_days", F.datediff(F.lit(as_of_date), utc_date("last_order_time"))
        )
        .select("customer_id", "recency_days", "order_count", "total_spent")
    )


def customer_rfm(chain: Chain, as_of_date: date) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, by exact percentile rank.

    Ties get the same score. Only distinct values are ranked, to find the minimum value for each score.
    Customers are then compared against those thresholds (at most fifteen) without a shuffle.
    """
    rfm_df = materialize(compute_rfm_metrics(chain, as_of_date))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("total_spent"),
    }
    metrics = {
        score_col: metric.cast("decimal(22,2)") for score_col, metric in metrics.items()
    }
    metric_values = rfm_df.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintile = 1 + F.call_function(
        "div", F.col("rows_below") * SCORE_BANDS, F.col("group_rows")
    ).cast("int")
    bands = rank_values(metric_values, ["score"], "merit").groupBy(
        "score", quintile.alias("points")
    )
    thresholds = bands.agg(F.min("merit")).collect()

    def compute_score(score_col: str) -> Column:
        candidates = (
            F.when(metrics[score_col] >= threshold, score)
            for name, score, threshold in thresholds
            if name == score_col
        )
        return F.array_max(F.array(F.lit(1), *candidates))

    return rfm_df.withColumns(
        {score_col: compute_score(score_col) for score_col in metrics}
    )


def cohort_retention(chain: Chain) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first delivered order."""
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    # Every customer is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        aggregate_sales(
            chain.delivered_orders, "customer_id", utc_week("order_time").alias("week")
        )
        .withColumn("cohort_week", first_week)
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
        )
        .withColumn("retention_percent", percent("active_customers", "cohort_size"))
    )


def segment_migration(chain: Chain) -> DataFrame:
    """Aggregate each month's buyers by their spend segment at the start and end of the month.

    First-time buyers start in segment 'None'. Customers with no orders that month cannot change segment
    and are excluded.
    """
    prior_months = (
        Window.partitionBy("customer_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_spend = F.col("spent_before")
    return (
        aggregate_sales(
            chain.delivered_orders,
            "customer_id",
            utc_month("order_time").alias("month"),
        )
        .withColumn("spent_before", F.sum("revenue").over(prior_months))
        .join(chain.customers.select(F.col("id").alias("customer_id")), "customer_id")
        .groupBy(
            "month",
            F.when(prior_spend.isNull(), "None")
            .otherwise(customer_segment(prior_spend))
            .alias("from_segment"),
            customer_segment(F.zeroifnull(prior_spend) + F.col("revenue")).alias(
                "to_segment"
            ),
        )
        .agg(F.count("*").alias("customer_count"), total("revenue").alias("revenue"))
    )


def allergen_conflicts(chain: Chain) -> DataFrame:
    """Return non-cancelled line items whose dish contains ``allergens`` that the customer is allergic to.

    ``is_preventable`` is true if the order has not been dispatched yet.
    """
    allergies = documents.parse_json_as(
        "preferences", "struct<allergies: array<string>>"
    ).allergies
    customer_allergies = chain.customers.select(
        F.col("id").alias("customer_id"),
        _normalize_allergens(allergies).alias("allergies"),
    )
    dish_allergens = chain.menu_items.select(
        F.col("id").alias("menu_item_id"),
        _normalize_allergens("allergens").alias("contents"),
    )
    not_cancelled = ~has_status("cancelled")
    orders = order_headers(
        chain.orders.where(not_cancelled),
        "customer_id",
        "order_time",
        has_status(*PRE_DISPATCH_STATUSES).alias("is_preventable"),
    )
    matched_allergens = F.array_join(
        F.sort_array(F.array_intersect("allergies", "contents")), ","
    )
    return (
        orders.join(customer_allergies.where(F.size("allergies") > 0), "customer_id")
        .join(chain.order_items.where(not_cancelled), "order_id")
        .join(dish_allergens, "menu_item_id")
        .where(F.arrays_overlap("allergies", "contents"))
        .select(
            F.col("id").alias("order_item_id"),
            "order_id",
            "restaurant_id",
            "customer_id",
            "menu_item_id",
            "order_time",
            matched_allergens.alias("allergens"),
            "is_preventable",
        )
    )


def sales_by_customer_profile(chain: Chain) -> DataFrame:
    """Aggregate customer counts and sales by city (from ``address``) and diet (from ``preferences``)."""
    source_cols = {"city": "address", "diet": "preferences"}
    return (
        chain.customers.withColumns(
            {
                key: documents.extract_json_fields(json_col, key)[key]
                for key, json_col in source_cols.items()
            }
        )
        .select(
            F.col("id").alias("customer_id"),
            *(
                normalize_label(documents.as_string(key)).alias(key)
                for key in source_cols
            ),
        )
        .join(purchases_per_customer(chain.delivered_orders), "customer_id", "left")
        .groupBy("city", "diet")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("order_count").alias("buying_customers"),
            zero_if_null(F.sum("order_count")).alias("order_count"),
            zero_if_null(F.sum("total_spent"), TOTAL_TYPE).alias("revenue"),
        )
        .withColumn("avg_order_value", ratio("revenue", "order_count"))
    )


def linked_customer_accounts(chain: Chain) -> DataFrame:
    """Resolve each account to a person, with that person's total spend and segment.

    Accounts are matched on email address (trimmed and case-insensitive) or phone number (digits only).
    Each account gets an edge only to the lowest account id with the same contact, avoiding all-pairs edges.
    """
    contact_cols = {
        "email": F.lower(F.trim("email")),
        "phone": F.regexp_replace("phone", "[^0-9]", ""),
    }
    accounts = chain.customers.withColumnRenamed("id", "customer_id")
    contacts = accounts.withColumns(contact_cols).unpivot(
        "customer_id", list(contact_cols), "kind", "contact"
    )
    contacts = contacts.where(F.col("contact") != "")
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("a"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = join_on_groups(contacts, shared_contacts, ["kind", "contact"]).select(
        "a", F.col("customer_id").alias("b")
    )
    labeled_accounts = materialize(
        label_components(accounts.select("customer_id"), "customer_id", edges)
        .join(purchases_per_customer(chain.delivered_orders), "customer_id", "left")
        .select("customer_id", "component", "total_spent")
    )
    person_totals = labeled_accounts.groupBy("component").agg(
        F.min("customer_id").alias("person_id"),
        F.count("*").alias("account_count"),
        zero_if_null(F.sum("total_spent"), TOTAL_TYPE).alias("person_spent"),
    )
    return join_on_groups(labeled_accounts, person_totals, ["component"]).select(
        "customer_id",
        "person_id",
        "account_count",
        "person_spent",
        customer_segment("person_spent").alias("person_segment"),
    )


def _normalize_allergens(allergens: Column | str) -> Column:
    return F.array_except(
        F.transform(allergens, lambda name: F.lower(F.trim(name))), F.lit(["", None])
    )
