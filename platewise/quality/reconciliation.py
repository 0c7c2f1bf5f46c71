"""Financial reconciliation of order totals against their lines, and of revenue against payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import has_status, line_revenue, normalize_label
from platewise.functions.dates import utc_month
from platewise.functions.numbers import WIDE_TOTAL_TYPE, zero_if_null, sum_where
from platewise.sources.chain import Chain, order_headers


def reconcile_order_totals(chain: Chain) -> DataFrame:
    """Return orders whose stored total does not match the sum of all their lines, with the difference."""
    line_totals = chain.order_items.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum(line_revenue()).alias("lines_total")
    )
    return (
        order_headers(chain.orders, "status", "total_amount")
        .join(line_totals, "order_id", "left")
        .withColumns(
            {
                "line_count": zero_if_null("line_count"),
                "lines_total": zero_if_null("lines_total", WIDE_TOTAL_TYPE),
            }
        )
        .withColumn(
            "difference",
            (F.col("total_amount") - F.col("lines_total")).cast(WIDE_TOTAL_TYPE),
        )
        .where(F.col("difference") != 0)
    )


def reconcile_payments(chain: Chain) -> DataFrame:
    """Sum revenue, collected payments, refunds, unpaid amounts and refunds due per site, month and payment method."""
    payment_status = F.col("payment_status")
    metric_conditions = {
        "revenue": has_status("delivered"),
        "collected": payment_status == "completed",
        "refunded": payment_status == "refunded",
        "delivered_unpaid": has_status("delivered")
        & payment_status.isin("pending", "failed"),
        "refunds_due": has_status("cancelled") & (payment_status == "completed"),
    }
    return chain.orders.groupBy(
        "restaurant_id",
        utc_month("order_time").alias("month"),
        normalize_label("payment_method").alias("payment_method"),
    ).agg(
        F.count("*").alias("order_count"),
        *(
            sum_where(condition, "total_amount").alias(name)
            for name, condition in metric_conditions.items()
        ),
    )
