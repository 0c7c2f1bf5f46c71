"""Append-only storage of performance reports. Each new request adds a report and never modifies earlier ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import to_utc, timestamp_literal
from platewise.operators import baskets
from platewise.operators.running import number_rows
from platewise.operators.versions import get_requests_by_kind
from platewise.plans.ledger import filter_unprocessed
from platewise.plans.ordering import ORDER_OUTCOMES
from platewise.reports.pending import pending_metrics
from platewise.reports.periods import PERIOD_KEY, performance_reports, with_headlines
from platewise.reports.scope import Scope
from platewise.session import materialize, spool
from platewise.sources.chain import Chain
from platewise.sources.warehouse import Append, Replace, Warehouse

# Each stored report belongs either to a single request or to a run, which can produce many reports.
PERFORMANCE_REPORTS = "performance_reports"
_STORED_COLUMNS = ["request_id", "run_id", *PERIOD_KEY, "generated_at", "report_data"]

# Accepted baskets that are included in reports but have not been placed as orders yet.
PENDING_BASKETS = "pending_baskets"


def store_reports(
    warehouse: Warehouse, periods: DataFrame, as_of: datetime, run_id: str | None = None
) -> DataFrame:
    """Store and return a JSON report for each distinct period in ``periods``, using the current tables.

    Idempotent per ``run_id``: reusing an id retries that run without storing duplicates. The id
    defaults to the ``as_of`` timestamp.
    """
    run_id = f"run {run_id or to_utc(as_of).isoformat()}"
    periods = materialize(periods.select(*PERIOD_KEY).dropna().distinct()).withColumn(
        "run_id", F.lit(run_id)
    )
    new_periods = warehouse.missing_from(PERFORMANCE_REPORTS, periods, periods.columns)
    warehouse.publish(
        build_report_append(
            warehouse.chain(), new_periods.select(*PERIOD_KEY), run_id, as_of
        )
    )
    stored = (
        warehouse.read(PERFORMANCE_REPORTS)
        .where(F.col("run_id") == run_id)
        .join(periods, PERIOD_KEY, "left_semi")
    )
    return with_headlines(stored.select(*PERIOD_KEY, "report_data")).drop(
        "unique_customers"
    )


def answer_report_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Store a report for each report request, as if the baskets requested before it had been placed.

    Baskets that were already placed are in the warehouse tables, so they count toward every new report.
    Returns all reports generated from requests, numbered by ``version`` within each site and period.
    """
    chain = warehouse.chain()
    report_requests = get_requests_by_kind(requests, "report", *PERIOD_KEY).dropna()
    new_requests = materialize(
        filter_unprocessed(warehouse, PERFORMANCE_REPORTS, report_requests)
    )
    validated = baskets.validate_baskets(
        chain,
        filter_unprocessed(
            warehouse, PENDING_BASKETS, baskets.order_requests(requests)
        ),
    )
    accepted = validated.where(baskets.is_accepted()).drop(
        "payload", "special_instructions", "outcome"
    )
    accepted = accepted.unionByName(warehouse.read_or_empty(PENDING_BASKETS, accepted))
    pending = spool(filter_unprocessed(warehouse, ORDER_OUTCOMES, accepted))

    reports = performance_reports(
        chain, new_requests, pending_metrics(chain, pending, new_requests)
    )
    reports = reports.withColumns(
        {"run_id": F.lit(None).cast("string"), "generated_at": F.col("requested_at")}
    )
    warehouse.publish(
        Append(PERFORMANCE_REPORTS, reports.select(*_STORED_COLUMNS)),
        Replace(PENDING_BASKETS, pending),
    )

    stored = (
        warehouse.read(PERFORMANCE_REPORTS)
        .where(F.col("request_id").isNotNull())
        .drop("run_id")
    )
    versioned = number_rows(
        stored, PERIOD_KEY, ["generated_at", "request_id"], "version"
    )
    return with_headlines(versioned.withColumn("version", F.col("version") + 1))


def build_report_append(
    chain: Chain,
    periods: DataFrame,
    run_id: str,
    as_of: datetime,
    scope: Scope | None = None,
    narrowed: Chain | None = None,
) -> Append:
    """Build an append of one report per distinct period. See ``performance_reports`` for ``scope`` and ``narrowed``."""
    metadata = {
        "request_id": F.lit(None).cast("long"),
        "run_id": F.lit(run_id),
        "generated_at": timestamp_literal(as_of),
    }
    reports = performance_reports(chain, periods, scope=scope, narrowed=narrowed)
    return Append(
        PERFORMANCE_REPORTS, reports.withColumns(metadata).select(*_STORED_COLUMNS)
    )
