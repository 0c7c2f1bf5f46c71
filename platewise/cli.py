"""Run the library's jobs, streams and queries from a command line or a scheduler."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.catalog import QUERIES, STREAMS
from platewise.plans import (
    business_day,
    closing,
    editing,
    loading,
    master_data,
    ordering,
    publishing,
    purchasing,
    reporting,
)
from platewise.reports.days import requested_days
from platewise.reports.periods import requested_periods
from platewise.session import clearing_spools, start_session
from platewise.sources.chain import Chain
from platewise.sources.extracts import FORMATS, write_extract
from platewise.sources.schema import TABLES
from platewise.sources.warehouse import Warehouse
from platewise.streaming.feeds import run_available_now, read_feed

REQUEST_JOBS = {
    "place-orders": ordering.place_orders,
    "apply-status-changes": ordering.apply_status_changes,
    "dispatch-orders": ordering.dispatch_orders,
    "consume-stock": ordering.consume_stock,
    "restock-cancellations": ordering.restock_cancellations,
    "reorder-inventory": purchasing.reorder_inventory,
    "update-customers": master_data.update_customers,
    "upsert-menu-items": master_data.upsert_menu_items,
    "report-history": reporting.answer_report_requests,
}

PUBLISHING_JOBS = {
    "publish-order-analytics": publishing.publish_order_analytics,
    "publish-financial-metrics": publishing.publish_financial_metrics,
    "publish-customer-sketches": publishing.publish_customer_sketches,
}

OPTIONS = {
    "--input": dict(
        action="append",
        default=[],
        metavar="FOLDER",
        help="a folder of Parquet tables or a warehouse; repeat it to lay further warehouses on top",
    ),
    "--output": dict(
        required=True, metavar="FOLDER", help="the warehouse to publish to"
    ),
    "--as-of": dict(
        type=datetime.fromisoformat,
        metavar="TIME",
        help="stands in for now; UTC unless it has an offset",
    ),
    "--requests": dict(
        metavar="PATH",
        help="Parquet files to serve instead of the input's requests table",
    ),
    "--source": dict(required=True, metavar="PATH", help="the files to take in"),
    "--format": dict(choices=FORMATS, default="parquet"),
    "--sites": dict(
        type=int,
        nargs="+",
        metavar="ID",
        help="the sites for the given dates; all active ones if absent",
    ),
    "--day": dict(
        type=date.fromisoformat,
        metavar="DATE",
        help="close this day instead of the requested ones",
    ),
    "--period": dict(
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="both days are included",
    ),
    "--run-id": dict(
        metavar="NAME",
        help="give the same name again to restart a run without storing anything twice",
    ),
    "--keep": dict(
        type=int,
        default=2,
        metavar="RELEASES",
        help="how many of the latest releases stay readable",
    ),
    "--save": dict(metavar="FOLDER", help="write the whole result to this new folder"),
    "--show": dict(
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    ),
}

Runner = Callable[[Warehouse, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.sites and not (args.day or args.period):
        parser.error("--sites needs the dates to go with it")
    args.as_of = args.as_of or datetime.now(timezone.utc)

    spark = SparkSession.getActiveSession() or start_session(
        f"platewise {args.command}"
    )
    with clearing_spools(spark):
        if args.command == "query":
            result = QUERIES[args.name](spark, args.folder)
        else:
            result = args.run(
                Warehouse(spark, args.output, load_chain(spark, args.input)), args
            )
        if args.save:
            write_extract(result, args.save, args.format)
        elif result is not None and args.show:
            result.show(args.show)


def load_chain(spark: SparkSession, input_dirs: Sequence[str]) -> Chain | None:
    """Load the tables in the first directory, then overlay the tables published in each subsequent one."""
    chain = None
    for input_dir in input_dirs:
        layer = Warehouse(spark, input_dir, chain)
        chain = (
            layer.chain() if chain or layer.release else Chain.open(spark, input_dir)
        )
    return chain


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platewise", description=__doc__)
    parser.set_defaults(as_of=None, sites=None, day=None, period=None, save=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0].replace("``", "")
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    def add_job(
        name: str, runner: Runner, *options: str, help_text: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name, help_text or runner.__doc__, "--input", "--output", *options, "--show"
        )
        subparser.set_defaults(run=runner)
        return subparser

    add_job("load-extracts", _load_extracts, "--source", "--format", "--as-of")
    add_job("import-expenses", _import_expenses, "--source", "--as-of")
    add_job("merge-reviews", _merge_reviews, "--source")
    add_job("update-rows", _update_rows, "--source")
    for name, handler in REQUEST_JOBS.items():
        add_job(name, _process_requests, "--requests", help_text=handler.__doc__)
    add_job(
        "performance-report",
        _publish_performance_report,
        "--requests",
        "--sites",
        "--period",
        "--as-of",
        "--run-id",
    )
    add_job("close-day", _close_day, "--requests", "--sites", "--day", "--as-of")
    add_job("nightly-close", _run_nightly_close, "--as-of")
    add_job("business-day", _run_business_day, "--requests", "--as-of")
    add_job("close-backfill", _backfill_daily_close).add_argument(
        "--period", required=True, **OPTIONS["--period"]
    )
    add_job("refresh-views", _refresh_views, "--as-of")
    add_job("add-revenue-load", _load_incremental_revenue, "--source")
    for name, publish in PUBLISHING_JOBS.items():
        add_job(name, _publish, help_text=publish.__doc__)
    add_job("compact", _compact).add_argument("tables", nargs="+", metavar="TABLE")
    add_job("obsolete", _list_obsolete_folders, "--keep")
    add_job("table", _table, "--save", "--format").add_argument("table")

    stream_parser = add_job("stream", _run_stream, "--source")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every so often: '1 minute'",
    )
    stream_parser.add_argument("--files-per-batch", type=int, metavar="FILES")

    query_parser = add_command(
        "query",
        "Compute a query over a folder of Parquet tables.",
        "--save",
        "--format",
        "--show",
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument("folder", metavar="FOLDER")
    return parser


def _load_extracts(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load extracts of the ten business tables, quarantining rows that fail validation."""
    return loading.load_extracts(warehouse, args.source, args.format, args.as_of)


def _import_expenses(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Import a directory of expense CSV files into the expenses table."""
    return loading.import_expenses(
        warehouse, args.source, warehouse.read("restaurants"), args.as_of
    )


def _merge_reviews(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Merge a batch of review versions into the table of current reviews."""
    return master_data.merge_reviews(
        warehouse, _read(warehouse, "reviews", args.source)
    )


def _update_rows(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Apply row updates from Parquet files to the business tables. Unused columns may be omitted."""
    return editing.update_rows(warehouse, _read(warehouse, "row_updates", args.source))


def _process_requests(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return REQUEST_JOBS[args.command](warehouse, _requests(warehouse, args))


def _publish_performance_report(
    warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame:
    """Publish the JSON performance report for the given period, defaulting to all requested periods."""
    if args.period:
        periods = _build_site_requests(
            warehouse, args, ["start_date", "end_date"], args.period
        )
    else:
        periods = requested_periods(_requests(warehouse, args))
    return reporting.store_reports(warehouse, periods, args.as_of, args.run_id)


def _close_day(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Close the given day, defaulting to all requested days: reorder, report, archive and summarize."""
    if args.day:
        return closing.close_days(
            warehouse,
            _build_site_requests(warehouse, args, ["business_date"], [args.day]),
            args.as_of,
        )
    return closing.close_days(
        warehouse, requested_days(_requests(warehouse, args), "close"), args.as_of
    )


def _run_nightly_close(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Atomically close the previous day for all active sites. Intended to run daily at 03:00."""
    return closing.close_chain(warehouse, args.as_of)


def _run_business_day(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Process all requests in chronological order, between the previous nightly close and the current one."""
    start_time = args.as_of - timedelta(days=1)
    return business_day.run_business_day(
        warehouse, _requests(warehouse, args), start_time, args.as_of
    )


def _backfill_daily_close(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Backfill summaries and archives for a range of missed days, in monthly batches."""
    return closing.backfill(warehouse, *args.period, days_per_release=31)


def _refresh_views(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Recompute and publish the ten analytical views. Intended to run hourly."""
    return publishing.refresh_views(warehouse, args.as_of)


def _load_incremental_revenue(
    warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame:
    """Incrementally add new orders to the daily revenue totals. Each path is ingested only once."""
    return publishing.add_revenue_load(
        warehouse, args.source, _read(warehouse, "food_orders", args.source)
    )


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return PUBLISHING_JOBS[args.command](warehouse)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact published tables into one plain Parquet directory each, and print the paths."""
    warehouse.compact(*args.tables)
    for table in args.tables:
        print(*warehouse.paths(table))


def _list_obsolete_folders(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the directories that no recent release references, for a cleanup job to delete."""
    for path in warehouse.obsolete_paths(args.keep):
        print(path)


def _table(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show a warehouse table, or export it for a dashboard."""
    return warehouse.read(args.table)


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job over a directory of Parquet tables, resuming from its last checkpoint."""
    job, *tables = STREAMS[args.name]
    writer = job(
        warehouse,
        *(
            read_feed(warehouse.spark, args.source, table, args.files_per_batch)
            for table in tables
        ),
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _read(warehouse: Warehouse, table: str, path: str) -> DataFrame:
    return warehouse.spark.read.schema(TABLES[table].schema).parquet(path)


def _requests(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return (
        _read(warehouse, "requests", args.requests)
        if args.requests
        else warehouse.read("requests")
    )


def _build_site_requests(
    warehouse: Warehouse,
    args: argparse.Namespace,
    date_cols: list[str],
    dates: list[date],
) -> DataFrame:
    if args.sites:
        sites = warehouse.spark.createDataFrame(
            [(site_id,) for site_id in args.sites], "restaurant_id bigint"
        )
    else:
        sites = warehouse.chain().active_sites
    return sites.withColumns(
        {col_name: F.lit(day) for col_name, day in zip(date_cols, dates)}
    )
