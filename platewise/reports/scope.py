"""Date and site range filters that limit the data scanned for a set of reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import start_of_day


class Scope:
    """The overall date range and site id range covered by ``report_keys``.

    The predicates compare plain columns with literals, so they are pushed down to the Parquet scans.
    A daily close therefore reads about one day of orders, regardless of how much history is stored.
    """

    def __init__(
        self, report_keys: DataFrame, start_col: str, end_col: str | None = None
    ):
        site = F.col("restaurant_id")
        date_bounds = [
            F.min(F.unix_date(start_col)),
            F.max(F.unix_date(end_col or start_col)),
        ]
        min_day, max_day, min_site, max_site = report_keys.agg(
            *date_bounds, F.min(site), F.max(site)
        ).first()
        self._first, self._last = (
            F.date_from_unix_date(F.lit(day)) for day in (min_day, max_day)
        )
        self.has_site = site.between(min_site, max_site)

    def has_day(self, date_col: str) -> Column:
        return F.col(date_col).between(self._first, self._last)

    def has_time(self, ts_col: str) -> Column:
        return (F.col(ts_col) >= start_of_day(self._first)) & (
            F.col(ts_col) < start_of_day(F.date_add(self._last, 1))
        )

    def of_orders(self, orders: DataFrame) -> DataFrame:
        return orders.where(self.has_site & self.has_time("order_time"))
