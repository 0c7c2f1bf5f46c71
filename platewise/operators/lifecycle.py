"""Evaluate the order state machine for all orders at once.

Whether a request is accepted depends on the preceding requests, so each order's requests are collected and
replayed in sequence. A skewed order may have too many requests to collect. However, an order accepts at most
five transitions in its lifetime, so its requests can be pruned to a small candidate set that contains them all.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.joins import min_max_predicate, join_on_groups, union_all
from platewise.operators.running import SLICE_COLUMN, SlicedWindow
from platewise.operators.versions import REQUEST_ORDER, get_requests_by_kind
from platewise.session import materialize, rows_per_task, spool
from platewise.sources.chain import order_headers

# The normal sequence of order statuses, and the statuses from which an order can be cancelled.
STATUS_SEQUENCE = (
    "pending",
    "confirmed",
    "preparing",
    "ready",
    "in_delivery",
    "delivered",
)
CANCELLABLE_STATUSES = ("pending", "confirmed", "preparing")

TRANSITIONS = (
    *pairwise(STATUS_SEQUENCE),
    *((status, "cancelled") for status in CANCELLABLE_STATUSES),
)

_CHANGES_SCHEMA = (
    "array<struct<requested_at: timestamp, request_id: bigint, new_status: string>>"
)


def status_requests(requests: DataFrame) -> DataFrame:
    return get_requests_by_kind(requests, "status", "order_id", "new_status")


def replay_status_requests(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply requests in order of ``requested_at`` and id, returning one row per known order with requests.

    Each row has the order's ``stored_status``, its ``accepted`` changes in sequence, its ``request_count``
    and the resulting ``status`` and ``updated_at``.
    """

    def apply_request(accepted: Column, request: Column) -> Column:
        requested_transition = F.concat_ws(
            ">", _status_after(accepted), request.new_status
        )
        is_allowed = requested_transition.isin(
            [">".join(transition) for transition in TRANSITIONS]
        )
        return F.when(is_allowed, F.array_append(accepted, request)).otherwise(accepted)

    stored_orders = order_headers(
        orders, F.col("status").alias("stored_status"), "updated_at"
    )
    return (
        _collect_candidates(requests)
        .join(stored_orders, "order_id")
        .withColumn(
            "accepted",
            F.aggregate("contenders", F.array().cast(_CHANGES_SCHEMA), apply_request),
        )
        .select(
            "order_id",
            "restaurant_id",
            "stored_status",
            "accepted",
            "request_count",
            _status_after(F.col("accepted")).alias("status"),
            F.coalesce(_last(F.col("accepted")).requested_at, "updated_at").alias(
                "updated_at"
            ),
        )
    )


def get_status_outcomes(requests: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return each request with its ``outcome`` and the order's ``status_before`` and ``status_after``."""
    sort_key = F.struct(*REQUEST_ORDER)
    prior_changes = F.filter(
        "accepted", lambda change: change.dropFields("new_status") < sort_key
    )
    was_accepted = F.array_contains("accepted.request_id", F.col("request_id"))
    outcome = (
        F.when(F.col("accepted").isNull(), "unknown_order")
        .when(was_accepted, "accepted")
        .otherwise("invalid_transition")
    )
    histories = replayed.select("order_id", "stored_status", "accepted")
    return (
        join_on_groups(requests, histories, ["order_id"], "left")
        .withColumn("status_before", _status_after(prior_changes))
        .select(
            *requests.columns,
            outcome.alias("outcome"),
            "status_before",
            F.when(was_accepted, F.col("new_status"))
            .otherwise(F.col("status_before"))
            .alias("status_after"),
        )
    )


def get_status_outcomes_with_dispatches(
    orders: DataFrame, requests: DataFrame, dispatches: DataFrame
) -> DataFrame:
    """Like ``get_status_outcomes``, but interleaved ``dispatches`` set their orders to 'in_delivery' from any status.

    After an order's first dispatch, the only valid transition is to 'delivered', at most once per dispatch.
    """
    is_dispatch = F.col("is_dispatch").isNotNull()
    is_delivered_request = F.col("new_status") == "delivered"
    dispatch_events = dispatches.withColumn("is_dispatch", F.lit(True))
    events = SlicedWindow(
        union_all([requests, dispatch_events]), ["order_id"], REQUEST_ORDER
    )
    resulting_status = F.when(is_dispatch, "in_delivery").when(
        is_delivered_request, "delivered"
    )
    with_prior_state = spool(
        events.latest_before(
            {"is_late": F.col("is_dispatch"), "status_before": resulting_status}
        ).where(~is_dispatch)
    )

    pre_dispatch_requests = with_prior_state.where(F.col("is_late").isNull()).select(
        *requests.columns
    )
    is_accepted = is_delivered_request & (F.col("status_before") == "in_delivery")
    post_dispatch_outcomes = with_prior_state.where("is_late").select(
        *requests.columns,
        F.when(is_accepted, "accepted")
        .otherwise("invalid_transition")
        .alias("outcome"),
        "status_before",
        F.when(is_accepted, "delivered")
        .otherwise(F.col("status_before"))
        .alias("status_after"),
    )
    return get_status_outcomes(
        pre_dispatch_requests, replay_status_requests(orders, pre_dispatch_requests)
    ).unionByName(post_dispatch_outcomes)


def changed_orders(replayed: DataFrame) -> DataFrame:
    """Return ``order_id``, ``restaurant_id``, ``new_status`` and ``changed_at`` for orders with an accepted change."""
    return replayed.where(F.size("accepted") > 0).select(
        "order_id",
        "restaurant_id",
        F.col("status").alias("new_status"),
        F.col("updated_at").alias("changed_at"),
    )


def new_cancellations(replayed: DataFrame) -> DataFrame:
    """Return the ``changed_orders`` whose final status is 'cancelled', excluding orders that were already cancelled."""
    return changed_orders(replayed).where(F.col("new_status") == "cancelled")


def get_cancelled_lines(cancellations: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the lines of the cancelled orders, each with its order's ``restaurant_id`` and ``changed_at``."""
    cancellations = spool(cancellations.drop("new_status"))
    return order_lines.where(min_max_predicate(cancellations.select("order_id"))).join(
        cancellations, "order_id"
    )


def _collect_candidates(requests: DataFrame) -> DataFrame:
    """Return each order's ``request_count`` and a sorted array of the requests that could be accepted."""
    requests = requests.where(F.col("order_id").isNotNull())
    skewed_orders = (
        requests.groupBy("order_id")
        .count()
        .where(F.col("count") > rows_per_task(requests.sparkSession))
    )
    flagged = requests.withColumn("is_contender", F.col("new_status").isNotNull())
    if not skewed_orders.isEmpty():
        skewed_orders = materialize(skewed_orders)
        flagged_skewed = _flag_candidates(
            requests.join(skewed_orders, "order_id", "left_semi")
        )
        flagged = flagged.join(skewed_orders, "order_id", "left_anti").unionByName(
            flagged_skewed
        )
    candidate = F.when(F.col("is_contender"), F.struct(*REQUEST_ORDER, "new_status"))
    return flagged.groupBy("order_id").agg(
        F.sort_array(F.collect_list(candidate)).alias("contenders"),
        F.count("*").alias("request_count"),
    )


def _flag_candidates(requests: DataFrame) -> DataFrame:
    """Add ``is_contender``, which flags at most 16 candidates in each slice of an order's requests.

    Regardless of the order's status at the start of a slice, the request that moves it to a given status is
    either the slice's first for that status, or the first after a candidate for the preceding status.
    Only the first cancellation can succeed, since an order never becomes cancellable again.
    """
    df = SlicedWindow(requests, ["order_id"], REQUEST_ORDER).rows
    slice_window = Window.partitionBy("order_id", SLICE_COLUMN)
    df = df.withColumn(
        "place", F.row_number().over(slice_window.orderBy(*REQUEST_ORDER))
    )
    position = F.col("place")

    def find_first_position(status: str, after: Column) -> Column:
        return F.min(
            F.when((F.col("new_status") == status) & (position > after), position)
        ).over(slice_window)

    df = df.withColumn("first_cancellation", find_first_position("cancelled", F.lit(0)))
    candidate_positions, previous_positions = [F.col("first_cancellation")], []
    for status in STATUS_SEQUENCE[1:]:
        position_columns = {
            f"{status}_{n}": find_first_position(status, after)
            for n, after in enumerate([F.lit(0), *previous_positions])
        }
        df, previous_positions = df.withColumns(position_columns), [
            F.col(name) for name in position_columns
        ]
        candidate_positions += previous_positions
    return df.select(
        *requests.columns, position.isin(*candidate_positions).alias("is_contender")
    )


def _last(changes: Column) -> Column:
    return F.try_element_at(changes, F.lit(-1))


def _status_after(changes: Column) -> Column:
    return F.coalesce(_last(changes).new_status, F.col("stored_status"))
