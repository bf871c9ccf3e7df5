"""Validate order status log events and derive order milestones and durations."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.dates import (
    date_literal,
    day_diff,
    timestamp_literal,
    format_timestamp,
)
from shelfmart.functions.text import label
from shelfmart.operators.id_sets import IdSet
from shelfmart.operators.joins import lookup
from shelfmart.operators.quarantine import (
    ValidationRule,
    any_null,
    flag_duplicates,
    passes_rules,
)
from shelfmart.operators.rows import union_all
from shelfmart.plans import shop
from shelfmart.plans.shop import STATUS_LABELS

EVENT_KEY = ["order_id", "status_id", "status_date"]
EVENT_COLUMNS = ["history_id", *EVENT_KEY]

# Maps each status to the column holding the time an order last reached it.
MILESTONES = {
    shop.RECEIVED: "order_received_date",
    shop.PENDING: "pending_delivery_date",
    shop.IN_PROGRESS: "in_progress_date",
    shop.DELIVERED: "delivered_date",
    shop.CANCELLED: "cancelled_date",
    shop.RETURNED: "returned_date",
}
MILESTONE_KEYS = {
    column: column.replace("_date", "_sk") for column in MILESTONES.values()
}
# Milestones that close an order, in order of precedence.
TERMINAL_MILESTONES = ("delivered_date", "cancelled_date", "returned_date")

# Maps each duration column to its (start, end) milestones.
PHASES = {
    "days_pending": ("order_received_date", "pending_delivery_date"),
    "days_to_ship": ("pending_delivery_date", "in_progress_date"),
    "days_to_deliver": ("in_progress_date", "delivered_date"),
}

# Quarantine reject reason for each rule, in evaluation order.
REJECT_REASONS = {
    "null": "NULL value in critical column",
    "orphan": "Orphaned: order_id not found in cust_order",
    "invalid_status": "Invalid status_id: not in order_status table",
    "before_order": "Temporal violation: status_date (%s) is before order_date (%s)",
    "future": "Future status_date: recorded beyond today",
    "duplicate": "Duplicate row: same order_id + status_id + status_date",
}


def has_defined_status() -> Column:
    return F.col("status_id").between(min(STATUS_LABELS), max(STATUS_LABELS))


def precedes_order(timestamp_column: str = "status_date") -> Column:
    """Check whether the timestamp is before 00:00 on the order date; null for an undated order."""
    return F.col(timestamp_column) < F.col("order_date").cast("timestamp_ntz")


def is_future(as_of: datetime | None) -> Column:
    """Check whether `status_date` is after `as_of`. Streams pass None to use each batch's time."""
    return F.col("status_date") > (
        timestamp_literal(as_of) if as_of else F.localtimestamp()
    )


def with_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the `has_order` and `order_date` columns required by the validity rules."""
    return lookup(
        events, orders.select("order_id", "order_date"), "order_id", found="has_order"
    )


def validity_rules(as_of: datetime) -> list[ValidationRule]:
    """Return the row-level validation rules for the output of `with_orders`."""
    before_order_reason = F.format_string(
        REJECT_REASONS["before_order"],
        format_timestamp("status_date"),
        F.col("order_date").cast("string"),
    )
    return [
        ValidationRule("null", any_null(*EVENT_KEY), REJECT_REASONS["null"]),
        ValidationRule("orphan", ~F.col("has_order"), REJECT_REASONS["orphan"]),
        ValidationRule(
            "invalid_status", ~has_defined_status(), REJECT_REASONS["invalid_status"]
        ),
        ValidationRule("before_order", precedes_order(), before_order_reason),
        ValidationRule("future", is_future(as_of), REJECT_REASONS["future"]),
    ]


def _find_suspect_order_ids(events: DataFrame, orders: DataFrame) -> IdSet:
    """Find logged orders that are unknown, repeat a status or have an event before the order date.

    Events of other orders cannot be orphaned, too early or duplicated, so they need no shuffle.
    """
    distinct_status_count = F.expr("bit_count(bit_or(shiftleft(1L, status_id)))")
    order_summaries = events.groupBy("order_id").agg(
        F.min("status_date").alias("status_date"),
        (F.count("*") > distinct_status_count).alias("repeats"),
    )
    order_dates = orders.select(
        "order_id", "order_date", F.lit(True).alias("has_order")
    )
    is_suspect = F.isnull("has_order") | precedes_order() | F.col("repeats")
    return IdSet(
        order_summaries.join(order_dates, "order_id", "left").where(is_suspect),
        "order_id",
    )


def with_cleaning_columns(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the columns required by the cleaning rules: those from `with_orders`, plus `is_repeat`.

    `order_date` may be left null if none of the order's events precede it.
    """
    suspect_ids = _find_suspect_order_ids(events, orders)
    flagged_events = flag_duplicates(
        suspect_ids.inside(events), EVENT_KEY, "history_id", "is_repeat"
    )
    default_flags = {"is_repeat": F.lit(False), "has_order": F.isnotnull("order_id")}
    return union_all(
        with_orders(flagged_events, suspect_ids.inside(orders)),
        suspect_ids.outside(events).withColumns(default_flags),
    )


def cleaning_rules(as_of: datetime) -> list[ValidationRule]:
    return [
        *validity_rules(as_of),
        ValidationRule("duplicate", F.col("is_repeat"), REJECT_REASONS["duplicate"]),
    ]


def filter_valid_events(
    events: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the events that pass all validity rules, including duplicates."""
    return (
        with_orders(events, orders)
        .where(passes_rules(validity_rules(as_of)))
        .select(*events.columns)
    )


def filter_clean_events(
    events: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Return valid, deduplicated events. To reduce cost, only suspect orders are fully checked."""
    candidates = prefilter_events(events, as_of)
    suspect_ids = _find_suspect_order_ids(candidates, orders)
    grouped_events = suspect_ids.inside(candidates).groupBy(*EVENT_KEY)
    deduplicated_events = grouped_events.agg(F.min("history_id").alias("history_id"))
    valid_events = filter_valid_events(
        deduplicated_events, suspect_ids.inside(orders), as_of
    )
    return valid_events.union(
        suspect_ids.outside(candidates).select(*valid_events.columns)
    )


def prefilter_events(events: DataFrame, as_of: datetime | None) -> DataFrame:
    """Filter events using only the validity checks that need no join to orders."""
    return events.where(
        F.isnotnull("order_id") & has_defined_status() & ~is_future(as_of)
    )


def milestone_aggregates() -> list[Column]:
    """Return the aggregate expressions that pivot an order's events into milestone columns."""
    return [
        F.expr(f"max(CASE WHEN status_id = {status} THEN status_date END) AS {column}")
        for status, column in MILESTONES.items()
    ]


def nullify_early_milestones(milestones: DataFrame) -> DataFrame:
    """Set milestones that precede the row's `order_date` to null.

    If the latest event for a status is too early, so are all its other events. Checking after the
    pivot therefore gives the same milestones as checking every event before it.
    """
    return milestones.withColumns(
        {
            column: F.when(precedes_order(column), None).otherwise(F.col(column))
            for column in MILESTONES.values()
        }
    )


def with_status(milestones: DataFrame) -> DataFrame:
    """Add `status_id`, `current_status` and `is_cancelled`, derived from the milestone columns.

    The current status is the highest one reached, which is not necessarily the most recent.
    """
    reached_statuses_sql = ", ".join(
        f"nvl2({column}, {status}, NULL)" for status, column in MILESTONES.items()
    )
    status = F.expr(f"greatest({reached_statuses_sql})")
    return milestones.withColumns(
        {
            "status_id": status,
            "current_status": label(status, STATUS_LABELS),
            "is_cancelled": F.isnotnull("cancelled_date").cast("int"),
        }
    )


def closing_time() -> Column:
    """Return the order's closing time, or null if open. Delivery takes precedence over a return."""
    return F.coalesce(*TERMINAL_MILESTONES)


def with_durations(milestones: DataFrame, as_of_date: date) -> DataFrame:
    """Add `total_order_days` and each phase's signed duration in days (0 if a milestone is null)."""
    durations = {
        name: F.coalesce(day_diff(*endpoints), F.lit(0))
        for name, endpoints in PHASES.items()
    }
    end_date = F.coalesce(closing_time().cast("date"), date_literal(as_of_date))
    return milestones.withColumns(
        {**durations, "total_order_days": day_diff("order_received_date", end_date)}
    )


def pivot_events(clean_events: DataFrame) -> DataFrame:
    """Pivot events to one row per order, with its milestones and highest `RECEIVED` event ID."""
    received_event_id = F.max(
        F.when(F.col("status_id") == shop.RECEIVED, F.col("history_id"))
    )
    return clean_events.groupBy("order_id").agg(
        received_event_id.alias("history_id"), *milestone_aggregates()
    )


def stage_milestones(clean_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the orders in a cleaned log, with the `pivot_events` columns and their status."""
    return with_status(orders.join(pivot_events(clean_events), "order_id"))


def build_order_milestones(
    events: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Build milestones and status for every order directly from the raw log.

    The log is pivoted before the join to orders. This shuffles at most one row per order per
    task, regardless of event count, and the join reuses the pivot's partitioning.
    """
    pivoted = (
        prefilter_events(events, as_of).groupBy("order_id").agg(*milestone_aggregates())
    )
    return with_status(
        nullify_early_milestones(orders.join(pivoted, "order_id", "left"))
    )


def lifecycle(events: DataFrame, orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return received orders with their milestones, status and durations."""
    received_orders = build_order_milestones(events, orders, as_of).where(
        F.isnotnull("order_received_date")
    )
    return with_durations(received_orders, as_of.date())
