"""Stream status events into a clean log, the order lifecycle fact and stuck-order alerts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import date_key, day_diff, timestamp_literal
from shelfmart.operators.joins import lookup, semi_join, filter_to_batch_range
from shelfmart.operators.quarantine import (
    CLEAN_VERDICT,
    VERDICT,
    flag_duplicates,
    quarantine,
)
from shelfmart.operators.rows import conditional_split, union_all
from shelfmart.plans import shop, status_log
from shelfmart.plans.mart.tables import LIFECYCLE_COLUMNS
from shelfmart.plans.quality.cleaning import CLEAN_LOG, QUARANTINE
from shelfmart.plans.quality.diagnostics import STUCK_AFTER_DAYS
from shelfmart.plans.status_log import EVENT_COLUMNS, EVENT_KEY, MILESTONE_KEYS
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse
from shelfmart.streaming.feeds import (
    Feed,
    backfill,
    get_batch_time,
    read_batch_orders,
    read_stream,
    filter_to_batch_keys,
)

_MILESTONE_SCHEMA = {
    "order_id": "bigint",
    **dict.fromkeys(MILESTONE_KEYS, "timestamp_ntz"),
}
LIVE_LIFECYCLE = Table(
    "live_lifecycle", {**_MILESTONE_SCHEMA, **LIFECYCLE_COLUMNS}, ("order_id",)
)
WAITING_ORDERS = Table("live_lifecycle_waiting", _MILESTONE_SCHEMA)
FUTURE_MILESTONE_EVENTS = Table("live_lifecycle_future", CLEAN_LOG.columns)

_RECEIPT_SCHEMA = {"order_id": "bigint", "received_at": "timestamp_ntz"}
ORDERS_AWAITING_PROGRESS = Table("unmoved_orders", _RECEIPT_SCHEMA)
PROGRESSED_ORDERS = Table(
    "moved_orders", {**_RECEIPT_SCHEMA, "moved_at": "timestamp_ntz"}, ("order_id",)
)
FUTURE_PROGRESS_EVENTS = Table("stuck_order_future", CLEAN_LOG.columns)
ALERTS = Table(
    "stuck_order_alerts",
    {
        "order_id": "bigint",
        "received_at": "timestamp_ntz",
        "moved_at": "timestamp_ntz",
        "days_waiting": "int",
        "alert_state": "string",
    },
    ("order_id",),
)


def _read_event_stream(store: Warehouse, landing_dir: str) -> DataFrame:
    return read_stream(store.spark, landing_dir, "order_history").select(*EVENT_COLUMNS)


def _release_due_events(
    load: Load, buffer_table: Table, batch: DataFrame, now: datetime
) -> DataFrame:
    """Return the new and buffered events that are due, and buffer the future-dated ones."""
    events = union_all(load.before(buffer_table), batch)
    load.replace(buffer_table, events.where(status_log.is_future(now)))
    return status_log.prefilter_events(events, now)


def follow_status_log(
    store: Warehouse, landing_dir: str, orders_dir: str, as_of: datetime | None = None
) -> Feed:
    """Append each incoming event to either the clean log or the quarantine table.

    Events are deduplicated against the clean log, so duplicates are caught however late they arrive.
    """

    def route_events(load: Load, events: DataFrame) -> None:
        now = get_batch_time(load, as_of)
        flagged = flag_duplicates(events, EVENT_KEY, "history_id", "repeats_in_batch")
        flagged = status_log.with_orders(flagged, read_batch_orders(events, orders_dir))
        candidates = status_log.prefilter_events(events, now)
        existing = filter_to_batch_range(
            load.before(CLEAN_LOG), candidates, "status_date"
        )
        existing = semi_join(existing.select(*EVENT_KEY), candidates, EVENT_KEY)
        flagged = lookup(flagged, existing, EVENT_KEY, found="is_logged")
        flagged = flagged.withColumn(
            "is_repeat", F.expr("repeats_in_batch OR is_logged")
        )
        clean, rejected = quarantine(
            materialize(flagged), status_log.cleaning_rules(now), now
        )
        run_concurrently(
            load.spark,
            lambda: load.append(CLEAN_LOG, clean.sortWithinPartitions("status_date")),
            lambda: load.append(QUARANTINE, rejected),
        )

    return Feed(
        CLEAN_LOG.name, _read_event_stream(store, landing_dir), store, route_events
    )


def stream_clean_order_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
) -> DataFrame:
    """Validate and deduplicate the status log as a stream; count rows by event key and verdict."""
    extracts = Extracts.at(spark, source_dir)
    store = Warehouse(spark, target_dir)
    build_stream = partial(follow_status_log, store, orders_dir=source_dir, as_of=as_of)
    backfill(extracts, ["order_history"], store, build_stream)
    events = union_all(store.read(CLEAN_LOG), store.read(QUARANTINE)).fillna(
        CLEAN_VERDICT, [VERDICT]
    )
    return events.groupBy(*EVENT_KEY, VERDICT).agg(F.count("*").alias("event_count"))


def follow_lifecycle(
    store: Warehouse, landing_dir: str, orders_dir: str, as_of: datetime | None = None
) -> Feed:
    """Maintain one lifecycle row per order.

    Each row stores the order's six milestone timestamps. They are aggregated with max, so late,
    duplicate and out-of-order events need no special handling, and a batch upserts only the
    affected orders. Orders still missing their header or received event are buffered in a small
    table, and future-dated events in another; every batch retries both.
    """

    def upsert_lifecycle(load: Load, batch: DataFrame) -> None:
        now = get_batch_time(load, as_of)
        events = _release_due_events(load, FUTURE_MILESTONE_EVENTS, batch, now)
        milestones = events.groupBy("order_id").agg(*status_log.milestone_aggregates())
        updates = materialize(union_all(load.before(WAITING_ORDERS), milestones))
        merged = union_all(
            updates,
            filter_to_batch_keys(updates, load.before(LIVE_LIFECYCLE), "order_id"),
        )
        merged = merged.groupBy("order_id").agg(
            *[F.max(c).alias(c) for c in MILESTONE_KEYS]
        )
        joined = status_log.with_orders(merged, read_batch_orders(updates, orders_dir))
        joined = materialize(status_log.nullify_early_milestones(joined))

        is_ready = F.col("has_order") & F.isnotnull("order_received_date")
        lifecycle = status_log.with_durations(
            status_log.with_status(joined.where(is_ready)), now.date()
        )
        date_keys = {
            key: date_key(milestone) for milestone, key in MILESTONE_KEYS.items()
        }
        run_concurrently(
            load.spark,
            lambda: load.upsert(LIVE_LIFECYCLE, lifecycle.withColumns(date_keys)),
            lambda: load.replace(WAITING_ORDERS, joined.where(~is_ready)),
        )

    return Feed(
        LIVE_LIFECYCLE.name,
        _read_event_stream(store, landing_dir),
        store,
        upsert_lifecycle,
        holds=True,
    )


def read_current_lifecycle(store: Warehouse, today: date) -> DataFrame:
    """Read the lifecycle with durations as of `today`, since open orders age without new events."""
    lifecycle = status_log.with_durations(store.read(LIVE_LIFECYCLE), today)
    return lifecycle.select("order_id", *LIFECYCLE_COLUMNS)


def stream_lifecycle_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
) -> DataFrame:
    """Stream the status log into one lifecycle row per order, without dropping late events."""
    extracts = Extracts.at(spark, source_dir)
    store = Warehouse(spark, target_dir)
    build_stream = partial(follow_lifecycle, store, orders_dir=source_dir, as_of=as_of)
    backfill(extracts, ["order_history"], store, build_stream)
    return read_current_lifecycle(store, as_of.date())


def follow_stuck_orders(
    store: Warehouse,
    landing_dir: str,
    as_of: datetime | None = None,
    days: int = STUCK_AFTER_DAYS,
) -> Feed:
    """Raise an alert for each order that makes no progress within `days` of being received.

    The alert is resolved once the order progresses, and deleted if a late event shows that the
    order was within the threshold. A stuck order emits no events, so every batch also re-evaluates
    all orders that have not progressed. Future-dated events are buffered until they are due.
    """
    is_received = F.col("status_id") == shop.RECEIVED
    event_time = F.col("status_date")

    def aggregate_wait_intervals(df: DataFrame) -> DataFrame:
        aggs = F.max("received_at").alias("received_at"), F.min("moved_at").alias(
            "moved_at"
        )
        return materialize(df.groupBy("order_id").agg(*aggs))

    def update_alerts(load: Load, batch: DataFrame) -> None:
        now = get_batch_time(load, as_of)
        timestamps = {
            "received_at": F.when(is_received, event_time),
            "moved_at": F.when(~is_received, event_time),
        }
        updates = aggregate_wait_intervals(
            _release_due_events(load, FUTURE_PROGRESS_EVENTS, batch, now).withColumns(
                timestamps
            )
        )
        progressed = filter_to_batch_keys(
            updates, load.before(PROGRESSED_ORDERS), "order_id"
        )
        candidates = aggregate_wait_intervals(
            union_all(updates, progressed, load.before(ORDERS_AWAITING_PROGRESS))
        ).withColumns(
            {
                "days_waiting": day_diff(
                    "received_at", F.coalesce("moved_at", timestamp_literal(now))
                ),
                "alert_state": F.when(F.isnull("moved_at"), "open").otherwise(
                    "resolved"
                ),
            }
        )
        orders = conditional_split(
            candidates, {"overdue": F.col("days_waiting") > days}, "in_time"
        )
        retracted = orders["in_time"].join(load.before(ALERTS), "order_id", "left_semi")
        run_concurrently(
            load.spark,
            lambda: load.upsert(ALERTS, orders["overdue"], delete=retracted),
            lambda: load.replace(
                ORDERS_AWAITING_PROGRESS, candidates.where(F.isnull("moved_at"))
            ),
            lambda: load.upsert(
                PROGRESSED_ORDERS, candidates.where(F.isnotnull("moved_at"))
            ),
        )

    return Feed(
        ALERTS.name,
        _read_event_stream(store, landing_dir),
        store,
        update_alerts,
        holds=True,
    )


def stream_stuck_order_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
    days: int = STUCK_AFTER_DAYS,
) -> DataFrame:
    """Stream the status log into a table of alerts on orders left at 'Order Received'."""
    extracts = Extracts.at(spark, source_dir)
    store = Warehouse(spark, target_dir)
    build_stream = partial(follow_stuck_orders, store, as_of=as_of, days=days)
    backfill(extracts, ["order_history"], store, build_stream)
    return store.read(ALERTS)
