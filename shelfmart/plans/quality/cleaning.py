"""Clean the status log by quarantining invalid events with a reason. The source is not modified."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.functions.amounts import percent
from shelfmart.functions.dates import date_literal, midnight
from shelfmart.operators.id_sets import IdSet
from shelfmart.operators.joins import semi_join
from shelfmart.operators.quarantine import (
    REJECT_COLUMNS,
    VERDICT,
    judge,
    passes_rules,
    quarantine,
)
from shelfmart.operators.rows import any_differs, route, union_all
from shelfmart.plans import shop, status_log
from shelfmart.plans.status_log import EVENT_COLUMNS, EVENT_KEY
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import EXTRACT_DATE, SOURCE_TABLES
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse, writes

_SOURCE_LOG = SOURCE_TABLES["order_history"]
_EVENT_SCHEMA = {name: _SOURCE_LOG.columns[name] for name in EVENT_COLUMNS}

BACKUP = Table("order_history_backup", _SOURCE_LOG.columns, ("history_id",))
CLEAN_LOG = Table("order_history_clean", _EVENT_SCHEMA, ("history_id",))
QUARANTINE = Table(
    "order_history_quarantine",
    {**_EVENT_SCHEMA, VERDICT: "string", **REJECT_COLUMNS},
    ("history_id",),
)
HELD_EVENTS = Table(
    "order_history_held",
    {
        **_EVENT_SCHEMA,
        "hold_reason": "string",
        "held_on": "date",
        "released_on": "date",
    },
    ("history_id",),
)


@writes(CLEAN_LOG, QUARANTINE)
def clean_log(load: Load, extracts: Extracts, as_of: datetime) -> None:
    """Validate the full log at `as_of` and overwrite the clean log and quarantine tables."""
    events = extracts["order_history"].select(*EVENT_COLUMNS)
    enriched = materialize(
        status_log.with_cleaning_columns(events, extracts["cust_order"])
    )
    valid, rejected = quarantine(enriched, status_log.cleaning_rules(as_of), as_of)
    run_concurrently(
        load.spark,
        lambda: load.replace(QUARANTINE, rejected),
        lambda: load.replace(CLEAN_LOG, valid),
    )


@writes(CLEAN_LOG, QUARANTINE)
def clean_new_events(load: Load, extracts: Extracts, previous: date, day: date) -> None:
    """Incrementally update a log cleaned on `previous` to match a full `clean_log` run on `day`.

    Only new events, their earlier duplicates, and events quarantined as orphaned or future-dated
    need validation. A rejected event keeps its rejection date unless its validation result changes.
    """
    new_events = extracts.between(previous, day)["order_history"].select(*EVENT_COLUMNS)
    related_events = IdSet(new_events, "order_id").inside(
        extracts.through(previous)["order_history"]
    )
    duplicates = semi_join(related_events, new_events, EVENT_KEY)
    retryable = load.before(QUARANTINE).where(F.col(VERDICT).isin("orphan", "future"))
    to_revalidate = (
        union_all(retryable, duplicates)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.max(VERDICT).alias("held_as"))
    )
    events = union_all(
        new_events, materialize(to_revalidate).withColumn("is_stored", F.lit(True))
    )

    enriched = materialize(
        status_log.with_cleaning_columns(events, extracts.through(day)["cust_order"])
    )
    valid, rejected = quarantine(
        enriched, status_log.cleaning_rules(midnight(day)), midnight(day)
    )
    rejected = rejected.where(any_differs([(VERDICT, "held_as")]))
    run_concurrently(
        load.spark,
        lambda: load.upsert(QUARANTINE, rejected, delete=valid.where("is_stored")),
        lambda: load.upsert(CLEAN_LOG, valid, delete=rejected.where("is_stored")),
    )


def _back_up_events(load: Load, events: DataFrame) -> None:
    backed_up_dates = load.before(BACKUP).select(EXTRACT_DATE).distinct().collect()
    load.append(
        BACKUP,
        events.where(~F.col(EXTRACT_DATE).isin([day for (day,) in backed_up_dates])),
    )


def clean_order_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
) -> DataFrame:
    """Back up the status log, then split it into clean log and quarantine tables.

    Returns the union of both tables as written; valid events have a null rejection reason. The
    backup is append-only: each new extract of the log is added and nothing is overwritten.
    """
    extracts = Extracts.at(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    load_label = extracts.load_label("clean", as_of, ["order_history"])
    warehouse.run(f"backup-{load_label}", _back_up_events, extracts["order_history"])
    warehouse.run(load_label, clean_log, extracts, as_of)
    return union_all(
        warehouse.read(CLEAN_LOG), warehouse.read(QUARANTINE).drop(VERDICT)
    )


def quarantine_trend(
    spark: SparkSession, source_dir: str, as_of: datetime = shop.AS_OF
) -> DataFrame:
    """Count the events and orders rejected by each cleaning rule, per extract."""
    extracts = Extracts.at(spark, source_dir)
    enriched = status_log.with_cleaning_columns(
        extracts["order_history"], extracts["cust_order"]
    )
    rule_counts = (
        judge(enriched, status_log.cleaning_rules(as_of))
        .groupBy(EXTRACT_DATE, VERDICT)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    extract_total = F.sum("event_count").over(Window.partitionBy(EXTRACT_DATE))
    return rule_counts.withColumn("percentage", percent("event_count", extract_total))


@writes(CLEAN_LOG, HELD_EVENTS)
def hold_or_release(load: Load, extracts: Extracts, day: date) -> None:
    """Validate the day's events and those still on hold, appending valid ones to the clean log.

    Only orphaned and future-dated events are held, since only they can become valid later.
    """
    as_of = midnight(day)
    new_events = extracts.on(day)["order_history"].select(*EVENT_COLUMNS)
    new_events = new_events.dropna(subset=EVENT_KEY).where(
        status_log.has_defined_status()
    )
    unreleased = load.before(HELD_EVENTS).where(F.isnull("released_on"))
    orders = extracts.through(day)["cust_order"]
    events = status_log.with_orders(union_all(unreleased, new_events), orders)
    events = materialize(
        events.withColumn("is_valid", passes_rules(status_log.validity_rules(as_of)))
    )

    hold_reason = route(
        {"orphan": ~F.col("has_order"), "future": status_log.is_future(as_of)}
    )
    newly_held = events.where(F.isnull("held_on") & hold_reason.isNotNull())
    released = events.where("held_on IS NOT NULL AND is_valid")
    audit_updates = union_all(
        newly_held.withColumns(
            {"hold_reason": hold_reason, "held_on": date_literal(day)}
        ),
        released.withColumn("released_on", date_literal(day)),
    )
    run_concurrently(
        load.spark,
        lambda: load.upsert(HELD_EVENTS, audit_updates),
        lambda: load.append(CLEAN_LOG, events.where("is_valid")),
    )


def release_quarantined_events(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Hold orphaned and future-dated events, and release them in a later run once they are valid.

    Returns the audit trail of every event that was ever held.
    """
    extracts = Extracts.at(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    for day in extracts.run_dates("order_history", "cust_order"):
        warehouse.run(f"release-{day}", hold_or_release, extracts, day)
    return warehouse.read(HELD_EVENTS).drop("status_id", "status_date")
