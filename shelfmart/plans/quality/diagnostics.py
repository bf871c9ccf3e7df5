"""Read-only data quality checks on the raw status log, for manual review before cleaning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.functions.amounts import percent
from shelfmart.functions.dates import day_diff, timestamp_literal
from shelfmart.functions.text import label
from shelfmart.operators.joins import skew_join, anti_join
from shelfmart.operators.ordering import add_lag_columns
from shelfmart.operators.quarantine import find_duplicate_keys, count_nulls
from shelfmart.plans import shop, status_log
from shelfmart.plans.status_log import EVENT_COLUMNS, EVENT_KEY
from shelfmart.sources.extracts import read_source

STUCK_AFTER_DAYS = 30


def _read_status_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_history").select(*EVENT_COLUMNS)


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "cust_order")


def history_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in the status log's event key columns."""
    return count_nulls(_read_status_log(spark, source_dir), EVENT_KEY)


def orphan_status_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the events whose `order_id` is null or has no matching order."""
    return anti_join(
        _read_status_log(spark, source_dir), _orders(spark, source_dir), "order_id"
    )


def invalid_status_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the events whose status is null or not a defined code."""
    return _read_status_log(spark, source_dir).where(
        F.isnull("status_id") | ~status_log.has_defined_status()
    )


def events_before_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the events dated before their order was placed, with the gap in days."""
    orders = _orders(spark, source_dir).select("order_id", "order_date")
    early_events = skew_join(
        _read_status_log(spark, source_dir),
        orders,
        "order_id",
        where=status_log.precedes_order(),
    )
    gap_days = day_diff("order_date", "status_date").alias("day_diff")
    return early_events.select(
        "history_id", "order_id", "order_date", "status_date", gap_days
    )


def future_status_events(
    spark: SparkSession, source_dir: str, as_of: datetime = shop.AS_OF
) -> DataFrame:
    """List the events dated after `as_of`."""
    return _read_status_log(spark, source_dir).where(status_log.is_future(as_of))


def duplicate_status_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the duplicate (order, status, timestamp) keys in the status log."""
    return find_duplicate_keys(_read_status_log(spark, source_dir), EVENT_KEY)


def orders_without_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the orders that have no status events, valid or invalid."""
    orders = _orders(spark, source_dir).select("order_id", "order_date", "customer_id")
    logged_order_ids = _read_status_log(spark, source_dir).select("order_id").distinct()
    return orders.join(logged_order_ids, "order_id", "left_anti")


def status_regressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the events that move an order to a lower status, excluding cancellations and returns."""
    events = add_lag_columns(
        _read_status_log(spark, source_dir),
        key="order_id",
        order=["status_date", "history_id"],
        columns=["status_id", "status_date"],
    )
    status = F.col("status_id")
    return events.where(
        (status < F.col("prev_status_id")) & ~status.isin(shop.CANCELLED, shop.RETURNED)
    )


def _aggregate_status_flags(events: DataFrame, **statuses: list[int]) -> DataFrame:
    """Return one row per order, with a flag per keyword that is true if any listed status occurs."""
    flags = [
        F.bool_or(F.col("status_id").isin(codes).eqNullSafe(True)).alias(name)
        for name, codes in statuses.items()
    ]
    return events.where(F.isnotnull("order_id")).groupBy("order_id").agg(*flags)


def orders_skipping_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the delivered orders that have neither a pending nor an in-progress event."""
    events = _read_status_log(spark, source_dir).where(
        F.col("status_id").between(shop.PENDING, shop.DELIVERED)
    )
    status_flags = _aggregate_status_flags(
        events, delivered=[shop.DELIVERED], middle=[shop.PENDING, shop.IN_PROGRESS]
    )
    return status_flags.where("delivered AND NOT middle").select("order_id")


def stuck_orders(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = shop.AS_OF,
    days: int = STUCK_AFTER_DAYS,
) -> DataFrame:
    """List 'Order Received' events older than `days` whose order never progressed, oldest first."""
    events = _read_status_log(spark, source_dir).where(F.isnotnull("order_id"))
    received_events = events.where(F.col("status_id") == shop.RECEIVED).select(
        "history_id",
        "order_id",
        F.col("status_date").alias("received_date"),
        day_diff("status_date", timestamp_literal(as_of)).alias("days_stuck"),
    )
    progress_events = events.where(F.col("status_id") > shop.RECEIVED)
    stuck = anti_join(
        received_events.where(F.col("days_stuck") > days), progress_events, "order_id"
    )
    return stuck.orderBy(F.desc("days_stuck"), "history_id")


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the event count and percentage for each defined status, most frequent first."""
    events = _read_status_log(spark, source_dir).where(status_log.has_defined_status())
    status_counts = events.groupBy("status_id").agg(F.count("*").alias("total_records"))
    total = F.sum("total_records").over(Window.partitionBy())
    return status_counts.select(
        label("status_id", shop.STATUS_LABELS).alias("status_value"),
        "total_records",
        percent("total_records", total).alias("percentage"),
    ).orderBy(F.desc("total_records"), "status_value")


def funnel_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orders in the log, and those with and without an 'Order Received' event."""
    return _aggregate_status_flags(
        _read_status_log(spark, source_dir), received=[shop.RECEIVED]
    ).agg(
        F.count("*").alias("total_unique_orders"),
        F.count_if("received").alias("orders_with_step1"),
        F.count_if(~F.col("received")).alias("orders_missing_step1"),
    )
