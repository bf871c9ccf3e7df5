"""Stream order lines into the sales fact table and live daily totals."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators.joins import lookup, get_new_rows, filter_to_batch_range
from shelfmart.operators.rows import merge_partial_sums, union_all
from shelfmart.plans import shop
from shelfmart.plans.mart.sales import (
    RECOVERY_LOAD_NAME,
    get_active_customer_keys,
    open_sales_mart,
    resolve_line_keys,
    read_sales_with_natural_keys,
    write_sales,
)
from shelfmart.plans.mart.tables import FACT_ORDERS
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
)

_DAILY_KEY_SCHEMA = {"order_date": "date", "shipping_method_id": "bigint"}

DAILY_SALES = Table("daily_sales", {**_DAILY_KEY_SCHEMA, **shop.SALES_TOTALS})
ORDERS_SEEN = Table("daily_sales_orders", {"order_id": "bigint", **_DAILY_KEY_SCHEMA})
PENDING_LINES = Table(
    "daily_sales_waiting", {"order_id": "bigint", **shop.SALES_TOTALS}
)


def follow_order_lines(
    mart: Warehouse, landing_dir: str, orders_dir: str, as_of: datetime | None = None
) -> Feed:
    """Append incoming order lines to the sales fact. The mart's dimensions must already be loaded.

    The stream delivers each line once, so a batch is deduplicated against the fact table only if
    another job has also loaded sales.
    """
    stream_name = "sales_stream"

    def append_sales(load: Load, lines: DataFrame) -> None:
        orders = read_batch_orders(lines, orders_dir)
        load_labels = load.warehouse.labels(FACT_ORDERS)
        if not all(
            label.startswith((stream_name, RECOVERY_LOAD_NAME)) for label in load_labels
        ):
            lines = get_new_rows(lines, load.before(FACT_ORDERS), "line_id")
        resolved = resolve_line_keys(
            load, lines, orders, get_active_customer_keys(load.warehouse)
        )
        write_sales(load, resolved, get_batch_time(load, as_of).date())

    return Feed(
        stream_name,
        read_stream(mart.spark, landing_dir, "order_line"),
        mart,
        append_sales,
    )


def stream_sales_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
) -> DataFrame:
    """Stream order lines into the sales fact exactly once, including late-arriving ones."""
    extracts, mart = open_sales_mart(spark, source_dir, target_dir, as_of)
    build_stream = partial(follow_order_lines, mart, orders_dir=source_dir, as_of=as_of)
    backfill(extracts, ["order_line"], mart, build_stream)
    return read_sales_with_natural_keys(mart).drop("address_id", "loaded_on")


def _merge_daily_sales(load: Load, batch: DataFrame) -> None:
    orders = ORDERS_SEEN.conform(batch.where("line_id IS NULL"))
    subtotals = shop.aggregate_order_lines(
        batch.where("line_id IS NOT NULL"), "order_id"
    )
    # Lines that are already pending can only match orders in this batch, so its key range suffices.
    headers = union_all(
        filter_to_batch_range(load.before(ORDERS_SEEN), batch, "order_id"), orders
    )
    pending = union_all(load.before(PENDING_LINES), subtotals)
    joined = materialize(lookup(pending, headers, "order_id", found="has_order"))
    matched = joined.where("has_order")
    unmatched = joined.where("NOT has_order")
    daily_totals = merge_partial_sums(
        [load.before(DAILY_SALES), matched], _DAILY_KEY_SCHEMA, shop.SALES_TOTALS
    )
    run_concurrently(
        load.spark,
        lambda: load.append(ORDERS_SEEN, orders.sortWithinPartitions("order_id")),
        lambda: load.replace(PENDING_LINES, unmatched),
        lambda: load.replace(DAILY_SALES, daily_totals),
    )


def follow_daily_sales(store: Warehouse, landing_dir: str) -> Feed:
    """Maintain sales totals by day and shipping method from the order and order line streams.

    A native stream-stream join would keep every line in state indefinitely and send all lines of
    an order to one task. This stores only the order headers and one subtotal per missing order.
    """
    streams = [
        read_stream(store.spark, landing_dir, name)
        for name in ("order_line", "cust_order")
    ]
    return Feed(DAILY_SALES.name, union_all(*streams), store, _merge_daily_sales)


def stream_daily_sales(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Join the order and order line streams into daily sales, regardless of which arrives first."""
    extracts = Extracts.at(spark, source_dir)
    store = Warehouse(spark, target_dir)
    backfill(
        extracts,
        ["order_line", "cust_order"],
        store,
        partial(follow_daily_sales, store),
    )
    return store.read(DAILY_SALES)
