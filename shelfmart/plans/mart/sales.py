"""The append-only sales fact table, with one row per order line."""

from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.amounts import line_revenue
from shelfmart.functions.dates import (
    date_key,
    date_literal,
    midnight,
    timestamp_literal,
)
from shelfmart.operators.id_sets import IdSet
from shelfmart.operators.joins import lookup, get_new_rows
from shelfmart.operators.ordering import add_surrogate_keys
from shelfmart.operators.quarantine import (
    QUARANTINE_DATE,
    ValidationRule,
    nullify_columns_in_valid_rows,
    passes_rules,
    quarantine,
    lookup_miss_rule,
)
from shelfmart.operators.rows import union_all
from shelfmart.plans import shop
from shelfmart.plans.mart.conformed import SALES_MASTERS, open_current_mart
from shelfmart.plans.mart.customers import (
    get_customer_keys,
    get_resolved_customer_versions,
)
from shelfmart.plans.mart.dimensions import get_date_keys
from shelfmart.plans.mart.tables import (
    CALENDAR_START,
    DIM_BOOK,
    DIM_CUSTOMER,
    DIM_SHIPPING_METHOD,
    FACT_ORDERS,
    LINES_AWAITING_ORDER,
    SALES_REJECTS,
)
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts, incremental_scan
from shelfmart.sources.schemas import EXTRACT_DATE
from shelfmart.sources.scratch import materialize, materialize_with_stats
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse, writes
from shelfmart.sources.watermarks import Watermarks, data_watermark

LOOKBACK_DAYS = 30
RECOVERY_LOAD_NAME = "sales_recovery"
SALES_SOURCES = (*SALES_MASTERS, "cust_order", "order_line")

# Lookup name -> (join key, result column that is null on a lookup miss).
LOOKUPS = {
    "order": ("order_id", "found_order_id"),
    "book": ("book_id", "book_sk"),
    "customer": ("customer_id", "customer_sk"),
    "shipping": ("shipping_method_id", "shipping_sk"),
    "date": ("order_date", "date_sk"),
}

LINE_KEYS = Table(
    "order_line_keys",
    {"line_id": "bigint", EXTRACT_DATE: "date", "order_line_sk": "bigint"},
    ("order_line_sk",),
)


def lookup_rules() -> list[ValidationRule]:
    return [
        lookup_miss_rule(result_col, name) for name, (_, result_col) in LOOKUPS.items()
    ]


def get_current_customer_keys(mart: Load | Warehouse) -> DataFrame:
    """Return the customer key lookup for sales loaded by a refresh."""
    return get_customer_keys(mart.read(DIM_CUSTOMER), "open")


def get_active_customer_keys(mart: Load | Warehouse) -> DataFrame:
    """Return the customer key lookup for sales loaded against the latest master data."""
    return get_customer_keys(get_resolved_customer_versions(mart), "open")


def resolve_line_keys(
    mart: Load | Warehouse,
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    keep_orphans: bool = True,
) -> DataFrame:
    """Join order lines to their orders and dimension keys, leaving null on a lookup miss.

    Three of the four keys depend only on the order, so they are resolved before the join, on a
    fraction of the rows. `customers` comes from `get_customer_keys`.
    """
    methods = mart.read(DIM_SHIPPING_METHOD).select("method_id", "shipping_sk")

    headers = orders.drop(EXTRACT_DATE).withColumn("found_order_id", F.col("order_id"))
    headers = lookup(headers, methods, {"shipping_method_id": "method_id"})
    headers = lookup(headers, get_date_keys(mart), {"order_date": "calendar_date"})
    headers = lookup(headers, customers, "customer_id")

    on_miss = "null" if keep_orphans else "drop"
    resolved = lookup(lines.drop(EXTRACT_DATE), headers, "order_id", on_miss)
    return lookup(resolved, mart.read(DIM_BOOK).select("book_id", "book_sk"), "book_id")


def filter_sales_since(facts: DataFrame, day: date) -> DataFrame:
    """Return facts dated on or after `day`, pruning older partitions and files."""
    is_recent = F.col("date_sk") >= date_key(date_literal(day))
    return facts.where((F.col("order_year") >= day.year) & is_recent)


@writes(FACT_ORDERS, SALES_REJECTS)
def append_sales(
    load: Load, resolved: DataFrame, day: date, since: date = CALENDAR_START
) -> None:
    """Append resolved lines not yet in the fact table, and quarantine those with a lookup miss.

    Only facts from `since` onward are checked for duplicates, so no line may be dated earlier.
    """
    existing = filter_sales_since(load.before(FACT_ORDERS), since)
    is_initial_load = not load.warehouse.has(FACT_ORDERS)
    write_sales(
        load,
        resolved if is_initial_load else IdSet(existing, "line_id").outside(resolved),
        day,
    )


def _build_facts_and_rejects(
    resolved: DataFrame, day: date, last_key: int
) -> tuple[DataFrame, DataFrame]:
    """Split resolved lines into facts and rejects. Surrogate keys and files are ordered by date."""
    rules = lookup_rules()
    resolved = nullify_columns_in_valid_rows(
        resolved, rules, ["book_id", "customer_id", "shipping_method_id"]
    )
    keyed = add_surrogate_keys(
        resolved, "order_line_sk", ["date_sk", "line_id"], last_key, passes_rules(rules)
    )
    accepted, rejected = quarantine(keyed, rules, midnight(day))
    derived_columns = {
        "total_revenue": line_revenue(),
        "loaded_on": date_literal(day),
        "order_year": F.year("order_date"),
    }
    return accepted.withColumns(derived_columns), rejected


def write_sales(
    load: Load, new_lines: DataFrame, day: date, anew: bool = False
) -> None:
    """Append new resolved lines to the fact and reject tables, or overwrite both if `anew`."""
    write = load.replace if anew else load.append
    last_key = 0 if anew else load.warehouse.last_key(FACT_ORDERS)
    facts, rejected = _build_facts_and_rejects(new_lines, day, last_key)
    run_concurrently(
        load.spark,
        lambda: write(FACT_ORDERS, facts),
        lambda: write(SALES_REJECTS, rejected),
    )


@writes(FACT_ORDERS, SALES_REJECTS)
def load_all_sales(load: Load, resolved: DataFrame, day: date) -> None:
    """Overwrite the fact table with all resolved lines, or append if other jobs have loaded it."""
    if load.owns(FACT_ORDERS):
        write_sales(load, resolved, day, anew=True)
    else:
        append_sales(load, resolved, day)


@writes(FACT_ORDERS)
def recover_sales(
    load: Load, orders: DataFrame, customers: DataFrame, day: date
) -> None:
    """Append previously rejected lines whose lookups now succeed, retaining their reject records."""
    rejected = LINES_AWAITING_ORDER.conform(load.before(SALES_REJECTS)).distinct()
    loaded = IdSet(rejected, "line_id").inside(load.before(FACT_ORDERS))
    retry_lines = materialize(get_new_rows(rejected, loaded, "line_id"))
    orders = IdSet(retry_lines, "order_id").inside(orders)
    resolved = resolve_line_keys(
        load, retry_lines, orders, customers, keep_orphans=False
    )
    recovered = resolved.where(passes_rules(lookup_rules()))
    load.append(
        FACT_ORDERS,
        _build_facts_and_rejects(recovered, day, load.warehouse.last_key(FACT_ORDERS))[
            0
        ],
    )


@writes(FACT_ORDERS, SALES_REJECTS, LINES_AWAITING_ORDER)
def append_sales_after(
    load: Load,
    extracts: Extracts,
    customers: DataFrame,
    previous: date | None,
    day: date,
    watermark: datetime,
) -> None:
    """Append the lines extracted by `day` whose order is dated strictly after the watermark.

    Watermarks never decrease, so a line processed by the `previous` run can still load only if it
    was rejected or its order had not arrived. Both sets are persisted, so each run reads them and
    its own batch instead of rescanning all extracts.
    """
    lines = extracts.between(previous, day)["order_line"]
    if previous:
        rejected_last_run = F.col(QUARANTINE_DATE) == timestamp_literal(
            midnight(previous)
        )
        retry_lines = LINES_AWAITING_ORDER.conform(
            load.before(SALES_REJECTS).where(rejected_last_run)
        )
        lines = union_all(
            lines, retry_lines.union(load.before(LINES_AWAITING_ORDER)).distinct()
        )

    orders = extracts.through(day)["cust_order"]
    new_orders = incremental_scan(orders, "order_date", watermark)
    resolved = resolve_line_keys(load, lines, new_orders, customers, keep_orphans=False)
    run_concurrently(
        load.spark,
        lambda: append_sales(load, resolved, day, since=watermark.date()),
        lambda: load.replace(LINES_AWAITING_ORDER, find_orphan_lines(lines, orders)),
    )


def find_orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines that reference an order that has not arrived."""
    return IdSet(orders, "order_id").outside(lines.dropna(subset="order_id"))


def read_sales_with_natural_keys(mart: Warehouse) -> DataFrame:
    """Read the fact table with its dimension surrogate keys mapped back to natural keys."""
    facts = mart.read(FACT_ORDERS)
    for dimension, natural_keys in (
        (DIM_SHIPPING_METHOD, ["method_id"]),
        (DIM_BOOK, ["book_id"]),
        (DIM_CUSTOMER, ["customer_id", "address_id"]),
    ):
        key_mapping = materialize_with_stats(
            mart.read(dimension).select(*dimension.keys, *natural_keys)
        )
        facts = lookup(facts, key_mapping, dimension.keys, on_miss="error")
    return facts.select(
        "order_line_sk",
        "line_id",
        "order_id",
        "book_id",
        "customer_id",
        "address_id",
        "method_id",
        "date_sk",
        "price",
        "quantity",
        "total_revenue",
        "loaded_on",
    )


def open_sales_mart(
    spark: SparkSession, source_dir: str, target_dir: str | None, as_of: datetime
) -> tuple[Extracts, Warehouse]:
    """Return the extracts and a mart prepared for an incremental sales load.

    Updates the dimensions to the latest master data, and retries lines that were rejected before
    new extracts arrived.
    """
    extracts, mart = open_current_mart(spark, source_dir, target_dir, as_of, books=True)
    label = extracts.load_label(
        RECOVERY_LOAD_NAME, as_of, [*SALES_MASTERS, "cust_order"]
    )

    def retry_rejects(load: Load) -> None:
        if load.warehouse.has(SALES_REJECTS):
            recover_sales(
                load,
                extracts["cust_order"],
                get_active_customer_keys(mart),
                as_of.date(),
            )

    mart.run(label, retry_rejects)
    return extracts, mart


def load_sales_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
) -> DataFrame:
    """Incrementally append the lines of orders dated after the previous run.

    The watermark is based on processing time, so late-arriving orders are never loaded.
    `audit_watermark_losses` measures the loss, and `load_sales_fact_lookback` reduces it.
    """
    extracts, mart = open_sales_mart(spark, source_dir, target_dir, as_of)
    watermarks = Watermarks(mart)
    customers = get_active_customer_keys(mart)
    for previous, day in pairwise(
        [None, *extracts.run_dates("cust_order", "order_line")]
    ):
        watermark = watermarks.read()["cust_order"]
        mart.run(
            f"sales-{day}",
            append_sales_after,
            extracts,
            customers,
            previous,
            day,
            watermark,
        )
        watermarks.advance(cust_order=midnight(day))
    return read_sales_with_natural_keys(mart)


def load_sales_fact_lookback(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Incrementally append sales, with a lookback window from the latest order date seen so far.

    Late-arriving and same-day orders within the window are loaded exactly once. Orders dated after
    the run date do not advance the watermark.
    """
    extracts, mart = open_sales_mart(spark, source_dir, target_dir, as_of)
    watermarks = Watermarks(mart)
    customers = get_active_customer_keys(mart)
    for previous, day in pairwise(
        [None, *extracts.run_dates("cust_order", "order_line")]
    ):
        watermark = watermarks.read()["cust_order"]
        lookback_cutoff = watermark - timedelta(days=lookback_days + 1)
        label = f"sales_lookback-{day}"
        mart.run(
            label,
            append_sales_after,
            extracts,
            customers,
            previous,
            day,
            lookback_cutoff,
        )
        orders_to_date = extracts.through(day)["cust_order"].where(
            F.col("order_date") <= date_literal(day)
        )
        watermarks.advance(
            cust_order=data_watermark(orders_to_date, "order_date", watermark)
        )
    return read_sales_with_natural_keys(mart).drop(
        "order_line_sk", "address_id", "price", "quantity"
    )


def load_sales_fact_full(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
) -> DataFrame:
    """Load every order line in one run, for an initial load or a backfill.

    Old orders may belong to customers with no active address, so any customer version can match.
    """
    extracts, mart = open_current_mart(spark, source_dir, target_dir, as_of, books=True)
    customers = get_customer_keys(get_resolved_customer_versions(mart), "any")
    resolved = resolve_line_keys(
        mart, extracts["order_line"], extracts["cust_order"], customers
    )
    label = extracts.load_label("sales_full", as_of, SALES_SOURCES)
    mart.run(label, load_all_sales, resolved, as_of.date())
    return read_sales_with_natural_keys(mart).drop("loaded_on")


@writes(LINE_KEYS)
def append_line_keys(load: Load, extracts: Extracts, day: date) -> None:
    """Append keys for new lines. Each line arrives once, so only its extract's keys are checked."""
    lines = extracts.on(day)["order_line"].select("line_id", EXTRACT_DATE)
    existing = load.before(LINE_KEYS).where(F.col(EXTRACT_DATE) == date_literal(day))
    new_lines = lines.join(existing, "line_id", "left_anti")
    last_key = load.warehouse.last_key(LINE_KEYS)
    load.append(
        LINE_KEYS, add_surrogate_keys(new_lines, "order_line_sk", ["line_id"], last_key)
    )


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to each extract's lines in id order, continuing from the maximum key."""
    extracts = Extracts.at(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    for day in extracts.run_dates("order_line"):
        warehouse.run(f"{LINE_KEYS.name}-{day}", append_line_keys, extracts, day)
    return warehouse.read(LINE_KEYS)
