"""Audits and reconciliation of order lines that are not loaded into the sales fact table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.amounts import line_revenue, sum_amount
from shelfmart.functions.text import label
from shelfmart.operators.joins import lookup, deduplicate_by_key
from shelfmart.operators.quarantine import QUARANTINE_DATE, REASON, passes_rules
from shelfmart.plans import shop
from shelfmart.plans.mart.conformed import open_current_mart
from shelfmart.plans.mart.sales import (
    LOOKUPS,
    SALES_SOURCES,
    get_active_customer_keys,
    load_all_sales,
    load_sales_fact,
    lookup_rules,
    resolve_line_keys,
)
from shelfmart.plans.mart.tables import FACT_ORDERS, SALES_REJECTS
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import EXTRACT_DATE
from shelfmart.sources.warehouse import Warehouse
from shelfmart.sources.watermarks import INITIAL_WATERMARK, Watermarks

log = logging.getLogger(__name__)


def sales_lookup_gate(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
) -> DataFrame:
    """Load all sales only if every lookup succeeds for every line; return the lookup misses.

    Matched and unmatched lines are always written to separate partitions of `sales_gate_lines`.
    """
    extracts, mart = open_current_mart(spark, source_dir, target_dir, as_of, books=True)
    customers = get_active_customer_keys(mart)
    resolved = resolve_line_keys(
        mart, extracts["order_line"], extracts["cust_order"], customers
    )
    resolved = resolved.withColumn("matched", passes_rules(lookup_rules()))
    lines = mart.store("sales_gate_lines", resolved, "matched")

    lookup_structs = [
        F.struct(
            F.lit(name).alias("lookup_name"),
            F.col(join_key).cast("string").alias("missing_value"),
            F.isnull(result_col).alias("missed"),
        )
        for name, (join_key, result_col) in LOOKUPS.items()
    ]
    # Without an order there is no customer, shipping method or date to look up.
    is_applicable = F.isnotnull("found_order_id") | F.col("lookup_name").isin(
        "order", "book"
    )
    results = lines.where("NOT matched").select("*", F.inline(F.array(*lookup_structs)))
    misses = (
        results.where(is_applicable)
        .where("missed")
        .select("line_id", "lookup_name", "missing_value")
    )
    misses = mart.store("sales_gate_misses", misses)

    if misses.isEmpty():
        load_label = extracts.load_label("sales_gated", as_of, SALES_SOURCES)
        mart.run(load_label, load_all_sales, lines, as_of.date())
        Watermarks(mart).advance(cust_order=as_of)
    else:
        log.warning("sales were not published, because some dimension lookups missed")
    return misses


def audit_watermark_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the late-arriving lines and revenue dropped by the processing-time watermark."""
    extracts = Extracts.at(spark, source_dir)
    run_dates = extracts.run_dates("cust_order", "order_line")
    watermark_by_run = dict(zip(run_dates, [INITIAL_WATERMARK.date(), *run_dates]))

    orders = extracts["cust_order"].withColumnRenamed(EXTRACT_DATE, "seen_on")
    sales = lookup(extracts["order_line"], orders, "order_id", on_miss="drop")
    daily_sales = sales.groupBy(
        F.greatest(EXTRACT_DATE, "seen_on").alias("visible_on"), "order_date"
    ).agg(F.count("*").alias("lines"), F.sum(line_revenue()).alias("amount"))
    watermark = label("visible_on", watermark_by_run).cast("date")
    is_missed = F.isnull("order_date") | (F.col("order_date") <= watermark)
    return daily_sales.groupBy(
        "visible_on", F.trunc("order_date", "month").alias("order_month")
    ).agg(
        F.sum("lines").alias("line_count"),
        sum_amount("amount").alias("revenue"),
        F.sum(F.when(is_missed, F.col("lines")).otherwise(0)).alias("missed_lines"),
        sum_amount(F.when(is_missed, F.col("amount"))).alias("missed_revenue"),
    )


def reconcile_sales_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
) -> DataFrame:
    """Update the sales fact table, then report each extract's line count and revenue by outcome.

    A line is loaded, rejected with a reason, or skipped by every run because its order is missing,
    undated or late. `loaded_revenue` is the revenue in the fact table for the same lines.
    """
    mart = Warehouse(spark, target_dir)
    load_sales_fact(spark, source_dir, mart.folder.root, as_of)
    loaded = mart.read(FACT_ORDERS).selectExpr(
        "line_id", "total_revenue", "'Loaded' AS in_fact"
    )
    rejects = mart.read(SALES_REJECTS).select("line_id", REASON, QUARANTINE_DATE)
    outcome = F.coalesce("in_fact", REASON, F.lit("Never taken")).alias("outcome")
    return (
        Extracts.at(spark, source_dir)["order_line"]
        .join(loaded, "line_id", "left")
        .join(
            deduplicate_by_key(rejects, ["line_id"], greatest=QUARANTINE_DATE),
            "line_id",
            "left",
        )
        .groupBy(EXTRACT_DATE, outcome)
        .agg(
            F.count("*").alias("line_count"),
            sum_amount(line_revenue()).alias("revenue"),
            sum_amount("total_revenue").alias("loaded_revenue"),
        )
    )
