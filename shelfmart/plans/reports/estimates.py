"""Non-additive measures, approximated with fixed-size sketches."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import to_epoch_seconds
from shelfmart.functions.text import label
from shelfmart.operators.joins import lookup
from shelfmart.plans import shop
from shelfmart.plans.olap.stars import LiveStar
from shelfmart.plans.reports.fulfilment import get_orders_with_shipping_method
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.sizing import build_sized_session

# 2^13 HyperLogLog buckets give a standard error of 1.2%.
_BUYER_SKETCH_BITS = 13
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# A frequent-items sketch tracking k items has a count error below 4 / k of the total row count.
_MAX_TRACKED_BOOKS = 10_000
_BESTSELLER_ERROR = 4 / _MAX_TRACKED_BOOKS


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers per publisher and year, with subtotals from merged sketches."""
    spark = build_sized_session(spark, source_dir, ["order_line", "cust_order", "book"])
    extracts = Extracts.at(spark, source_dir)
    publishers = extracts.earliest()["book"].select("book_id", "publisher_name")
    buyer_sketches = (
        lookup(shop.sales(extracts).dropna(subset="customer_id"), publishers, "book_id")
        .groupBy("publisher_name", F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", _BUYER_SKETCH_BITS).alias("buyers"),
        )
    )
    level_names = {0: "publisher_year", 1: "publisher", 2: "year", 3: "all"}
    return (
        buyer_sketches.cube("publisher_name", "order_year")
        .agg(
            label(F.grouping_id(), level_names).alias("level_name"),
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select(
            "level_name", "publisher_name", "order_year", "line_count", "approx_buyers"
        )
    )


def approx_lead_time_percentiles(
    spark: SparkSession, source_dir: str, as_of: datetime = shop.AS_OF
) -> DataFrame:
    """Estimate p50, p90 and p99 seconds from receipt to delivery, per shipping method and overall."""
    lead_time = to_epoch_seconds("delivered_date") - to_epoch_seconds(
        "order_received_date"
    )
    orders = get_orders_with_shipping_method(LiveStar.at(spark, source_dir, as_of))
    lead_time_stats = (
        orders.select("method_id", lead_time.alias("seconds"))
        .where("seconds >= 0")
        .rollup("method_id")
        .agg(
            label(F.grouping_id(), {0: "method", 1: "all"}).alias("level_name"),
            F.count("*").alias("order_count"),
            F.percentile_approx(
                "seconds", [*_PERCENTILES.values()], _PERCENTILE_ACCURACY
            ).alias("at"),
        )
    )
    percentile_columns = [
        F.col("at")[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return lead_time_stats.select(
        "level_name", "method_id", "order_count", *percentile_columns
    )


def approx_bestsellers(
    spark: SparkSession, source_dir: str, share: float = 0.005
) -> DataFrame:
    """Find every book that appears on at least `share` of the order lines, in a single pass.

    Counts may be off by 0.04% of all lines, so books just below the threshold may also be returned.
    """
    if share <= 2 * _BESTSELLER_ERROR:
        raise ValueError(f"share must exceed {2 * _BESTSELLER_ERROR}")
    num_candidates = min(
        math.ceil(1 / (share - 2 * _BESTSELLER_ERROR)), _MAX_TRACKED_BOOKS
    )
    order_lines = Extracts.at(spark, source_dir)["order_line"].where(
        F.isnotnull("book_id")
    )
    summary = order_lines.agg(
        F.expr(f"approx_top_k(book_id, {num_candidates}, {_MAX_TRACKED_BOOKS}) AS top"),
        F.count("*").alias("total_lines"),
    )
    book_counts = summary.select(
        F.inline("top").alias("book_id", "approx_lines"), "total_lines"
    )
    return book_counts.where(
        F.col("approx_lines") >= (share - _BESTSELLER_ERROR) * F.col("total_lines")
    )
