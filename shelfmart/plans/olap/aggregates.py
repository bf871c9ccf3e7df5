"""A materialized sales aggregate, updated incrementally from each run's order lines."""

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.amounts import line_revenue
from shelfmart.functions.dates import date_literal
from shelfmart.operators.id_sets import IdSet
from shelfmart.operators.joins import lookup, lookup_split
from shelfmart.operators.rows import merge_partial_sums, union_all
from shelfmart.plans import shop
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.scratch import materialize_with_stats
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse, writes

MONTHLY_SALES = Table(
    "monthly_book_sales",
    {"order_month": "date", "book_id": "bigint", **shop.SALES_TOTALS},
)
SALES_AWAITING_ORDER = Table(
    "book_sales_awaiting_order",
    {"order_id": "bigint", "book_id": "bigint", **shop.SALES_TOTALS},
)
LANGUAGE_SALES = Table(
    "yearly_language_sales",
    {
        "run_date": "date",
        "order_year": "int",
        "language_id": "bigint",
        **shop.SALES_TOTALS,
    },
)


@writes(MONTHLY_SALES, SALES_AWAITING_ORDER)
def merge_monthly_sales(load: Load, extracts: Extracts, day: date) -> None:
    """Merge the day's lines into the monthly totals, staging orphans until their order arrives."""
    lines = extracts.on(day)["order_line"].dropna(subset="order_id")
    new_sales = lines.withColumns({"line_count": F.lit(1), "revenue": line_revenue()})
    orders = extracts.through(day)["cust_order"]
    order_months = orders.selectExpr(
        "order_id", "trunc(order_date, 'month') AS order_month"
    )
    pending = union_all(load.before(SALES_AWAITING_ORDER), new_sales)
    order_months = IdSet(pending, "order_id").inside(order_months)
    matched, unmatched = lookup_split(
        pending, order_months, "order_id", IdSet(orders, "order_id").outside
    )
    existing = load.before(MONTHLY_SALES)
    merged = merge_partial_sums(
        [existing, matched], ["order_month", "book_id"], shop.SALES_TOTALS
    )
    run_concurrently(
        load.spark,
        lambda: load.replace(MONTHLY_SALES, merged),
        lambda: load.replace(SALES_AWAITING_ORDER, unmatched),
    )


def _merge_and_roll_up(
    load: Load, extracts: Extracts, languages: Callable[[], DataFrame], day: date
) -> None:
    merge_monthly_sales(load, extracts, day)
    monthly_sales = load.read(MONTHLY_SALES).selectExpr(
        "*", "year(order_month) AS order_year"
    )
    monthly_sales = lookup(monthly_sales, languages(), "book_id")
    yearly_sales = merge_partial_sums(
        [monthly_sales], ["order_year", "language_id"], shop.SALES_TOTALS
    )
    load.append(LANGUAGE_SALES, yearly_sales.withColumn("run_date", date_literal(day)))


def refresh_sales_aggregate(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh sales by month and book, including late-arriving lines.

    Returns sales by year and language after each run, rolled up from the monthly aggregate alone.
    """
    extracts = Extracts.at(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    languages = cache(
        lambda: materialize_with_stats(
            extracts.earliest()["book"]["book_id", "language_id"]
        )
    )
    for day in extracts.run_dates("cust_order", "order_line"):
        warehouse.run(
            f"{MONTHLY_SALES.name}-{day}", _merge_and_roll_up, extracts, languages, day
        )
    return warehouse.read(LANGUAGE_SALES)
