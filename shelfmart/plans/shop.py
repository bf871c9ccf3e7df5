"""Status codes and business definitions shared across jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.amounts import line_revenue, sum_amount
from shelfmart.functions.text import UNKNOWN
from shelfmart.operators.joins import lookup, semi_join
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import EXTRACT_DATE

# Default as-of time. Jobs do not read the system clock, so results are reproducible.
AS_OF = datetime(2026, 1, 1)

# Order status codes and their labels.
RECEIVED, PENDING, IN_PROGRESS, DELIVERED, CANCELLED, RETURNED = range(1, 7)
STATUS_LABELS = {
    RECEIVED: "Order Received",
    PENDING: "Pending Delivery",
    IN_PROGRESS: "Delivery In Progress",
    DELIVERED: "Delivered",
    CANCELLED: "Cancelled",
    RETURNED: "Returned",
}

# Status codes for customer-address links.
ACTIVE, INACTIVE = 1, 2

# Additive sales measures and their data types after aggregation.
SALES_TOTALS = {
    "line_count": "bigint",
    "quantity": "bigint",
    "revenue": "decimal(26,2)",
}


def orders(extracts: Extracts) -> DataFrame:
    return extracts["cust_order"].drop(EXTRACT_DATE)


def lines(extracts: Extracts) -> DataFrame:
    return (
        extracts["order_line"].drop(EXTRACT_DATE).withColumn("revenue", line_revenue())
    )


def sales(extracts: Extracts) -> DataFrame:
    """Return order lines with their order's columns and `revenue`, dropping orphaned lines."""
    return lookup(lines(extracts), orders(extracts), "order_id", on_miss="drop")


def aggregate_order_lines(order_lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate order lines by `keys` into the `SALES_TOTALS` measures."""
    return order_lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        sum_amount(line_revenue()).alias("revenue"),
    )


def get_order_totals(extracts: Extracts, how: str = "inner") -> DataFrame:
    """Join orders to their line totals. Use `how="left"` to keep orders with no lines."""
    return orders(extracts).join(
        aggregate_order_lines(extracts["order_line"], "order_id"), "order_id", how
    )


def get_author_names(extracts: Extracts) -> DataFrame:
    return (
        extracts.latest()["author"].select("author_id", "author_name").fillna(UNKNOWN)
    )


def authorship(extracts: Extracts) -> DataFrame:
    """Return distinct pairs of known books and authors across all extracts, with author names."""
    book_authors = extracts["book_author"].select("book_id", "author_id").distinct()
    book_authors = semi_join(book_authors, extracts["book"], "book_id")
    return lookup(book_authors, get_author_names(extracts), "author_id", on_miss="drop")


def get_countries(extracts: Extracts) -> DataFrame:
    return extracts.latest()["country"].select("country_id", "country_name")


def get_current_addresses(extracts: Extracts) -> DataFrame:
    """Return each customer's current address (the active one with the lowest ID) and its country.

    A customer is omitted if that address or its country is unknown.
    """
    latest = extracts.latest()
    active_links = latest["customer_address"].where(F.col("status_id") == ACTIVE)
    primary_links = active_links.groupBy("customer_id").agg(
        F.min("address_id").alias("address_id")
    )
    addresses = latest["address"].select("address_id", "city", "country_id")
    customer_addresses = lookup(primary_links, addresses, "address_id", on_miss="drop")
    return lookup(
        customer_addresses, get_countries(extracts), "country_id", on_miss="drop"
    )
