"""Reports that group customers and authors into connected components by shared attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.amounts import sum_amount
from shelfmart.functions.text import ascii_lower, trim_to_null
from shelfmart.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from shelfmart.operators.joins import lookup
from shelfmart.operators.rows import union_all
from shelfmart.plans import shop
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.scratch import materialize

# Entered by shop staff when a customer provides no email.
PLACEHOLDER_EMAIL = "none@shop.invalid"


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group duplicate accounts, matching transitively on email or on name and address.

    Each account is assigned the lowest ID in its group as `master_customer_id`.
    """
    extracts = Extracts.at(spark, source_dir)
    accounts = materialize(
        extracts.latest()["shop_customer"].select(
            "customer_id",
            "first_name",
            "last_name",
            F.nullif(
                ascii_lower(trim_to_null("email")), F.lit(PLACEHOLDER_EMAIL)
            ).alias("email"),
        )
    )
    named_accounts = accounts.where("first_name <> '' AND last_name <> ''")
    address_links = (
        extracts["customer_address"].select("customer_id", "address_id").distinct()
    )
    account_addresses = lookup(
        address_links, named_accounts, "customer_id", on_miss="drop"
    )
    edges = union_all(
        build_edges_by_shared_value(accounts, "customer_id", ["email"]),
        build_edges_by_shared_value(
            account_addresses, "customer_id", ["first_name", "last_name", "address_id"]
        ),
    )
    components = connected_components(edges, "customer_id")
    return accounts.join(components, "customer_id", "left").select(
        "customer_id",
        F.coalesce("lowest", "customer_id").alias("master_customer_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def coauthor_group_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales per connected component of the co-authorship graph.

    Each book belongs to exactly one group, so revenue is additive across groups, unlike across
    authors.
    """
    extracts = Extracts.at(spark, source_dir)
    book_authors = materialize(shop.authorship(extracts).select("book_id", "author_id"))
    edges = build_edges_by_shared_value(book_authors, "author_id", ["book_id"])
    components = connected_components(edges, "author_id")

    books = book_authors.groupBy("book_id").agg(F.min("author_id").alias("author_id"))
    books = books.join(
        shop.aggregate_order_lines(shop.sales(extracts), "book_id"), "book_id", "left"
    )
    return (
        lookup(books, components, "author_id")
        .groupBy(F.coalesce("lowest", "author_id").alias("group_id"))
        .agg(
            F.coalesce(F.max("size"), F.lit(1)).alias("author_count"),
            F.count("*").alias("book_count"),
            F.sum(F.zeroifnull("line_count")).alias("line_count"),
            sum_amount("revenue").alias("revenue"),
        )
    )
