"""Schemas of the shop's operational source tables. Every row includes its extract date."""

from shelfmart.sources.tables import Table

EXTRACT_DATE = "extract_date"


def _source(name: str, *keys: str, **columns: str) -> Table:
    return Table(name, {**columns, EXTRACT_DATE: "date"}, keys)


# Incremental extracts: each row arrives once, possibly months late.
ORDER_TABLES = (
    _source(
        "order_line",
        "line_id",
        line_id="bigint",
        order_id="bigint",
        book_id="bigint",
        price="decimal(5,2)",
        quantity="int",
    ),
    _source(
        "order_history",
        "history_id",
        history_id="bigint",
        order_id="bigint",
        status_id="int",
        status_date="timestamp_ntz",
    ),
    _source(
        "cust_order",
        "order_id",
        order_id="bigint",
        order_date="date",
        customer_id="bigint",
        shipping_method_id="bigint",
    ),
)

# Full snapshots: each extract contains the whole table, so a key appears once per extract.
MASTER_TABLES = (
    _source(
        "shop_customer",
        "customer_id",
        customer_id="bigint",
        first_name="string",
        last_name="string",
        email="string",
    ),
    _source(
        "address",
        "address_id",
        address_id="bigint",
        street_number="string",
        street_name="string",
        city="string",
        country_id="bigint",
    ),
    _source(
        "customer_address",
        "customer_id",
        "address_id",
        customer_id="bigint",
        address_id="bigint",
        status_id="int",
    ),
    _source(
        "book",
        "book_id",
        book_id="bigint",
        title="string",
        isbn13="string",
        language_id="bigint",
        num_pages="int",
        publication_date="date",
        publisher_name="string",
    ),
    _source("author", "author_id", author_id="bigint", author_name="string"),
    _source(
        "book_author", "book_id", "author_id", book_id="bigint", author_id="bigint"
    ),
    _source("country", "country_id", country_id="bigint", country_name="string"),
    _source(
        "book_language",
        "language_id",
        language_id="bigint",
        language_code="string",
        language_name="string",
    ),
    _source(
        "shipping_method",
        "method_id",
        method_id="bigint",
        method_name="string",
        cost="decimal(6,2)",
    ),
)

SOURCE_TABLES = {table.name: table for table in ORDER_TABLES + MASTER_TABLES}
