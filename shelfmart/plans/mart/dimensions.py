"""The date dimension, the insert-only and SCD Type 1 dimensions, and the book-author bridge table.

Each `merge_*` step takes an open load and one extract of the master tables. The corresponding job
applies that step to every extract not yet loaded into its target.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.functions.dates import date_literal, midnight
from shelfmart.functions.text import UNKNOWN
from shelfmart.operators.calendar import (
    build_date_dimension,
    days_between,
    days_covering,
)
from shelfmart.operators.dimensions import get_new_members, merge_scd1
from shelfmart.operators.joins import lookup
from shelfmart.operators.quarantine import quarantine, lookup_miss_rule
from shelfmart.operators.rows import any_differs, route
from shelfmart.plans.mart.tables import (
    AUTHOR_BOOK,
    AUTHOR_BOOK_REJECTS,
    CALENDAR_END,
    CALENDAR_START,
    DIM_AUTHOR,
    DIM_BOOK,
    DIM_COUNTRY,
    DIM_DATE,
    DIM_LANGUAGE,
    DIM_SHIPPING_METHOD,
)
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import EXTRACT_DATE
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse, writes

# Book columns overwritten on change (SCD Type 1). Language and publisher keep their initial values.
BOOK_TRACKED_COLUMNS = ["title", "isbn13", "num_pages", "publication_date"]


def get_current_master_data(extracts: Extracts) -> Extracts:
    """Build a snapshot of all extracts: each member's latest values, or earliest for fixed columns."""

    def get_snapshot(name: str) -> DataFrame:
        if name in ("book_language", "shipping_method"):
            return extracts.earliest()[name]
        return extracts.settled(
            name, ["language_id", "publisher_name"] if name == "book" else []
        )

    return Extracts(get_snapshot)


def ensure_calendar(load: Load, holidays: DataFrame | None = None) -> None:
    """Create the date dimension if it is missing, or rebuild it if `holidays` is given."""
    if holidays is not None or not load.warehouse.has(DIM_DATE):
        days = days_between(load.spark, CALENDAR_START, CALENDAR_END)
        load.replace(DIM_DATE, build_date_dimension(days, holidays))


def get_date_keys(mart: Load | Warehouse) -> DataFrame:
    """Return the date keys, excluding the sentinel. Broadcast, as there are at most 11,323 rows."""
    days = mart.read(DIM_DATE).where(
        F.col("calendar_date").between(CALENDAR_START, CALENDAR_END)
    )
    return F.broadcast(days.select("calendar_date", "date_sk"))


def _append_new_members(
    load: Load, table: Table, incoming: DataFrame, natural_key: str
) -> None:
    existing, (surrogate_key,) = load.before(table), table.keys
    if (
        not load.warehouse.has(table)
        or not incoming.join(existing, natural_key, "left_anti").isEmpty()
    ):
        last_key = load.warehouse.last_key(table)
        load.append(
            table,
            get_new_members(existing, incoming, [natural_key], surrogate_key, last_key),
        )


@writes(DIM_LANGUAGE)
def merge_languages(load: Load, masters: Extracts) -> None:
    _append_new_members(load, DIM_LANGUAGE, masters["book_language"], "language_id")


@writes(DIM_SHIPPING_METHOD)
def merge_shipping_methods(load: Load, masters: Extracts) -> None:
    _append_new_members(
        load, DIM_SHIPPING_METHOD, masters["shipping_method"], "method_id"
    )


@writes(DIM_COUNTRY)
def merge_countries(load: Load, masters: Extracts) -> None:
    existing = load.before(DIM_COUNTRY)
    incoming = masters["country"]
    countries = merge_scd1(
        existing, incoming, ["country_id"], "country_sk", ["country_name"]
    )
    load.replace(DIM_COUNTRY, countries)


@writes(DIM_AUTHOR)
def merge_authors(load: Load, masters: Extracts) -> None:
    existing = load.before(DIM_AUTHOR)
    incoming = masters["author"].fillna(UNKNOWN, ["author_name"])
    authors = merge_scd1(
        existing, incoming, ["author_id"], "author_sk", ["author_name"]
    )
    load.replace(DIM_AUTHOR, authors)


@writes(DIM_BOOK)
def merge_books(load: Load, masters: Extracts) -> None:
    """Upsert books, refreshing the language key on every run to handle late-arriving languages."""
    existing = load.before(DIM_BOOK).drop("language_sk")
    books = merge_scd1(
        existing, masters["book"], ["book_id"], "book_sk", BOOK_TRACKED_COLUMNS
    )
    languages = load.read(DIM_LANGUAGE).select("language_id", "language_sk")
    load.replace(DIM_BOOK, lookup(books, languages, "language_id"))


@writes(AUTHOR_BOOK, AUTHOR_BOOK_REJECTS)
def merge_bridge(load: Load, masters: Extracts, day: date) -> None:
    pairs = masters["book_author"].select("book_id", "author_id").distinct()
    pairs = lookup(pairs, load.read(DIM_BOOK).select("book_id", "book_sk"), "book_id")
    pairs = lookup(
        pairs, load.read(DIM_AUTHOR).select("author_id", "author_sk"), "author_id"
    )
    rules = [
        lookup_miss_rule("book_sk", "book"),
        lookup_miss_rule("author_sk", "author"),
    ]
    pairs = pairs.join(load.before(AUTHOR_BOOK), list(AUTHOR_BOOK.keys), "left_anti")
    new_pairs, rejected = quarantine(materialize(pairs), rules, midnight(day))
    run_concurrently(
        load.spark,
        lambda: load.append(
            AUTHOR_BOOK, new_pairs.withColumn("loaded_on", date_literal(day))
        ),
        lambda: load.append(AUTHOR_BOOK_REJECTS, rejected),
    )


def merge_authorship(load: Load, masters: Extracts, day: date) -> None:
    """Merge books and authors, then the bridge table that references both."""
    run_concurrently(
        load.spark,
        lambda: merge_books(load, masters),
        lambda: merge_authors(load, masters),
    )
    merge_bridge(load, masters, day)


def _load_dimension(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    source: str,
    merge_step,
    table: Table,
) -> DataFrame:
    extracts = Extracts.at(spark, source_dir)
    mart = Warehouse(spark, target_dir)
    for day in extracts.run_dates(source):
        mart.run(f"{table.name}-{day}", merge_step, extracts.on(day))
    return mart.read(table)


def load_dim_country(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert new countries and overwrite changed names."""
    return _load_dimension(
        spark, source_dir, target_dir, "country", merge_countries, DIM_COUNTRY
    )


def load_dim_language(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert new languages; later changes to a language are ignored."""
    return _load_dimension(
        spark, source_dir, target_dir, "book_language", merge_languages, DIM_LANGUAGE
    )


def load_dim_shipping_method(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert new shipping methods; later name and cost changes are ignored."""
    return _load_dimension(
        spark,
        source_dir,
        target_dir,
        "shipping_method",
        merge_shipping_methods,
        DIM_SHIPPING_METHOD,
    )


def load_dim_author(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert new authors and overwrite changed names; a missing name becomes 'Unknown'."""
    return _load_dimension(
        spark, source_dir, target_dir, "author", merge_authors, DIM_AUTHOR
    )


def load_dim_book(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert new books and overwrite changed titles, ISBNs, page counts and publication dates."""
    books = _load_dimension(
        spark, source_dir, target_dir, "book", merge_books, DIM_BOOK
    )
    return books.drop("language_sk")


def load_author_book_bridge(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert each book-author pair once both dimension rows exist; pairs are never deleted."""
    extracts = Extracts.at(spark, source_dir)
    mart = Warehouse(spark, target_dir)
    for day in extracts.run_dates("book_author", "book", "author"):
        mart.run(f"{AUTHOR_BOOK.name}-{day}", merge_authorship, extracts.on(day), day)

    books = mart.read(DIM_BOOK).select("book_sk", "book_id")
    authors = mart.read(DIM_AUTHOR).select("author_sk", "author_id")
    pairs = lookup(mart.read(AUTHOR_BOOK), books, "book_sk", on_miss="error")
    pairs = lookup(pairs, authors, "author_sk", on_miss="error")
    return pairs.select("book_sk", "author_sk", "book_id", "author_id", "loaded_on")


def build_dim_date(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Write a date dimension covering all years with orders, plus the sentinel date."""
    days = days_covering(Extracts.at(spark, source_dir)["cust_order"], "order_date")
    return Warehouse(spark, target_dir).store(
        DIM_DATE.name, build_date_dimension(days, holidays)
    )


def route_book_changes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Classify extracted book rows as insert, update or unchanged, and write them partitioned by route."""
    # Each book has one row per extract, which bounds the window partition size.
    window = Window.partitionBy("book_id").orderBy(EXTRACT_DATE)
    change_exprs = [
        F.when(any_differs([(name, F.lag(name).over(window))]), name)
        for name in BOOK_TRACKED_COLUMNS
    ]
    changed_columns = F.concat_ws(",", *change_exprs)
    cases = {
        "insert": F.lag(EXTRACT_DATE).over(window).isNull(),
        "update": changed_columns != "",
    }
    routed = (
        Extracts.at(spark, source_dir)["book"]
        .withColumns(
            {"route": route(cases, "unchanged"), "changed_columns": changed_columns}
        )
        .withColumn(
            "changed_columns", F.expr("if(route = 'update', changed_columns, NULL)")
        )
    )
    book_changes = Warehouse(spark, target_dir).store("book_changes", routed, "route")
    return book_changes.select("book_id", EXTRACT_DATE, "route", "changed_columns")
