"""Load the conformed dimensions that each fact table depends on, and enforce key constraints."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators.constraints import enforce_constraints
from shelfmart.operators.dimensions import Scd2Config
from shelfmart.plans.mart import dimensions
from shelfmart.plans.mart.customers import (
    SCD2_CURRENT_STATE,
    SCD2_PER_ADDRESS,
    merge_customers,
)
from shelfmart.plans.mart.tables import MART_CONSTRAINTS, MART_TABLES
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.warehouse import Load, Warehouse

# Source master tables for the dimensions shared by both facts, and for the sales dimensions.
ORDER_MASTERS = (
    "shipping_method",
    "country",
    "shop_customer",
    "address",
    "customer_address",
)
SALES_MASTERS = (*ORDER_MASTERS, "book")


def merge_order_dimensions(
    load: Load, masters: Extracts, day: date, versioning: Scd2Config = SCD2_PER_ADDRESS
) -> None:
    """Merge the dimensions shared by both facts: date, shipping method, country and customer."""
    run_concurrently(
        load.spark,
        partial(dimensions.ensure_calendar, load),
        partial(dimensions.merge_shipping_methods, load, masters),
        partial(merge_customers, load, masters, day, versioning),
    )


def merge_sales_dimensions(
    load: Load, masters: Extracts, day: date, versioning: Scd2Config = SCD2_PER_ADDRESS
) -> None:
    """Merge the dimensions referenced by the sales fact."""
    run_concurrently(
        load.spark,
        partial(merge_order_dimensions, load, masters, day, versioning),
        partial(dimensions.merge_books, load, masters),
    )


def merge_all_dimensions(
    load: Load, masters: Extracts, day: date, versioning: Scd2Config = SCD2_PER_ADDRESS
) -> None:
    """Merge all dimensions and the bridge table in dependency order."""

    def merge_catalogue() -> None:
        dimensions.merge_languages(load, masters)
        dimensions.merge_authorship(load, masters, day)

    merge_order_dims = partial(merge_order_dimensions, load, masters, day, versioning)
    run_concurrently(load.spark, merge_order_dims, merge_catalogue)


def open_current_mart(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    as_of: datetime,
    books: bool,
) -> tuple[Extracts, Warehouse]:
    """Refresh the order dimensions, and optionally books, then return the extracts and the mart."""
    extracts = Extracts.at(spark, source_dir)
    mart = Warehouse(spark, target_dir)
    label = extracts.load_label(
        "dimensions", as_of, SALES_MASTERS if books else ORDER_MASTERS
    )
    merge_step = merge_sales_dimensions if books else merge_order_dimensions
    mart.run(
        label,
        merge_step,
        dimensions.get_current_master_data(extracts),
        as_of.date(),
        SCD2_CURRENT_STATE,
    )
    return extracts, mart


def enforce_mart_constraints(
    mart: Load | Warehouse, tables: Mapping[str, DataFrame]
) -> None:
    """Raise `ConstraintViolation` if any rows in `tables` violate the mart's constraints."""
    constraints = {name: MART_CONSTRAINTS[name] for name in tables}
    parent_names = {
        ref.split(".")[0]
        for spec in constraints.values()
        for ref in spec.foreign_keys.values()
    }
    parent_tables = {name: mart.read(MART_TABLES[name]) for name in parent_names}
    enforce_constraints({**parent_tables, **tables}, constraints)
