"""Full rebuild of the mart in one load, for the initial load or to backfill late-arriving rows."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import midnight
from shelfmart.operators.constraints import constraint_report
from shelfmart.plans.mart.conformed import (
    enforce_mart_constraints,
    merge_all_dimensions,
)
from shelfmart.plans.mart.customers import (
    SCD2_CURRENT_STATE,
    get_customer_keys,
    get_resolved_customer_versions,
)
from shelfmart.plans.mart.dimensions import get_current_master_data
from shelfmart.plans.mart.lifecycle import upsert_lifecycle
from shelfmart.plans.mart.refresh import (
    REBUILD,
    advance_watermarks,
    refreshed_dates,
    table_sizes,
)
from shelfmart.plans.mart.sales import load_all_sales, resolve_line_keys
from shelfmart.plans.mart.tables import MART_CONSTRAINTS, MART_TABLES
from shelfmart.plans.quality.cleaning import CLEAN_LOG, clean_log
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import SOURCE_TABLES
from shelfmart.sources.warehouse import Load, Warehouse
from shelfmart.sources.watermarks import Watermarks


def _load_all_tables(load: Load, extracts: Extracts, day: date) -> None:
    run_concurrently(
        load.spark,
        partial(clean_log, load, extracts, midnight(day)),
        partial(
            merge_all_dimensions,
            load,
            get_current_master_data(extracts),
            day,
            SCD2_CURRENT_STATE,
        ),
    )
    orders = extracts["cust_order"]
    versions = get_resolved_customer_versions(load)
    sales_customers = get_customer_keys(versions, "open_first")
    lifecycle_customers = get_customer_keys(versions, "any")
    lines = resolve_line_keys(load, extracts["order_line"], orders, sales_customers)
    run_concurrently(
        load.spark,
        partial(load_all_sales, load, lines, day),
        partial(
            upsert_lifecycle,
            load,
            load.read(CLEAN_LOG),
            orders,
            lifecycle_customers,
            day,
        ),
    )
    enforce_mart_constraints(
        load, {name: load.read(table) for name, table in MART_TABLES.items()}
    )


def audit_mart(mart: Warehouse) -> DataFrame:
    """Validate key constraints on all published rows; a refresh checks only rows it may modify."""
    tables = {name: mart.read(table) for name, table in MART_TABLES.items()}
    return constraint_report(tables, MART_CONSTRAINTS)


def rebuild_mart(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild the mart from all extracts; return each table's size and constraint violation count.

    Unlike incremental refreshes, a rebuild loads all late-arriving lines, falling back to a closed
    customer version if none is open, but adds no address history. As in a refresh, the run date is
    that of the latest extract (up to `as_of`, if given). Later refreshes resume from that date.
    """
    extracts = Extracts.at(spark, source_dir)
    mart = Warehouse(spark, target_dir)
    if as_of:
        extracts = extracts.through(as_of.date())
    for day in extracts.run_dates(*SOURCE_TABLES)[-1:]:
        if day < max(refreshed_dates(mart), default=day):
            raise ValueError(f"the mart is past {day} and cannot go back")
        label = extracts.load_label(REBUILD, midnight(day), SOURCE_TABLES)
        mart.run(f"{label}-{day}", _load_all_tables, extracts, day)
        advance_watermarks(mart, Watermarks(mart), day)
    violations = (
        audit_mart(mart)
        .groupBy("table_name")
        .agg(F.sum("violations").alias("violations"))
    )
    return table_sizes(mart).join(violations, "table_name")
