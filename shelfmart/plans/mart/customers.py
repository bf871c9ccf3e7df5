"""The SCD Type 2 customer dimension, which tracks each customer's address history."""

from dataclasses import replace
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import midnight
from shelfmart.operators.dimensions import END, Scd2Config, merge_scd2
from shelfmart.operators.joins import lookup, deduplicate_by_key
from shelfmart.operators.quarantine import (
    ValidationRule,
    passes_rules,
    quarantine,
    lookup_miss_rule,
)
from shelfmart.plans import shop
from shelfmart.plans.mart.dimensions import merge_countries
from shelfmart.plans.mart.tables import (
    CUSTOMER_REJECTS,
    DIM_COUNTRY,
    DIM_CUSTOMER,
    DIM_CUSTOMER_FLAGGED,
    DIM_CUSTOMER_SINGLE,
)
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import EXTRACT_DATE
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse, writes

PERSON_COLUMNS = ("first_name", "last_name", "email")
ADDRESS_COLUMNS = ("street_number", "street_name", "city")

SCD2_PER_ADDRESS = Scd2Config(
    keys=("customer_id", "address_id"),
    surrogate="customer_sk",
    versioned=ADDRESS_COLUMNS,
    overwritten=PERSON_COLUMNS,
    active=f"status_id = {shop.ACTIVE}",
)
# Loads that use each address link's latest state must also track status and country changes.
SCD2_CURRENT_STATE = replace(
    SCD2_PER_ADDRESS, versioned=(*ADDRESS_COLUMNS, "country_sk", "status_id")
)
SCD2_PER_ADDRESS_FLAGGED = replace(
    SCD2_PER_ADDRESS, active="true", current_flag="is_current"
)
SCD2_PER_CUSTOMER = replace(
    SCD2_PER_ADDRESS,
    keys=("customer_id",),
    overwrite_history=False,
    on_close={"status_id": shop.INACTIVE},
)


def _get_address_links(load: Load, masters: Extracts) -> DataFrame:
    """Return an extract's distinct address links joined to customer, address and country key."""
    countries = load.read(DIM_COUNTRY).select("country_id", "country_sk")
    addresses = lookup(masters["address"].drop(EXTRACT_DATE), countries, "country_id")
    customers = masters["shop_customer"].drop(EXTRACT_DATE)

    links = masters["customer_address"].drop(EXTRACT_DATE).distinct()
    links = lookup(links, customers, "customer_id", found="has_customer")
    return lookup(links, addresses, "address_id", found="has_address")


def _address_link_rules() -> list[ValidationRule]:
    return [
        ValidationRule(
            "customer", ~F.col("has_customer"), "Customer missing from the extract"
        ),
        ValidationRule(
            "address", ~F.col("has_address"), "Address missing from the extract"
        ),
        lookup_miss_rule("country_sk", "country"),
    ]


def _apply_scd2(
    load: Load, table: Table, incoming: DataFrame, config: Scd2Config, day: date
) -> None:
    load.replace(table, merge_scd2(load.before(table), incoming, config, midnight(day)))


@writes(DIM_CUSTOMER, CUSTOMER_REJECTS)
def merge_customers(
    load: Load, masters: Extracts, day: date, versioning: Scd2Config = SCD2_PER_ADDRESS
) -> None:
    """Merge countries, then customers, which reference the country surrogate keys."""
    merge_countries(load, masters)
    valid_links, rejected = quarantine(
        materialize(_get_address_links(load, masters)),
        _address_link_rules(),
        midnight(day),
    )
    run_concurrently(
        load.spark,
        lambda: _apply_scd2(load, DIM_CUSTOMER, valid_links, versioning, day),
        lambda: load.append(CUSTOMER_REJECTS, rejected),
    )


@writes(DIM_CUSTOMER_FLAGGED)
def merge_flagged_customers(load: Load, masters: Extracts, day: date) -> None:
    merge_countries(load, masters)
    valid_links = _get_address_links(load, masters).where(
        passes_rules(_address_link_rules())
    )
    _apply_scd2(load, DIM_CUSTOMER_FLAGGED, valid_links, SCD2_PER_ADDRESS_FLAGGED, day)


@writes(DIM_CUSTOMER_SINGLE)
def merge_single_address_customers(load: Load, masters: Extracts, day: date) -> None:
    merge_countries(load, masters)
    valid_links = _get_address_links(load, masters).where(
        passes_rules(_address_link_rules())
    )
    active_links = valid_links.where(F.col("status_id") == shop.ACTIVE)
    first_address = deduplicate_by_key(
        active_links, ["customer_id"], least="address_id"
    )
    _apply_scd2(load, DIM_CUSTOMER_SINGLE, first_address, SCD2_PER_CUSTOMER, day)


def get_customer_keys(
    versions: DataFrame, strategy: Literal["open", "open_first", "any"]
) -> DataFrame:
    """Return one `customer_sk` per `customer_id` for use in fact tables.

    Orders do not reference an address, but the dimension has one row per address and version. To
    stay deterministic, facts use the latest version of the lowest `address_id`. `strategy` selects
    from open versions only, from open versions with a fallback to closed ones, or from all.
    """
    if strategy == "open":
        versions = versions.where(F.isnull(END))
    status_rank = F.isnotnull(END) if strategy == "open_first" else F.lit(False)
    sort_key = F.struct(status_rank, "address_id", -F.col("customer_sk"))
    selected_key = F.min_by("customer_sk", sort_key).alias("customer_sk")
    return versions.groupBy("customer_id").agg(selected_key)


def get_resolved_customer_versions(mart: Load | Warehouse) -> DataFrame:
    """Return the customer versions, excluding address links rejected in the latest extract."""
    rejected = mart.last_written(CUSTOMER_REJECTS)
    return mart.read(DIM_CUSTOMER).join(
        rejected, list(SCD2_PER_ADDRESS.keys), "left_anti"
    )


def _load_versions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    merge_step,
    table: Table,
) -> DataFrame:
    extracts = Extracts.at(spark, source_dir)
    mart = Warehouse(spark, target_dir)
    for day in extracts.run_dates("customer_address", "country"):
        mart.run(f"{table.name}-{day}", merge_step, extracts.on(day), day)

    countries = mart.read(DIM_COUNTRY).select("country_sk", "country_id")
    versions = lookup(mart.read(table), countries, "country_sk", on_miss="error")
    return versions.select(
        *["country_id" if c == "country_sk" else c for c in table.columns]
    )


def load_dim_customer(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Version each customer's addresses; name and email changes overwrite all versions.

    Inactive address links are inserted as closed versions.
    """
    return _load_versions(spark, source_dir, target_dir, merge_customers, DIM_CUSTOMER)


def load_dim_customer_current_flag(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Version every address link, active or not, and flag its open version with `is_current`."""
    return _load_versions(
        spark, source_dir, target_dir, merge_flagged_customers, DIM_CUSTOMER_FLAGGED
    )


def load_dim_customer_single_address(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Keep one open version per customer; closed versions retain their historical names."""
    return _load_versions(
        spark,
        source_dir,
        target_dir,
        merge_single_address_customers,
        DIM_CUSTOMER_SINGLE,
    )


def extract_active_customer_addresses(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Join customers to their active addresses within each extract."""
    extracts = Extracts.at(spark, source_dir)
    active_links = extracts["customer_address"].where(F.col("status_id") == shop.ACTIVE)
    links = active_links.select(EXTRACT_DATE, "customer_id", "address_id").distinct()
    with_customers = lookup(
        links, extracts["shop_customer"], [EXTRACT_DATE, "customer_id"], on_miss="drop"
    )
    return lookup(
        with_customers,
        extracts["address"],
        [EXTRACT_DATE, "address_id"],
        on_miss="drop",
    )
