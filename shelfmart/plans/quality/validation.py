"""Data quality gates for the mart and cubes. Each persists a report and either passes or fails."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.constraints import (
    Constraints,
    ConstraintViolation,
    find_ambiguous_members,
    constraint_report,
)
from shelfmart.operators.joins import anti_join
from shelfmart.operators.rows import union_all
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import EXTRACT_DATE, MASTER_TABLES, SOURCE_TABLES
from shelfmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_NOT_NULL_COLUMNS = {
    "book": ["title"],
    "author": ["author_name"],
    "country": ["country_name"],
    "book_language": ["language_name"],
    "shipping_method": ["method_name"],
    "order_line": ["order_id", "book_id"],
    "cust_order": ["order_date"],
}
SOURCE_FOREIGN_KEYS = {
    "order_line": {"order_id": "cust_order.order_id", "book_id": "book.book_id"},
    "order_history": {"order_id": "cust_order.order_id"},
    "cust_order": {
        "customer_id": "shop_customer.customer_id",
        "shipping_method_id": "shipping_method.method_id",
    },
    "address": {"country_id": "country.country_id"},
    "book": {"language_id": "book_language.language_id"},
    "book_author": {"book_id": "book.book_id", "author_id": "author.author_id"},
    "customer_address": {
        "customer_id": "shop_customer.customer_id",
        "address_id": "address.address_id",
    },
}
SOURCE_CONSTRAINTS = {
    name: Constraints(
        not_null=_NOT_NULL_COLUMNS.get(name, ()),
        unique={
            "*": (*table.keys, EXTRACT_DATE) if table in MASTER_TABLES else table.keys
        },
        foreign_keys=SOURCE_FOREIGN_KEYS.get(name, {}),
    )
    for name, table in SOURCE_TABLES.items()
}


class ValidationResult(NamedTuple):
    subject: str
    passed: bool
    report: DataFrame

    def announce(self, strict: bool) -> DataFrame:
        """Log the result and return the report, or raise on failure if `strict` is set."""
        if strict and not self.passed:
            raise ConstraintViolation(f"{self.subject} failed; see the stored report")
        log.info("%s %s", self.subject, "passed" if self.passed else "failed")
        return self.report


def validate_sources(extracts: Extracts, warehouse: Warehouse) -> ValidationResult:
    """Persist `constraint_report`; validation passes if no source constraint is violated."""
    report = warehouse.store(
        "constraint_report", constraint_report(extracts, SOURCE_CONSTRAINTS)
    )
    return ValidationResult(
        "source constraints", report.where("violations > 0").isEmpty(), report
    )


def check_constraints(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the source rows that violate each not-null, unique and foreign key constraint."""
    result = validate_sources(
        Extracts.at(spark, source_dir), Warehouse(spark, target_dir)
    )
    return result.announce(strict)


def validate_hierarchies(extracts: Extracts, warehouse: Warehouse) -> ValidationResult:
    """Persist `hierarchy_findings`, which must be empty for cube processing to proceed."""
    addresses = extracts.latest()["address"]
    countries = extracts.latest()["country"]
    required_attributes = [
        (addresses, ["city"]),
        (countries, ["country_name"]),
        (extracts.settled("book", ["publisher_name"]), ["title", "publisher_name"]),
        (extracts.earliest()["shipping_method"], ["method_name"]),
    ]
    null_keys = (
        union_all(
            *[
                df.unpivot([], columns, "attribute", "member")
                for df, columns in required_attributes
            ]
        )
        .where(F.isnull("member"))
        .groupBy(F.lit("null_key").alias("problem"), "attribute", "member")
        .agg(F.count("*").alias("row_count"))
    )

    def format_findings(problem: str, attribute: str, members: DataFrame) -> DataFrame:
        return members.select(
            F.lit(problem).alias("problem"),
            F.lit(attribute).alias("attribute"),
            F.col(attribute).cast("string").alias("member"),
            "row_count",
        )

    addresses_by_country = addresses.dropna(subset="country_id").groupBy("country_id")
    missing_countries = anti_join(
        addresses_by_country.agg(F.count("*").alias("row_count")),
        countries,
        "country_id",
    )
    report = union_all(
        null_keys,
        format_findings("missing_parent", "country_id", missing_countries),
        *[
            format_findings(
                "duplicate_key",
                attribute,
                find_ambiguous_members(df, attribute, "country_id"),
            )
            for attribute, df in {"city": addresses, "country_name": countries}.items()
        ],
    )
    report = warehouse.store("hierarchy_findings", report)
    return ValidationResult("dimension hierarchies", report.isEmpty(), report)


def check_dimension_hierarchies(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the null, orphaned and ambiguous attribute keys that would block cube processing."""
    result = validate_hierarchies(
        Extracts.at(spark, source_dir), Warehouse(spark, target_dir)
    )
    return result.announce(strict)
