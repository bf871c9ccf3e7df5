"""Quarantine invalid rows with a reject reason instead of dropping them or failing the load."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.dates import timestamp_literal
from shelfmart.operators.id_sets import IdSet
from shelfmart.operators.joins import lookup
from shelfmart.operators.rows import first_match

VERDICT = "verdict"
REASON = "reject_reason"
QUARANTINE_DATE = "quarantine_date"
FINDINGS = "findings"
CLEAN_VERDICT = "clean"

# Metadata columns that a reject table adds to the rejected rows.
REJECT_COLUMNS = {REASON: "string", QUARANTINE_DATE: "timestamp_ntz"}


@dataclass(frozen=True)
class ValidationRule:
    """Rows for which `broken` is true get the verdict `name` and the human-readable `reason`."""

    name: str
    broken: Column
    reason: Column | str


def any_null(*columns: str) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def lookup_miss_rule(key: str, entity: str) -> ValidationRule:
    """Build a rule that rejects rows where a lookup left the `key` column null."""
    return ValidationRule(entity, F.isnull(key), f"Lookup failed: {entity} not found")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with a `null_<column>` count for each column, plus `total_rows`."""
    null_counts = [F.count_if(F.isnull(name)).alias(f"null_{name}") for name in columns]
    return df.agg(*null_counts, F.count("*").alias("total_rows"))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicate keys with their `occurrences` count, treating nulls as equal."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("occurrences"), *aggregates)
    return key_counts.where(F.col("occurrences") > 1)


def find_first_occurrences(
    df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Return the lowest `row_id` of each duplicate key as `first_copy`."""
    duplicate_keys = find_duplicate_keys(df, keys, F.min(row_id).alias("first_copy"))
    return duplicate_keys.drop("occurrences")


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], row_id: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if a row with a lower `row_id` has the same non-null keys.

    A row-number window would send all duplicates of a key to one task. This aggregates instead,
    and joins back only the duplicate keys.
    """
    joined = lookup(df, find_first_occurrences(df, keys, row_id), keys)
    is_duplicate = F.coalesce(F.col(row_id) > F.col("first_copy"), F.lit(False))
    return joined.withColumn(flag_col, is_duplicate).drop("first_copy")


def split_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows and the removed duplicates.

    Rows are counted by hash, and only rows that share a hash are shuffled and compared in full.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    duplicate_hashes = IdSet(find_duplicate_keys(hashed, ["_hash"]), "_hash")
    candidates = duplicate_hashes.inside(hashed).drop("_hash")
    unique = duplicate_hashes.outside(hashed).drop("_hash")
    return unique.union(candidates.distinct()), candidates.exceptAll(
        candidates.distinct()
    )


def judge(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add the verdict and reason of the first failed rule, or 'clean' and null if all pass."""
    verdict = first_match([(rule.broken, rule.name) for rule in rules], CLEAN_VERDICT)
    reason = first_match([(rule.broken, rule.reason) for rule in rules])
    return df.withColumns({VERDICT: verdict, REASON: reason})


def passes_rules(rules: Sequence[ValidationRule]) -> Column:
    return first_match([(rule.broken, False) for rule in rules], True)


def nullify_columns_in_valid_rows(
    df: DataFrame, rules: Sequence[ValidationRule], columns: Sequence[str]
) -> DataFrame:
    """Set `columns` to null in valid rows to reduce shuffle size. No rule may reference them."""
    is_rejected = ~passes_rules(rules)
    return df.withColumns({name: F.when(is_rejected, F.col(name)) for name in columns})


def quarantine(
    df: DataFrame, rules: Sequence[ValidationRule], as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows, adding a verdict, reason and timestamp to the latter."""
    rejected = judge(df.where(~passes_rules(rules)), rules)
    return df.where(passes_rules(rules)), rejected.withColumn(
        QUARANTINE_DATE, timestamp_literal(as_of)
    )


def validate_values(
    df: DataFrame, checks: Mapping[str, Callable[[Column], Column]]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows, listing each invalid row's failed checks in `findings`.

    A check maps its column's value to a reject reason, or to null if it is valid. Each finding is a
    struct of `column_name`, `bad_value` and `reject_reason`.
    """
    reasons = {name: check(F.col(name)) for name, check in checks.items()}
    check_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("bad_value"),
            reason.alias(REASON),
        )
        for name, reason in reasons.items()
    ]
    findings = F.filter(
        F.array(*check_results), lambda finding: finding[REASON].isNotNull()
    )
    is_valid = F.coalesce(*reasons.values()).isNull()
    return df.where(is_valid), df.where(~is_valid).withColumn(FINDINGS, findings)
