"""Operators for routing, comparing and modifying rows."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import ColumnOrName, as_column
from shelfmart.operators.joins import lookup


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first case whose condition is true, treating null as false."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def route(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first matching case for each row."""
    return first_match(
        ((condition, name) for name, condition in cases.items()), default
    )


def conditional_split(
    df: DataFrame, cases: Mapping[str, Column], default: str
) -> dict[str, DataFrame]:
    """Split into one DataFrame per case plus a default; each row goes to exactly one."""
    route_name = route(cases, default)
    return {name: df.where(route_name == name) for name in [*cases, default]}


def any_differs(pairs: Iterable[tuple[ColumnOrName, ColumnOrName]]) -> Column:
    """Return true if any pair of values differs. The comparison is null-safe and never null."""
    equalities = [as_column(left).eqNullSafe(as_column(right)) for left, right in pairs]
    return ~reduce(operator.and_, equalities, F.lit(True))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_partial_sums(
    dfs: Sequence[DataFrame], keys: Iterable[str], measures: Iterable[str]
) -> DataFrame:
    """Merge partial sums, such as existing totals and batch totals, into one row per key."""
    return (
        union_all(*dfs)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def update_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` with the values from `updates`, including nulls, where the keys match."""
    new_values = updates.select(*keys, F.struct(*columns).alias("_new"))
    updated_columns = {
        name: F.when(F.isnotnull("_new"), F.col("_new")[name]).otherwise(F.col(name))
        for name in columns
    }
    return lookup(target, new_values, keys).withColumns(updated_columns).drop("_new")


def delete_by_key(
    target: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the rows whose key exists in `deletes`. `target` must have one row per key."""
    return target.join(deletes.select(*keys), list(keys), "left_anti").select(
        *target.columns
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], widths: Mapping[str, int] | None = None
) -> DataFrame:
    """Cast columns, failing the job if a value cannot be cast or exceeds its column width."""

    def cast_or_fail(name: str) -> Column:
        value = F.col(name).try_cast(types.get(name, "string"))
        is_invalid = value.isNull() & F.isnotnull(name)
        if widths and name in widths:
            is_invalid |= F.char_length(value) > widths[name]
        message = F.concat(
            F.lit(f"value does not fit {name}: "), F.col(name).cast("string")
        )
        return F.when(is_invalid, F.raise_error(message)).otherwise(value)

    return df.withColumns(
        {name: cast_or_fail(name) for name in {**types, **(widths or {})}}
    )
