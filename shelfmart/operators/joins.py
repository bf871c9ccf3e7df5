"""Skew-tolerant key lookups, semi-joins and anti-joins.

No broadcast hints are used: Spark broadcasts a side once runtime statistics show it is small, and
otherwise shuffles both sides and splits the skewed partitions.

`on` is a column name, a sequence of names, or a mapping from left to right column names.
Null keys never match.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JoinKeys = str | Sequence[str] | Mapping[str, str]

_MATCHED = "_found"
# Each role uses a different key expression, so that a join does not inherit another's partitioning.
_KEY_COPIES = {"enriched": 2, "filtered": 3, "searched": 4}


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _skew_join_key_expr(name: str, role: str) -> str:
    """Return an expression equal to the key that forces a dedicated shuffle for the join.

    Adaptive execution splits a skewed partition only if both join inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain key breaks this
    whenever an aggregation or another join on the same key precedes or follows, which is common.
    Spark does not simplify `least(key, key)` to the key, so it reuses no partitioning.
    """
    return f"least({', '.join([f'`{name}`'] * _KEY_COPIES[role])})"


def _keys_not_null_expr(keys: Iterable[str]) -> str:
    return " AND ".join(f"`{name}` IS NOT NULL" for name in keys)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    where: Column | None = None,
    shared: bool = False,
) -> DataFrame:
    """Run an equi-join that splits skewed keys across tasks; `where` is an extra join condition.

    The result has the left columns followed by the right non-key columns. Null keys are filtered
    at the scan, unless the left side is `shared` with another branch of the plan, where the filter
    would make Spark compute that side twice.
    """
    join_keys = normalize_join_keys(on)
    key_aliases = {name: f"_key_{name}" for name in join_keys.values()}
    role = "filtered" if how in ("left_semi", "left_anti") else "enriched"
    conditions = [
        F.expr(
            f"{_skew_join_key_expr(left_key, role)} = {_skew_join_key_expr(key_aliases[right_key], 'searched')}"
        )
        for left_key, right_key in join_keys.items()
    ]
    # Spark cannot infer not-null filters from the rewritten keys, so add them explicitly.
    right = right.where(_keys_not_null_expr(join_keys.values()))
    if how in ("inner", "left_semi") and not shared:
        left = left.where(_keys_not_null_expr(join_keys))
    if where is not None:
        conditions.append(where)
    joined = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    *,
    greatest: str | None = None,
    least: str | None = None,
) -> DataFrame:
    """Keep the row with the greatest or least value per key, using an aggregation, not a window."""
    row = F.struct(*[name for name in df.columns if name not in keys])
    selected_row = F.max_by(row, greatest) if greatest else F.min_by(row, least)
    return df.groupBy(*keys).agg(selected_row.alias("_best")).select(*keys, "_best.*")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    on_miss: Literal["null", "drop", "error"] = "null",
    found: str | None = None,
) -> DataFrame:
    """Add the non-key columns of `lookup_df`, which must have unique keys (see `deduplicate_by_key`).

    Depending on `on_miss`, an unmatched row gets nulls, is dropped, or fails the job. `found` names
    an optional boolean column that flags matched rows.
    """
    how = {"null": "left", "drop": "inner", "error": "left"}[on_miss]
    if on_miss != "error" and not found:
        return skew_join(df, lookup_df, on, how)
    joined = skew_join(df, lookup_df.withColumn(_MATCHED, F.lit(True)), on, how)
    is_matched = F.isnotnull(_MATCHED)
    if on_miss == "error":
        # Raise from a filter, because the optimizer would prune an unused error column.
        key_json = F.to_json(
            F.struct(*normalize_join_keys(on)), {"ignoreNullFields": "false"}
        )
        error = F.raise_error(F.concat(F.lit("lookup found no match for "), key_json))
        joined = joined.where(F.when(is_matched, True).otherwise(error))
    return (joined.withColumn(found, is_matched) if found else joined).drop(_MATCHED)


def lookup_split(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    unmatched_prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the matched rows with the lookup columns added, and the unmatched rows unchanged.

    `unmatched_prefilter` is a cheap filter that must keep every unmatched row; the rows it excludes
    are shuffled only once.
    """
    candidates = unmatched_prefilter(df) if unmatched_prefilter else df
    return lookup(df, lookup_df, on, on_miss="drop"), get_new_rows(
        candidates, lookup_df, on
    )


def lookup_role_playing_keys(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    value: str,
    roles: Mapping[str, Column],
) -> DataFrame:
    """Look up several expressions in one dimension, such as six dates in the date dimension.

    `roles` maps each output column to its lookup expression. The joins share one scan and one
    exchange of the dimension.
    """
    for role, key_expr in roles.items():
        role_lookup = dimension.selectExpr(
            f"`{key}` AS _sought", f"`{value}` AS `{role}`"
        )
        df = lookup(df.withColumn("_sought", key_expr), role_lookup, "_sought")
    return df.drop("_sought")


def _distinct_keys(df: DataFrame, on: JoinKeys) -> DataFrame:
    return df.select(*normalize_join_keys(on).values()).distinct()


def semi_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return left rows whose key exists in `right`; duplicate right keys do not multiply rows."""
    return skew_join(left, _distinct_keys(right, on), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return left rows whose key is null or absent from `right`.

    Unlike with NOT IN, null keys in `right` do not affect the result.
    """
    return skew_join(left, _distinct_keys(right, on), on, "left_anti")


def get_new_rows(batch: DataFrame, existing: DataFrame, on: JoinKeys) -> DataFrame:
    """Run an `anti_join` optimized for a batch that is much smaller than the existing table.

    A plain anti-join would shuffle the entire existing table. Filtering it to the batch's keys
    first lets Spark broadcast a small batch and only scan the table.
    """
    reversed_keys = {
        right_key: left_key for left_key, right_key in normalize_join_keys(on).items()
    }
    return anti_join(batch, semi_join(existing, batch, reversed_keys), on)


def filter_to_batch_range(
    existing: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Return the existing rows whose `column` is between the batch's minimum and maximum.

    The bounds are pushed down to the scan, which skips files and row groups outside them. Each load
    adds one directory, so for timestamps and increasing ids this skips nearly all historical data.
    """
    bounds = batch.selectExpr(
        *[f"cast({agg_func}(`{column}`) AS string)" for agg_func in ("min", "max")]
    )
    low, high = (
        F.lit(bound).cast(existing.schema[column].dataType) for bound in bounds.first()
    )
    return existing.where(F.col(column).between(low, high))
