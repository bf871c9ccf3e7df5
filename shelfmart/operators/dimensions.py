"""Slowly changing dimension (SCD) operators that merge a source batch into a target dimension.

The source must have one row per business key. Members missing from the source are left unchanged,
surrogate keys are stable once assigned, and merges are idempotent. Only new and changed rows go
through sorting and key assignment; unchanged rows pass straight through.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.dates import date_literal, timestamp_literal
from shelfmart.operators.id_sets import IdSet
from shelfmart.operators.ordering import add_surrogate_keys
from shelfmart.operators.rows import delete_by_key, any_differs
from shelfmart.sources.scratch import materialize_with_stats

START_DATE = "start_date"
END = "end_date"


def get_new_members(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    after: int,
) -> DataFrame:
    """Return members missing from the target, with surrogate keys above `after`; ignore updates."""
    new_members = source_df.join(target_df, list(keys), "left_anti")
    return add_surrogate_keys(new_members, surrogate_key, keys, after).select(
        *target_df.columns
    )


def _upsert_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Upsert changes into the target, assigning surrogate keys to new rows."""
    max_key = target_df.agg(F.max(surrogate_key)).scalar()
    keyed_df = add_surrogate_keys(changes_df, surrogate_key, keys, after=max_key)
    updated_keys = materialize_with_stats(
        keyed_df.select(surrogate_key).where(F.col(surrogate_key) <= max_key)
    )
    return delete_by_key(target_df, updated_keys, [surrogate_key]).unionByName(keyed_df)


def merge_scd1(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Apply an SCD Type 1 merge: insert new members and overwrite tracked columns of existing ones.

    Untracked columns keep their originally inserted values.
    """
    attributes = [
        name for name in target_df.columns if name not in (surrogate_key, *keys)
    ]
    incoming_df = source_df.select(*keys, F.struct(*attributes).alias("_new"))
    is_new = F.isnull(surrogate_key)
    merged_values = {
        name: F.when(is_new | (name in tracked_cols), F.col("_new")[name]).otherwise(
            F.col(name)
        )
        for name in attributes
    }
    has_changed = any_differs((name, f"_new.{name}") for name in tracked_cols)
    changes_df = (
        incoming_df.join(target_df, list(keys), "left")
        .where(is_new | has_changed)
        .withColumns(merged_values)
    )
    return _upsert_changes(
        target_df, changes_df.select(*target_df.columns), keys, surrogate_key
    )


@dataclass(frozen=True)
class Scd2Config:
    """Configuration for an SCD Type 2 merge. The current version has a null `end_date`.

    versioned:         a change in these columns closes the current version and creates a new one.
    overwritten:       these columns are updated in place (Type 1).
    overwrite_history: apply overwrites to closed versions too, not just the one that stays current.
    active:            SQL condition on a source row; a version that fails it is inserted as closed.
    on_close:          column values to set on a version when it is superseded.
    current_flag:      a column set to 1 for the current version and 0 for all others.
    """

    keys: tuple[str, ...]
    surrogate: str
    versioned: tuple[str, ...]
    overwritten: tuple[str, ...] = ()
    overwrite_history: bool = True
    active: str = "true"
    on_close: Mapping[str, object] = field(default_factory=dict)
    current_flag: str | None = None


def _exclude_unchanged_members(
    target_df: DataFrame, source_df: DataFrame, config: Scd2Config
) -> tuple[DataFrame, DataFrame]:
    """Filter unchanged members out of both the target and the source.

    Rows are compared by 64-bit hashes, summed per value of the first key column, to avoid shuffling
    string columns. If that key column is not an integer, both inputs are returned unfiltered.
    """
    key = config.keys[0]
    target_types = dict(target_df.dtypes)
    if not {target_types[key], dict(source_df.dtypes)[key]} <= {"int", "bigint"}:
        return target_df, source_df

    def hash_rows(df: DataFrame, is_current: Column, sign: int) -> DataFrame:
        hash_cols = [*config.keys, *config.versioned, *config.overwritten]
        row_hash = F.xxhash64(is_current, *hash_cols, *map(F.isnull, hash_cols)).cast(
            "decimal(20,0)"
        )
        return df.select(key, (row_hash * sign).alias("_digest"))

    target_hashes = hash_rows(
        target_df.dropna(subset=list(config.keys)), F.isnull(END), 1
    )
    all_hashes = target_hashes.union(
        hash_rows(source_df, F.expr(config.active).eqNullSafe(True), -1)
    )
    unchanged_ids = IdSet(
        all_hashes.groupBy(key).agg(F.sum("_digest").alias("_sum")).where("_sum = 0"),
        key,
    )
    return unchanged_ids.outside(target_df), unchanged_ids.outside(source_df)


def merge_scd2(
    target_df: DataFrame, source_df: DataFrame, config: Scd2Config, as_of: datetime
) -> DataFrame:
    """Apply an SCD Type 2 merge and return the full updated dimension.

    A member gets at most one new version per day; further changes that day update it in place.
    """
    common_cols = [name for name in target_df.columns if name in source_df.columns]
    candidates_df, source_df = _exclude_unchanged_members(target_df, source_df, config)
    incoming_df = source_df.select(
        *config.keys,
        F.struct(*common_cols).alias("_new"),
        F.expr(config.active).eqNullSafe(True).alias("_active"),
    )
    # A member has at most one version per batch, which bounds the window partition size.
    latest_key = F.max(config.surrogate).over(Window.partitionBy(*config.keys))
    history_df = candidates_df.withColumn(
        "_is_newest", F.col(config.surrogate) == latest_key
    )

    as_of_ts = timestamp_literal(as_of).cast(target_df.schema[END].dataType)
    as_of_date = date_literal(as_of.date())
    is_matched = F.isnotnull(config.surrogate)
    is_current = F.isnull(END)
    has_changed = any_differs((name, f"_new.{name}") for name in config.versioned)
    should_close = is_current & has_changed
    should_overwrite = any_differs(
        (name, f"_new.{name}") for name in config.overwritten
    )
    if not config.overwrite_history:
        should_overwrite &= is_current & ~has_changed
    # An unchanged closed member gets a new version only on reactivation, not on every batch.
    is_reactivated = F.col("_active") & ~is_current
    needs_version = ~is_matched | F.col("_is_newest") & (has_changed | is_reactivated)
    is_same_day_change = needs_version & F.col(START_DATE).eqNullSafe(as_of_date)

    updated_values = {name: F.col(name) for name in target_df.columns}
    for name in config.overwritten:
        updated_values[name] = F.when(
            should_overwrite, F.col(f"_new.{name}")
        ).otherwise(updated_values[name])
    for name, value in {END: as_of_ts, **config.on_close}.items():
        updated_values[name] = F.when(should_close, value).otherwise(
            updated_values[name]
        )
    new_values = {name: F.col(f"_new.{name}") for name in common_cols}
    new_values |= {START_DATE: as_of_date, END: F.when(~F.col("_active"), as_of_ts)}
    new_values[config.surrogate] = F.when(is_same_day_change, F.col(config.surrogate))

    def build_version(values: Mapping[str, Column]) -> Column:
        return F.struct(
            *[values.get(name, F.lit(None)).alias(name) for name in target_df.columns]
        )

    needs_update = is_matched & (should_close | should_overwrite) & ~is_same_day_change
    version_array = F.array(
        F.when(needs_update, build_version(updated_values)),
        F.when(needs_version, build_version(new_values)),
    )
    changes_df = (
        incoming_df.join(history_df, list(config.keys), "left")
        .select(F.explode(version_array).alias("version"))
        .where(F.isnotnull("version"))
        .select("version.*")
    )
    if config.current_flag:
        changes_df = changes_df.withColumn(config.current_flag, is_current.cast("int"))
    return _upsert_changes(target_df, changes_df, config.keys, config.surrogate)


def build_scd2_from_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    versioned_cols: Sequence[str],
    snapshot_date_col: str,
) -> DataFrame:
    """Rebuild SCD Type 2 history from dated snapshots, regardless of arrival order.

    Consecutive snapshots with equal versioned columns collapse into one version, which takes the
    first snapshot's values and ends when the next version starts. Each key has one row per
    snapshot date, which bounds the window partition size.
    """
    window = Window.partitionBy(*keys).orderBy(snapshot_date_col)
    has_changed = any_differs(
        (name, F.lag(name).over(window)) for name in versioned_cols
    )
    return (
        snapshots.withColumn(
            "_starts", F.lag(snapshot_date_col).over(window).isNull() | has_changed
        )
        .where("_starts")
        .withColumn(END, F.lead(snapshot_date_col).over(window))
        .withColumnRenamed(snapshot_date_col, START_DATE)
        .drop("_starts")
    )
