"""Row numbering, ranking and lag operators that avoid sorting a whole group in one task.

Each window partition is processed by a single task, which does not scale to a whole table or a
heavily skewed key. These operators range-partition the rows into similar-sized partitions, compute
within each partition, and adjust the result using one summary row per partition.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions import ColumnOrName
from shelfmart.operators.joins import lookup
from shelfmart.operators.rows import union_all
from shelfmart.sources.scratch import materialize

_PARTITION_ID = "_range"
_POSITION = "_position"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1
# Spark applies window group limits of up to this many rows before the shuffle.
_GROUP_LIMIT = 1000


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName], in_front: Sequence[Column] = ()
) -> DataFrame:
    """Range-partition and sort rows, adding a zero-based partition id and in-partition position.

    Range bounds are sampled and would change on recomputation, so the result is materialized to
    give every consumer and retried task the same values.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*in_front, *order)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        partitioned.withColumns(
            {_PARTITION_ID: F.spark_partition_id(), _POSITION: position}
        )
    )


def add_surrogate_keys(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    after: int | Column = 0,
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys, ascending in `order`, to rows without a key.

    Numbering continues from `after` or the maximum existing key, whichever is higher. Rows that
    fail `where` pass through without being assigned a key. `order` must uniquely identify the
    numbered rows so that the keys do not depend on partitioning. The result is materialized and
    range-partitioned by `order`, so it is cheap to reuse and prunes well once written.
    """
    if key not in df.columns:
        df = df.withColumn(key, F.lit(None).cast("bigint"))
    needs_key = (
        F.isnull(key) if where is None else F.isnull(key) & where.eqNullSafe(True)
    )
    partitioned = _range_partition_and_sort(df, order, in_front=[needs_key.desc()])

    partition_stats = (
        partitioned.groupBy(_PARTITION_ID)
        .agg(F.count_if(needs_key), F.max(key))
        .collect()
    )
    counts = {partition_id: count for partition_id, count, _ in partition_stats}
    max_key = max(
        (partition_max or 0 for _, _, partition_max in partition_stats), default=0
    )
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=1
    )

    last_key = F.greatest(F.lit(after), F.lit(max_key))
    start_key = (
        last_key
        + F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
            F.col(_PARTITION_ID)
        ]
    )
    key_expr = F.when(needs_key, start_key + F.col(_POSITION)).otherwise(F.col(key))
    return partitioned.withColumn(key, key_expr).drop(_PARTITION_ID, _POSITION)


def add_lag_columns(
    events: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `prev_<column>` with the value from the key's previous event, or null if there is none.

    `order` must be unique within each key; nulls sort first, and null keys form one group. A large
    group spans several partitions, so each partition's last event is copied into the next one.
    """
    partitioned = _range_partition_and_sort(events, [key, *order])
    last_values = [
        F.max_by(name, _POSITION).alias(name) for name in dict.fromkeys([key, *columns])
    ]
    # This unpartitioned window is small: it has only one row per shuffle partition.
    next_partition = F.lead(_PARTITION_ID).over(Window.orderBy(_PARTITION_ID))
    boundary_rows = (
        partitioned.groupBy(_PARTITION_ID)
        .agg(*last_values)
        .withColumns({_PARTITION_ID: next_partition, _POSITION: F.lit(-1)})
    )

    window = Window.partitionBy(_PARTITION_ID, key).orderBy(_POSITION)
    lag_columns = {f"prev_{name}": F.lag(name).over(window) for name in columns}
    lagged = union_all(partitioned, boundary_rows).withColumns(lag_columns)
    return lagged.where(F.col(_POSITION) >= 0).drop(_PARTITION_ID, _POSITION)


def rank_descending(
    df: DataFrame, measure: str, by: str, rank_col: str, weight: str | None = None
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the same `by` group with a greater measure.

    Intended for a small number of groups of any size. Rows with a null measure or group get a null
    rank. If `weight` is given, each row counts as that many rows.
    """
    tie_count = (F.sum(weight) if weight else F.count("*")).alias("_ties")
    value_counts = df.dropna(subset=[by, measure]).groupBy(by, measure).agg(tie_count)
    partitioned = _range_partition_and_sort(value_counts, [by, F.desc(measure)])

    def count_preceding(window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_ties").over(frame), F.lit(0))

    offsets = (
        partitioned.groupBy(by, _PARTITION_ID)
        .agg(F.sum("_ties").alias("_ties"))
        .select(
            by,
            _PARTITION_ID,
            count_preceding(Window.partitionBy(by).orderBy(_PARTITION_ID)).alias(
                "_offset"
            ),
        )
    )
    local_ranks = partitioned.withColumn(
        "_ahead",
        count_preceding(Window.partitionBy(by, _PARTITION_ID).orderBy(_POSITION)),
    )
    ranks = lookup(local_ranks, offsets, [by, _PARTITION_ID]).select(
        by, measure, (F.col("_offset") + F.col("_ahead") + 1).alias(rank_col)
    )
    return lookup(df, ranks, [by, measure])


def add_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a one-based row number within each group, sorted by `order`, for groups of any size.

    Rows with a null in `by` get a null row number.
    """
    numbered = add_surrogate_keys(df, output_col, [*by, *order])
    if not by:
        return numbered
    offsets = numbered.groupBy(*by).agg((F.min(output_col) - 1).alias("_before"))
    with_offsets = lookup(numbered, offsets, by)
    return with_offsets.withColumn(
        output_col, F.col(output_col) - F.col("_before")
    ).drop("_before")


def top_n(
    df: DataFrame,
    measure: str,
    n: int,
    tie_breaker: str,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top n rows by measure, overall or per group, numbered from 1 in `rank_col`.

    Each task emits at most n rows per group, so large groups are safe.
    """
    order = [F.desc(measure), F.asc(tie_breaker)]

    def limit_per_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)

    if not by:
        df = df.orderBy(*order).limit(n)
    elif n > _GROUP_LIMIT:
        df = limit_per_group(
            df.withColumn(_PARTITION_ID, F.spark_partition_id()), [*by, _PARTITION_ID]
        ).drop(_PARTITION_ID)
    return limit_per_group(df, by)
