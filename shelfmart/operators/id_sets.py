"""Exact integer sets stored as bitmaps, with one row per block of 64 consecutive values.

Any ID distribution is supported. Sparse IDs take one row each, like a plain list. Sequential IDs
take up to 64 times fewer rows, so the set can be broadcast even when its table is far too large.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.joins import skew_join
from shelfmart.sources.scratch import materialize_with_stats

_BLOCK = "_block"
_BITS = "_bits"


def id_block(column: str) -> Column:
    """Return the block index of an ID, or null if the ID is null."""
    return F.shiftright(F.col(column).cast("bigint"), 6).alias(_BLOCK)


def _id_bitmask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, cast(`{column}` & 63 AS int))")


def count_distinct_in_block(column: str) -> Column:
    """Count distinct IDs in rows grouped by `id_block`. Returns null for the null block."""
    return F.bit_count(F.bit_or(_id_bitmask(column)))


class IdSet:
    """A materialized set of an integer column's values, used to filter tables on that column."""

    def __init__(self, df: DataFrame, column: str):
        blocks = df.where(F.isnotnull(column)).groupBy(id_block(column))
        self._blocks = materialize_with_stats(
            blocks.agg(F.bit_or(_id_bitmask(column)).alias(_BITS))
        )
        self._column = column

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the set."""
        return self._filtered(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is null or not in the set."""
        return self._filtered(df, "left_anti")

    def _filtered(
        self, df: DataFrame, how: Literal["left_semi", "left_anti"]
    ) -> DataFrame:
        is_bit_set = F.col(_BITS).bitwiseAND(_id_bitmask(self._column)) != 0
        keyed_df = df.select("*", id_block(self._column))
        return skew_join(keyed_df, self._blocks, _BLOCK, how, where=is_bit_set).drop(
            _BLOCK
        )
