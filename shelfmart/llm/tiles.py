"""Tiled pairwise comparison within groups, which bounds task size regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_COLUMNS = ["low_block", "high_block"]


def compute_block_count(total_size: Column, block_size: int) -> Column:
    """Return the number of blocks of about `block_size` needed to hold `total_size`."""
    return F.ceil(total_size / block_size).cast("int")


def assign_tiles(
    members: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Hash each group's members into blocks, and replicate each block to the tiles that compare it.

    Members flagged as `settled` need no comparison with each other. Each row must carry its group's
    `open_blocks` and `settled_blocks` counts. A tile, identified by `TILE_COLUMNS`, pairs an open
    block with itself or with a later block. Every pair of members is therefore compared in exactly
    one tile, that of their two blocks, unless both are settled. A large group of known matches
    only needs to be compared with the few remaining members.
    """
    n_open = F.col("open_blocks")
    n_settled = F.col("settled_blocks")
    id_hash = F.xxhash64(id_column)
    block = F.when(F.col("settled"), n_open + F.pmod(id_hash, n_settled)).otherwise(
        F.pmod(id_hash, n_open)
    )
    n_partners = F.when(F.col("settled"), n_open).otherwise(n_open + n_settled)
    replicated_df = members.where(n_open > 0).select(
        id_column,
        *columns,
        block.cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    tile_key = F.least("block", "partner"), F.greatest("block", "partner")
    return replicated_df.withColumns(dict(zip(TILE_COLUMNS, tile_key))).drop("partner")
