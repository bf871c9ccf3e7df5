"""Quarantine source rows whose foreign keys have no matching parent row in any extract."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.joins import lookup
from shelfmart.operators.quarantine import validate_values
from shelfmart.operators.rows import union_all
from shelfmart.plans.quality.masters import publish_screened
from shelfmart.plans.quality.validation import SOURCE_FOREIGN_KEYS
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.warehouse import Warehouse


def dangling_ids(extracts: Extracts) -> DataFrame:
    """Return each `id` missing from its parent table, with its `foreign_key` as "table.column"."""
    key_dfs = []
    for table, foreign_keys in SOURCE_FOREIGN_KEYS.items():
        for column, parent in foreign_keys.items():
            parent_table, parent_key = parent.split(".")
            referenced_ids = extracts[table].select(
                F.col(column).alias("id"), F.lit(False).alias("known")
            )
            parent_ids = extracts[parent_table].select(parent_key, F.lit(True))
            key_dfs.append(
                referenced_ids.union(parent_ids).withColumn(
                    "foreign_key", F.lit(f"{table}.{column}")
                )
            )
    ids = (
        union_all(*key_dfs)
        .dropna()
        .groupBy("foreign_key", "id")
        .agg(F.max("known").alias("known"))
    )
    return ids.where("NOT known").drop("known")


def _orphan_reason(column: str, parent: str, _value: Column) -> Column:
    return F.when(
        F.col(f"{column}_dangles"), f"{column} not found in {parent.split('.')[0]}"
    )


def quarantine_orphaned_rows(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows of every table that reference a missing parent, and list the missing IDs.

    Null foreign keys pass validation. The missing IDs are computed and persisted first; as long as
    there are few of them, the tables can then be split without a shuffle.
    """
    extracts = Extracts.at(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    missing_ids = warehouse.store("dangling_ids", dangling_ids(extracts), "foreign_key")
    splits = {}
    for table, foreign_keys in SOURCE_FOREIGN_KEYS.items():
        df, flag_columns = extracts[table], [
            f"{column}_dangles" for column in foreign_keys
        ]
        for column, flag_column in zip(foreign_keys, flag_columns):
            ids = missing_ids.where(F.col("foreign_key") == f"{table}.{column}").select(
                "id"
            )
            df = lookup(df, ids, {column: "id"}, found=flag_column)
        checks = {
            column: partial(_orphan_reason, column, parent)
            for column, parent in foreign_keys.items()
        }
        splits[table] = [
            split_df.drop(*flag_columns) for split_df in validate_values(df, checks)
        ]
    return publish_screened(extracts, warehouse, splits, good="linked", bad="orphaned")
