"""Staging of intermediate results in shared storage, and joins that avoid shuffling text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.sources.scratch import materialize, resolve_output_folder

MAX_BROADCAST_IDS = 1_000_000


def stage_to_parquet(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table, in shared storage by default, and read it back."""
    folder = resolve_output_folder(df.sparkSession, folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and immediately delete its upstream shuffle files.

    Spark would otherwise keep those files until the next garbage collection, so a job's peak disk
    usage would be the sum of its steps rather than that of the largest step.
    """
    result = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return result


def filter_by_ids(
    documents: DataFrame, ids_df: DataFrame, broadcast_limit: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids_df`, which should be cheap to read twice."""
    return _filtered(documents, ids_df, "left_semi", broadcast_limit)


def exclude_by_ids(
    documents: DataFrame, ids_df: DataFrame, broadcast_limit: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the documents that `filter_by_ids` drops, including those with a null id."""
    return _filtered(documents, ids_df, "left_anti", broadcast_limit)


def _filtered(
    documents: DataFrame, ids_df: DataFrame, how: str, broadcast_limit: int
) -> DataFrame:
    """Join on `doc_id`, using a broadcast up to `broadcast_limit` ids and a shuffle above that."""
    ids = ids_df.select("doc_id")
    ids = F.broadcast(ids) if ids.count() <= broadcast_limit else ids.distinct()
    return documents.join(ids, "doc_id", how).to(documents.schema)
