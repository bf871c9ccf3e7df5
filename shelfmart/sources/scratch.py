"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shelfmart-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, target_dir: str | None) -> str:
    """Return `target_dir` if given, otherwise a unique path in shared storage."""
    return target_dir or f"{get_shared_folder(spark)}/shelfmart-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet and read it back to give the planner size statistics.

    Otherwise, Spark only learns its size after shuffling the other side of the join as well.
    """
    scratch_dir = resolve_output_folder(df.sparkSession, None)
    df.write.parquet(scratch_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)
