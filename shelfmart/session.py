"""Spark session defaults and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Defaults tuned for these jobs. None of them affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every AQE step; the verbose form is expensive.
    "spark.sql.ui.explainMode": "simple",
    # Prefer a shuffled hash join to sort-merge when all partitions of one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loads execute the same plans on every run, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    app_name: str = "shelfmart",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session on the master set by spark-submit, or locally with `local_cores` threads."""
    conf = SparkConf().setAppName(app_name).setAll(list(DEFAULT_SETTINGS.items()))
    if local_cores:
        conf.setMaster(f"local[{local_cores}]")
        conf.set("spark.sql.shuffle.partitions", str(local_cores))
        # Local files are cheap to open, so even a few megabytes are worth splitting across cores.
        conf.set("spark.sql.files.openCostInBytes", "256k")
    conf.setAll(list((settings or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(_inherit_job_context(spark, job)) for job in jobs]
    return [future.result() for future in futures]


def _inherit_job_context(spark: SparkSession, job: Callable[[], T]) -> Callable[[], T]:
    """Propagate the caller's job group and tags to the job's thread so it can be cancelled."""
    return inheritable_thread_target(spark)(job)
