"""Limit partition sizes so that more data produces more tasks rather than larger ones."""

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelfmart.sources.files import StorageFolder

# Narrow rows expand to about ten times their compressed size in a sort or hash table.
TARGET_TASK_BYTES = 16 << 20
# Shuffle files are less compact than Parquet.
_SHUFFLE_EXPANSION_FACTOR = 4

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_sized_session(
    spark: SparkSession, source_dir: str, table_names: Iterable[str]
) -> SparkSession:
    """Build a session from `spark` that caps tasks on these tables at about `TARGET_TASK_BYTES`.

    The caller's session is not modified, and any of its settings that yield smaller tasks are kept.
    Unlike `repartition`, settings let Spark split skewed partitions and coalesce small ones.
    """
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_settings.get(key) != value:
            _copy_setting(session, key, value)
    for key in _PARTITION_SIZE_KEYS:
        session.conf.set(key, min(_parse_bytes(spark.conf.get(key)), TARGET_TASK_BYTES))

    source_folder = StorageFolder(spark, source_dir)
    shuffle_bytes = _SHUFFLE_EXPANSION_FACTOR * sum(
        source_folder.size(f"{name}.parquet") for name in table_names
    )
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            shuffle_bytes // TARGET_TASK_BYTES + 1,
        ),
    )
    return session


def _copy_setting(session: SparkSession, key: str, value: str) -> None:
    """Set a config value, skipping immutable application-level ones, which new sessions inherit."""
    try:
        session.conf.set(key, value)
    except AnalysisException as error:
        if error.getCondition() != "CANNOT_MODIFY_CONFIG":
            raise


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
