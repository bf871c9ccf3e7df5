"""A directory of Parquet tables updated through atomic loads.

Parquet has no UPDATE, and overwriting a table in place exposes partial data to readers, so a load
never modifies existing files. It writes a new subdirectory for each table it changes, then creates
one empty commit marker, which makes all of them visible at once:

    dim_book/load=000000002.2025-10-01.replace.3f9c2a71/part-*.parquet
    fact_orders/load=000000002.2025-10-01.append.b04e77d3/order_year=2025/part-*.parquet
    _loads/000000002.2025-10-01.published

To resume an interrupted load, begin it again with the same label; a published load is never
applied twice. Concurrent loads into the same warehouse are not supported.
"""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from copy import copy
from dataclasses import replace
from functools import partial, wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.constraints import ConstraintViolation
from shelfmart.operators.rows import delete_by_key, union_all
from shelfmart.session import run_concurrently
from shelfmart.sources.files import StorageFolder
from shelfmart.sources.scratch import resolve_output_folder
from shelfmart.sources.tables import Table

log = logging.getLogger(__name__)

# An upsert stores only the rows it changes. After this many, the next one rewrites the table.
MAX_STACKED_UPSERTS = 8

_MARKERS_DIR = "_loads"
_SUCCESS_FILE = "_SUCCESS"
_LOAD_COLUMN = "load"
_DELETED_COLUMN = "_deleted"


class _TableWrite(NamedTuple):
    """The subdirectory that a load wrote for a table."""

    folder: str
    load_id: str
    mode: str


class Warehouse:
    """Reads the published tables under a root directory and runs loads against them."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at `root`, or an empty one in the session's shared storage."""
        self.spark = spark
        self.folder = StorageFolder(spark, resolve_output_folder(spark, root))
        self._last_read: dict[str, tuple[Table, list[_TableWrite], DataFrame]] = {}
        self._complete: set[str] = set()
        self._pinned_markers: list[str] | None = None

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the published table that is unaffected by later loads."""
        return self._rows(table, self._writes(table, self._published()))

    def last_written(self, table: Table) -> DataFrame:
        """Return the rows inserted or updated by the table's latest load."""
        return self._newest_rows(table, self._published())

    def has(self, table: Table) -> bool:
        return bool(self.labels(table))

    def last_key(self, table: Table) -> int:
        """Return the table's maximum surrogate key, or 0 if it is empty.

        Appended keys increase monotonically, so the scan stops at the latest non-empty append.
        """
        (key,) = table.keys
        writes = self._writes(table, self._published())
        while writes:
            scan_count = 1 if writes[-1].mode == "append" else len(writes)
            writes, latest_writes = writes[:-scan_count], writes[-scan_count:]
            max_key = self._scan(table, latest_writes).agg(F.max(key)).first()[0]
            if max_key is not None:
                return max_key
        return 0

    def labels(self, table: Table | None = None) -> list[str]:
        """List published load labels, oldest first, optionally only those that make up `table`."""
        load_ids = self._published()
        if table:
            load_ids = [write.load_id for write in self._writes(table, load_ids)]
        return [load_id.split(".")[1] for load_id in load_ids]

    def begin(self, label: str) -> "Load":
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, - and _, not {label!r}"
            )
        return Load(self._pinned(), label)

    def run(
        self, label: str | None, load_fn: Callable[..., object], *args: object
    ) -> None:
        """Call `load_fn(load, *args)` and publish its writes, unless `label` is already published.

        A load without a label always runs. A load that violates a constraint is abandoned, since
        resuming it would fail on the same rows.
        """
        snapshot = self._pinned()
        if label not in snapshot.labels():
            load = snapshot.begin(label or uuid.uuid4().hex)
            try:
                load_fn(load, *args)
            except ConstraintViolation:
                load.abandon()
                raise
            load.publish()

    def store(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table with `df`, publish it and read it back."""
        table = Table.like(name, df, partition_by)
        self.run(None, Load.replace, table, df)
        return self.read(table)

    def store_all(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Like `store` for several tables, written concurrently and published atomically."""
        tables = {name: Table.like(name, df) for name, df in outputs.items()}

        def write_all(load: Load) -> None:
            jobs = [
                partial(load.replace, tables[name], df) for name, df in outputs.items()
            ]
            run_concurrently(self.spark, *jobs)

        self.run(None, write_all)
        return {name: self.read(table) for name, table in tables.items()}

    def compact(self, table: Table) -> None:
        """Rewrite a table into one subdirectory, e.g. after many small streaming writes."""
        self.run(None, Load.replace, table, self.read(table))

    def obsolete_folders(self, table: Table) -> list[str]:
        """List subdirectories no longer needed by the published table or an in-progress load.

        The library deletes nothing. A retention job may remove these once old readers are done.
        """
        next_load_prefix = f"{_LOAD_COLUMN}={self._next_number():09d}"
        active = {write.folder for write in self._writes(table, self._published())}
        candidates = [
            f"{table.name}/{n}"
            for n in self.folder.names(table.name)
            if n < next_load_prefix
        ]
        return [
            self.folder.path(folder) for folder in candidates if folder not in active
        ]

    def _pinned(self) -> "Warehouse":
        """Return a snapshot of the warehouse that reuses the current marker listing."""
        snapshot = copy(self)
        snapshot._pinned_markers = self._markers()
        return snapshot

    def _markers(self) -> list[str]:
        return (
            self.folder.names(_MARKERS_DIR)
            if self._pinned_markers is None
            else self._pinned_markers
        )

    def _next_number(self) -> int:
        return len(self._markers())

    def _published(self) -> list[str]:
        markers = [name.rsplit(".", 1) for name in self._markers()]
        return [load_id for load_id, status in markers if status == "published"]

    def _writes(self, table: Table, load_ids: Collection[str]) -> list[_TableWrite]:
        """Return the completed writes of these loads, starting at the table's latest replace."""
        remaining_ids, writes = set(load_ids), []
        for name in reversed(self.folder.names(table.name)):
            load_id, mode, _attempt = name.removeprefix(f"{_LOAD_COLUMN}=").rsplit(
                ".", 2
            )
            folder = f"{table.name}/{name}"
            if load_id in remaining_ids and self._is_complete(folder):
                remaining_ids.remove(load_id)
                writes.insert(0, _TableWrite(folder, load_id, mode))
                if mode == "replace":
                    break
        return writes

    def _is_complete(self, folder: str) -> bool:
        if folder not in self._complete and self.folder.exists(
            f"{folder}/{_SUCCESS_FILE}"
        ):
            self._complete.add(folder)
        return folder in self._complete

    def _newest_rows(self, table: Table, load_ids: Collection[str]) -> DataFrame:
        if latest := self._writes(table, load_ids)[-1:]:
            return table.conform(
                self._scan(table, latest).where(F.isnull(_DELETED_COLUMN))
            )
        return table.empty(self.spark)

    def _scan(self, table: Table, writes: list[_TableWrite]) -> DataFrame:
        return (
            self.spark.read.schema(
                f"{table.ddl}, {_DELETED_COLUMN} boolean, {_LOAD_COLUMN} string"
            )
            .option("basePath", self.folder.path(table.name))
            .parquet(*[self.folder.path(write.folder) for write in writes])
        )

    def _rows(self, table: Table, writes: list[_TableWrite]) -> DataFrame:
        """Return the merged rows, memoized: writes are immutable, so one file listing is enough."""
        cached = self._last_read.get(table.name)
        if cached is None or cached[:2] != (table, writes):
            cached = self._last_read[table.name] = (
                table,
                writes,
                self._merged(table, writes),
            )
        return cached[2]

    def _merged(self, table: Table, writes: list[_TableWrite]) -> DataFrame:
        if not writes:
            return table.empty(self.spark)
        modes = [write.mode for write in writes]
        if "upsert" not in modes:
            return table.conform(self._scan(table, writes))
        first_upsert = modes.index("upsert")
        deltas = self._scan(table, writes[first_upsert:])
        has_multiple_deltas = first_upsert < len(writes) - 1
        # Aggregate each column separately so unused ones are pruned from the scan and the shuffle.
        load_number = F.substring_index(_LOAD_COLUMN, ".", 1).cast("int")
        aggs = [
            F.max_by(c, load_number).alias(c)
            for c in deltas.columns
            if c not in table.keys
        ]
        latest = (
            deltas.groupBy(*table.keys).agg(*aggs) if has_multiple_deltas else deltas
        )
        unchanged = delete_by_key(
            self._scan(table, writes[:first_upsert]), deltas, table.keys
        )
        return table.conform(
            union_all(unchanged, latest.where(F.isnull(_DELETED_COLUMN)))
        )


class Load:
    """A set of table writes, at most one per table, that are published atomically.

    `warehouse` is a snapshot taken when the load began. The part of the label before the first
    hyphen is the load's kind.
    """

    def __init__(self, warehouse: Warehouse, label: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._kind = label.partition("-")[0]
        self._number = warehouse._next_number()
        self._id = f"{self._number:09d}.{label}"

    def before(self, table: Table) -> DataFrame:
        """Read the table as of the start of this load."""
        return self.warehouse.read(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this load's write if it has completed."""
        store = self.warehouse
        return store._rows(table, store._writes(table, [*store._published(), self._id]))

    def last_written(self, table: Table) -> DataFrame:
        """Return the rows that this load has inserted or updated so far."""
        return self.warehouse._newest_rows(table, [self._id])

    def owns(self, table: Table) -> bool:
        """Return whether all of the table's stored rows were written by loads of this kind."""
        return all(
            label.partition("-")[0] == self._kind
            for label in self.warehouse.labels(table)
        )

    def has_written(self, table: Table) -> bool:
        return bool(self.warehouse._writes(table, [self._id]))

    def replace(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, "replace")

    def append(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, "append")

    def upsert(
        self, table: Table, df: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Upsert `df` on the table's key, and delete the keys in `delete`.

        Keys must be unique across `df` and `delete` combined.
        """
        changes = table.conform(df).withColumn(
            _DELETED_COLUMN, F.lit(None).cast("boolean")
        )
        if delete is not None:
            changes = union_all(
                changes, delete.select(*table.keys, F.lit(True).alias(_DELETED_COLUMN))
            )
        existing_writes = self.warehouse._writes(table, self.warehouse._published())
        if 0 < len(existing_writes) <= MAX_STACKED_UPSERTS:
            changes_table = replace(
                table, columns={**table.columns, _DELETED_COLUMN: "boolean"}
            )
            self._write(changes_table, changes, "upsert")
        else:
            unchanged = delete_by_key(self.before(table), changes, table.keys)
            self.replace(table, union_all(unchanged, table.conform(df)))

    def publish(self) -> None:
        self._close("published")

    def abandon(self) -> None:
        """Abort the load, so that the next attempt ignores its writes and starts from scratch."""
        self._close("abandoned")

    def _close(self, status: str) -> None:
        if len(self.warehouse.folder.names(_MARKERS_DIR)) != self._number:
            raise RuntimeError(f"another load finished while {self._id} was running")
        self.warehouse.folder.touch(f"{_MARKERS_DIR}/{self._id}.{status}")
        log.info("load %s %s in %s", self._id, status, self.warehouse.folder.root)

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        if self.has_written(table):
            return
        storage = self.warehouse.folder
        folder = f"{table.name}/{_LOAD_COLUMN}={self._id}.{mode}.{uuid.uuid4().hex[:8]}"
        table.conform(df).write.parquet(
            storage.path(folder),
            mode="errorifexists",
            partitionBy=list(table.partition_by) or None,
            compression="zstd",
        )
        # Some clusters disable Spark's own _SUCCESS marker.
        storage.touch(f"{folder}/{_SUCCESS_FILE}")
        log.info("load %s wrote %s (%s)", self._id, table.name, mode)


def writes(*tables: Table):
    """Declare a load step's output tables, so a resumed load skips it if all are written."""

    def decorator(step):
        @wraps(step)
        def wrapper(load: Load, *args, **kwargs) -> None:
            if not all(load.has_written(table) for table in tables):
                step(load, *args, **kwargs)

        return wrapper

    return decorator
