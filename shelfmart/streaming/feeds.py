"""Load a stream into a warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmart.operators.joins import semi_join, filter_to_batch_range
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts, read_source, source_path
from shelfmart.sources.landing import Landing
from shelfmart.sources.schemas import SOURCE_TABLES
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse

_BATCH_CLOCK = Table("batch_clock", {"now": "timestamp_ntz"})


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's landing files as a stream, using its declared schema."""
    reader = spark.readStream.schema(SOURCE_TABLES[table_name].ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path(landing_dir, table_name))


def get_batch_time(load: Load, as_of: datetime | None) -> datetime:
    """Return `as_of` if given, otherwise the batch's processing time in the session time zone.

    The processing time is stored with the load, so a resumed batch is consistent with its
    earlier writes.
    """
    if as_of:
        return as_of
    load.replace(_BATCH_CLOCK, load.spark.sql("SELECT localtimestamp() AS now"))
    return load.read(_BATCH_CLOCK).first().now


def read_batch_orders(batch: DataFrame, orders_dir: str) -> DataFrame:
    """Return the orders a batch references, re-read so that a running stream sees new extracts."""
    orders = read_source(batch.sparkSession, orders_dir, "cust_order")
    return filter_to_batch_keys(batch, orders, "order_id")


def filter_to_batch_keys(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key is in the batch, skipping files outside its key range."""
    return semi_join(filter_to_batch_range(stored, batch, key), batch, key)


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame and the load step that applies each micro-batch to a warehouse.

    After a failure, Spark replays the unfinished batch with the same batch ID. Each load is
    labeled with the query ID and batch ID, so an interrupted load resumes and a published one is
    skipped. All other state is stored in warehouse tables. `holds` marks a stream that buffers
    rows until they are due or their order arrives, and retries them in every batch.
    """

    name: str
    rows: DataFrame
    store: Warehouse
    apply: Callable[[Load, DataFrame], None]
    holds: bool = False

    def start(self, **trigger: object) -> StreamingQuery:
        """Start from the checkpoint, with a trigger such as processingTime="1 minute"."""
        checkpoint_dir = self.store.folder.path(f"_progress/{self.name}")
        writer = self.rows.writeStream.option("checkpointLocation", checkpoint_dir)
        writer = writer.foreachBatch(self.apply_once)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> None:
        """Process all available data, then stop. Buffered rows are retried even with no new data."""
        labels_before = self.store.labels()
        self.start(availableNow=True).awaitTermination()
        if self.holds and self.store.labels() == labels_before:
            empty_batch = Table.like(self.name, self.rows).empty(self.store.spark)
            self.store.run(None, self.apply, empty_batch)

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        stream_prefix = f"{self.name}-batch-"
        query_prefix = f"{self.name}-batch-{query_id}-"

        def apply_batch(load: Load) -> None:
            prior_labels = (
                label
                for label in load.warehouse.labels()
                if label.startswith(stream_prefix)
            )
            if not all(label.startswith(query_prefix) for label in prior_labels):
                raise RuntimeError(
                    f"the progress of {self.name} was lost and must be restored"
                )
            self.apply(load, batch)

        self.store.run(f"{query_prefix}{batch_id}", apply_batch)


def backfill(
    extracts: Extracts,
    table_names: Sequence[str],
    store: Warehouse,
    build_stream: Callable[[str], Feed],
) -> None:
    """Replay these tables' stored extracts one run date at a time, draining the stream after each.

    `build_stream` creates the stream for a landing directory. Each run restarts from the checkpoint.
    """
    landing = Landing(store.spark, store.folder.path("_landing"))
    for run_date in extracts.run_dates(*table_names):
        run_extracts = extracts.on(run_date)
        run_concurrently(
            store.spark,
            *[partial(landing.land, name, run_extracts[name]) for name in table_names],
        )
        build_stream(landing.folder.root).drain()
