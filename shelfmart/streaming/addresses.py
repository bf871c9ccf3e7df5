"""Stream address extracts into an SCD Type 2 history table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.dimensions import END, START_DATE, build_scd2_from_snapshots
from shelfmart.operators.rows import any_differs, union_all
from shelfmart.plans.mart.customers import ADDRESS_COLUMNS
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import EXTRACT_DATE, SOURCE_TABLES
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse
from shelfmart.streaming.feeds import Feed, backfill, read_stream, filter_to_batch_keys

ADDRESS_SNAPSHOTS = Table("address_sightings", SOURCE_TABLES["address"].columns)
ADDRESS_HISTORY = Table(
    "address_history",
    {
        "address_id": "bigint",
        START_DATE: "date",
        END: "date",
        **dict.fromkeys(ADDRESS_COLUMNS, "string"),
        "country_id": "bigint",
    },
    ("address_id", START_DATE),
)


def _merge_addresses(load: Load, batch: DataFrame) -> None:
    """Merge a batch into the history, writing only inserted, updated or deleted versions."""

    def build_versions(snapshots: DataFrame, alias: str) -> DataFrame:
        versions = build_scd2_from_snapshots(
            snapshots, ["address_id"], ADDRESS_COLUMNS, EXTRACT_DATE
        )
        return versions.select(
            *ADDRESS_HISTORY.keys, F.struct(*ADDRESS_HISTORY.columns).alias(alias)
        )

    existing = filter_to_batch_keys(batch, load.before(ADDRESS_SNAPSHOTS), "address_id")
    old = build_versions(existing, "old")
    new = build_versions(union_all(existing, batch), "new")
    joined = old.join(new, list(ADDRESS_HISTORY.keys), "full")
    changes = materialize(joined.where(any_differs([("old", "new")])))
    upserts = changes.where("new IS NOT NULL").select("new.*")
    deletes = changes.where("new IS NULL")
    run_concurrently(
        load.spark,
        lambda: load.append(
            ADDRESS_SNAPSHOTS, batch.sortWithinPartitions("address_id")
        ),
        lambda: load.upsert(ADDRESS_HISTORY, upserts, delete=deletes),
    )


def follow_addresses(store: Warehouse, landing_dir: str) -> Feed:
    """Rebuild the versions of each incoming address from all of its snapshots.

    Unchanged snapshots are retained too: a late-arriving older extract can split a version in
    two, and the second half then starts at one of those snapshots.
    """
    addresses = read_stream(store.spark, landing_dir, "address")
    return Feed(ADDRESS_HISTORY.name, addresses, store, _merge_addresses)


def stream_address_versions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream the address extracts into an SCD Type 2 history that tracks street and city."""
    extracts = Extracts.at(spark, source_dir)
    store = Warehouse(spark, target_dir)
    backfill(extracts, ["address"], store, partial(follow_addresses, store))
    return store.read(ADDRESS_HISTORY)
