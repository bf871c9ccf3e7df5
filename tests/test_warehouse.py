from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfmart.sources import warehouse
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse
from tests.comparing import to_sorted_rows

ITEMS = Table("items", {"id": "bigint", "name": "string"}, ("id",))
NOTES = Table("notes", ITEMS.columns, ("id",))


@pytest.fixture
def items(spark):
    return lambda name, *ids: ITEMS.seed(
        spark, [{"id": n} for n in ids], {"name": name}
    )


def test_load_is_published_atomically(store, items):
    load = store.begin("first")
    load.append(ITEMS, items("a", 1))
    load.replace(NOTES, items("n", 1))
    assert to_sorted_rows(load.read(ITEMS)) == [(1, "a")]
    assert store.read(ITEMS).isEmpty() and store.read(NOTES).isEmpty()
    load.publish()
    assert (to_sorted_rows(store.read(ITEMS)), to_sorted_rows(store.read(NOTES))) == (
        [(1, "a")],
        [(1, "n")],
    )


def test_loads_are_idempotent_by_label_and_reads_are_snapshot_isolated(store, items):
    store.run("first", Load.append, ITEMS, items("a", 1))
    store.run("first", Load.append, ITEMS, items("again", 2))
    snapshot_df = store.read(ITEMS)
    store.run("second", Load.replace, ITEMS, items("b", 3))
    assert (to_sorted_rows(snapshot_df), to_sorted_rows(store.read(ITEMS))) == (
        [(1, "a")],
        [(3, "b")],
    )


def test_resumed_load_retries_failed_writes_and_skips_completed_writes(
    spark, store, target, items
):
    load = store.begin("run")
    load.append(ITEMS, items("kept", 1))
    with pytest.raises(Exception, match="disk full"):
        load.append(NOTES, items("", 1).withColumn("name", F.raise_error("disk full")))

    resumed_load = Warehouse(spark, target).begin("run")
    resumed_load.append(ITEMS, items("ignored", 1))
    resumed_load.append(NOTES, items("redone", 1))
    resumed_load.publish()
    assert to_sorted_rows(store.read(ITEMS)) == [(1, "kept")]
    assert to_sorted_rows(store.read(NOTES)) == [(1, "redone")]


def test_rerun_discards_writes_of_abandoned_load(store, items):
    load = store.begin("run")
    load.append(ITEMS, items("bad", 1))
    load.abandon()
    store.run("run", Load.append, ITEMS, items("good", 1))
    assert to_sorted_rows(store.read(ITEMS)) == [(1, "good")]


def test_publish_fails_after_concurrent_load_commits(store, items):
    stale_load = store.begin("slow")
    store.run("fast", Load.append, ITEMS, items("a", 1))
    with pytest.raises(RuntimeError, match="another load"):
        stale_load.publish()


def test_compaction_preserves_upserts_and_deletes(store, target, items, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_STACKED_UPSERTS", 3)
    expected = {}
    steps = [
        ([1, 2, 3], []),
        ([2, 4], [1]),
        ([1], [4]),
        ([], [2]),
        ([2, 5], [3]),
        ([3], [5]),
    ]
    for step_index, (upserted_ids, deleted_ids) in enumerate(steps):
        label = f"step-{step_index}"
        store.run(
            label,
            Load.upsert,
            ITEMS,
            items(label, *upserted_ids),
            items("", *deleted_ids),
        )
        expected = {k: v for k, v in expected.items() if k not in deleted_ids}
        expected |= dict.fromkeys(upserted_ids, label)
        assert to_sorted_rows(store.read(ITEMS)) == sorted(expected.items())
    write_modes = [
        folder.name.split(".")[2] for folder in sorted(Path(target, "items").iterdir())
    ]
    assert write_modes == ["replace", "upsert", "upsert", "upsert", "replace", "upsert"]


def test_only_superseded_and_abandoned_folders_are_obsolete(store, items):
    store.run("superseded", Load.append, ITEMS, items("a", 1))
    store.run("current", Load.replace, ITEMS, items("b", 1))
    abandoned_load = store.begin("abandoned")
    abandoned_load.append(ITEMS, items("c", 2))
    abandoned_load.abandon()
    store.begin("open").append(ITEMS, items("d", 2))
    labels = [
        Path(folder).name.split(".")[1] for folder in store.obsolete_folders(ITEMS)
    ]
    assert labels == ["superseded", "abandoned"]


def test_compaction_preserves_rows(store, items):
    for item_id in (1, 2):
        store.run(None, Load.append, ITEMS, items("a", item_id))
    store.compact(ITEMS)
    assert to_sorted_rows(store.read(ITEMS)) == [(1, "a"), (2, "a")]
    assert (len(store.labels(ITEMS)), store.last_key(ITEMS)) == (1, 2)


def test_last_key_ignores_empty_appends(store, items):
    assert store.last_key(ITEMS) == 0
    store.run("first", Load.append, ITEMS, items("a", 1, 2))
    store.run("second", Load.append, ITEMS, items("none"))
    assert store.last_key(ITEMS) == 2


def test_label_with_path_traversal_is_rejected(store):
    with pytest.raises(ValueError):
        store.begin("../elsewhere")


def test_temporary_files_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Warehouse(spark).folder.root.startswith(checkpoint_dir)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_load_lists_markers_only_on_begin_and_publish(spark, store, monkeypatch):
    df = spark.range(3)
    listed_paths = []
    list_names = store.folder.names
    table = Table.like("numbers", df)
    monkeypatch.setattr(
        store.folder,
        "names",
        lambda path: listed_paths.append(path) or list_names(path),
    )

    def append_and_verify(load):
        load.append(table, df.union(load.before(table)))
        assert load.read(table).count() == load.last_written(table).count() == 3

    store.run("numbers", append_and_verify)
    assert listed_paths.count("_loads") == 2
