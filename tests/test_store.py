"""Test the table store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from loglens.sources import scratch
from loglens.sources.store import Store, Table
from loglens.sources.tables import constant_table

KEYED_TABLE = Table("counts", key=("name",))
APPEND_ONLY_TABLE = Table("journal", partition_by="n")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def make_df(spark, *rows):
    return constant_table(spark, rows, "name string, n int")


def read_sorted_rows(store, table):
    return sorted(map(tuple, store.read(table).collect()), key=repr)


def fill(store):
    spark = store.spark
    with store.commit() as commit:
        commit.write(
            KEYED_TABLE,
            make_df(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)),
        )
        commit.write(APPEND_ONLY_TABLE, make_df(spark, ("a", 1)))
    with store.commit(batch_id=4) as commit:
        deletes_df = make_df(spark, ("a", 0), ("b", 0))
        commit.write(
            KEYED_TABLE, make_df(spark, ("a", 3), (None, 2)), remove=deletes_df
        )
        commit.write(APPEND_ONLY_TABLE, make_df(spark, ("a", 1), ("b", None)))


def assert_store_populated(store):
    assert read_sorted_rows(store, KEYED_TABLE) == [("a", 3), ("c", 1), (None, 2)]
    assert read_sorted_rows(store, APPEND_ONLY_TABLE) == [
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]
    assert store.last_batch_id == 4


def test_write_upserts_keyed_tables_and_appends_to_unkeyed_tables(store):
    fill(store)
    assert_store_populated(Store(store.spark, store.path))


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError, match="counts"):
        store.read(KEYED_TABLE)


def test_write_rejects_schema_mismatch(store):
    fill(store)
    with pytest.raises(ValueError, match="columns differ"), store.commit() as commit:
        commit.write(
            KEYED_TABLE,
            store.spark.createDataFrame([("a", 0.5)], "name string, n double"),
        )


def test_interrupted_commit_leaves_tables_unchanged(store):
    fill(store)
    with pytest.raises(KeyboardInterrupt), store.commit(batch_id=5) as commit:
        commit.write(KEYED_TABLE, make_df(store.spark, ("a", 9)))
        raise KeyboardInterrupt
    assert_store_populated(store)
    assert len(store.unused_folders()) == 1


def test_compaction_preserves_data_and_retains_old_files(store):
    fill(store)
    store.compact()
    assert_store_populated(store)
    unused_folders = store.unused_folders()
    assert len(unused_folders) == 4
    assert all(Path(folder).is_dir() for folder in unused_folders)


def test_auto_compaction_merges_folders_and_preserves_deletes(store):
    expected, folder_counts = {}, []
    for n in range(17):
        name, deleted_name = f"name {n}", f"name {n - 5}"
        with store.commit() as commit:
            commit.write(
                KEYED_TABLE,
                make_df(store.spark, (name, n)),
                make_df(store.spark, (deleted_name, 0)),
            )
        expected = {
            key: value for key, value in expected.items() if key != deleted_name
        } | {name: n}
        assert dict(read_sorted_rows(store, KEYED_TABLE)) == expected
        folder_counts.append(
            len({Path(file).parent for file in store.read(KEYED_TABLE).inputFiles()})
        )
    assert folder_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 1, 2]


def test_conflicting_concurrent_commit_is_rejected(store):
    with pytest.raises(FileExistsError), store.commit():
        fill(store)
    assert_store_populated(store)


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    root = Path(scratch.get_scratch_root(spark).removeprefix("file:"))
    outer_scope_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        path = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert path.is_relative_to(root) and path.exists()
    assert not path.exists()
    assert outer_scope_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
