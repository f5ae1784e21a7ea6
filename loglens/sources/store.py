"""Versioned Parquet tables that persist a job's state between loads.

A load writes only its new and changed rows to new folders, then publishes a small manifest that
lists the folders of every table. A load that fails before publishing is invisible to readers, and
nothing is ever overwritten or deleted. A store supports one writer at a time.

Commits also run tiered compaction on the newest folders of each table. After `n` loads, a table
therefore has about `log n` folders, and each row has been rewritten about `log n` times.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.schema import column
from loglens.sources import files
from loglens.sources.parquet import rebalance_by
from loglens.sources.scratch import scratch_scope

# Number of folders with the same write count that are compacted into one.
COMPACTION_FACTOR = 4

_MANIFESTS_DIR = "manifests"
_COMMIT_COLUMN = "_commit"
_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    Without a `key`, the table is append-only. With one, the rows of a commit replace all earlier
    rows with the same key. Filters on key columns are pushed down to the file scan, so
    `partition_by` should be part of the key.
    """

    name: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None


class Store:
    """A folder of tables that are updated together atomically, with one commit per load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    def last_batch_id(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._manifest()["batch_id"]

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in the store."""
        return table.name in self._manifest()["tables"]

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of the table."""
        entry = self._manifest()["tables"].get(table.name)
        if entry is None:
            raise FileNotFoundError(
                f"No load has written the table {table.name} in {self.path}"
            )
        return _read_snapshot(
            self, table, StructType.fromJson(entry["schema"]), entry["folders"]
        )

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator["Commit"]:
        """Stage writes and publish them atomically when the block exits, unless it raises."""
        manifest = self._manifest()
        manifest["version"] += 1
        if batch_id is not None:
            manifest["batch_id"] = batch_id
        with scratch_scope(self.spark):
            commit = Commit(self, manifest)
            yield commit
            for name, entry in manifest["tables"].items():
                commit.merge_newest(
                    name, _count_folders_to_compact(list(entry["folders"].values()))
                )
        path = files.join(self.path, _MANIFESTS_DIR, f"{manifest['version']:010d}.json")
        files.write_text_atomically(self.spark, path, json.dumps(manifest))

    def compact(self) -> None:
        """Compact each table into one folder so that reads no longer have to merge commits."""
        with self.commit() as commit:
            for name, entry in self._manifest()["tables"].items():
                commit.merge_newest(name, len(entry["folders"]))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or failed loads, to delete while the store is idle."""
        return [
            files.join(self.path, name, folder)
            for name, entry in self._manifest()["tables"].items()
            for folder in files.list_names(self.spark, files.join(self.path, name))
            if folder not in entry["folders"]
        ]

    def _manifest(self) -> dict:
        folder = files.join(self.path, _MANIFESTS_DIR)
        names = files.list_names(self.spark, folder)
        manifest_names = [name for name in names if name.endswith(".json")]
        if not manifest_names:
            return {"version": 0, "batch_id": -1, "tables": {}}
        return json.loads(
            files.read_text(self.spark, files.join(folder, manifest_names[-1]))
        )


class Commit:
    """The staged writes of one load."""

    def __init__(self, store: Store, manifest: dict):
        self._store = store
        self._manifest = manifest

    def before(self, table: Table) -> DataFrame | None:
        """Return the table's snapshot from before this load, or None if it did not exist."""
        return self._store.read(table) if self._store.holds(table) else None

    def write(
        self, table: Table, df: DataFrame, remove: DataFrame | None = None
    ) -> DataFrame:
        """Append or upsert `df`, and return the written rows as read back.

        Existing rows whose key is in `remove` are deleted, whether or not `df` replaces them.
        """
        schema = df.schema
        previous_entry = self._manifest["tables"].get(table.name)
        if previous_entry and _get_column_types(
            StructType.fromJson(previous_entry["schema"])
        ) != _get_column_types(schema):
            raise ValueError(
                f"The load's columns differ from those stored in {table.name}"
            )
        if remove is not None:
            tombstones_df = remove.select(
                *table.key, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        folder = self._write_folder(table, df)
        self._manifest["tables"][table.name] = {
            "key": table.key,
            "partition_by": table.partition_by,
            "schema": schema.jsonValue(),
            # Maps each folder to the number of writes it contains, ordered oldest first.
            "folders": {
                **(previous_entry["folders"] if previous_entry else {}),
                folder: 1,
            },
        }
        return _read_snapshot(self._store, table, schema, [folder])

    def merge_newest(self, name: str, n_folders: int) -> None:
        """Compact the newest `n_folders` folders of a table into one without changing its data."""
        if n_folders < 2:
            return
        entry = self._manifest["tables"][name]
        table = Table(name, tuple(entry["key"]), entry["partition_by"])
        folders = entry["folders"]
        newest_folders = {
            folder: folders.pop(folder) for folder in list(folders)[-n_folders:]
        }
        df = _read_latest_versions(
            self._store, table, StructType.fromJson(entry["schema"]), newest_folders
        )
        if not folders:
            df = df.where(F.col(_TOMBSTONE_COLUMN).isNull())
        folders[self._write_folder(table, df)] = sum(newest_folders.values())

    def _write_folder(self, table: Table, df: DataFrame) -> str:
        if table.partition_by:
            df = rebalance_by(df, table.partition_by)
        folder = (
            f"{_COMMIT_COLUMN}={self._manifest['version']:010d}-{uuid.uuid4().hex[:8]}"
        )
        path = files.join(self._store.path, table.name, folder)
        df.write.parquet(path, partitionBy=table.partition_by)
        return folder


def _count_folders_to_compact(write_counts: list[int]) -> int:
    """Return how many of the newest folders to compact, given each folder's write count."""
    n_folders, n_siblings = 1, COMPACTION_FACTOR - 1
    while (
        write_counts[-n_folders - n_siblings : -n_folders]
        == [sum(write_counts[-n_folders:])] * n_siblings
    ):
        n_folders += n_siblings
    return n_folders


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _read_latest_versions(
    store: Store, table: Table, schema: StructType, folders: Collection[str]
) -> DataFrame:
    """Read the latest rows for each key from the given folders, including tombstones."""
    base_path = files.join(store.path, table.name)
    stored_schema = (
        StructType(list(schema))
        .add(_TOMBSTONE_COLUMN, "boolean")
        .add(_COMMIT_COLUMN, "string")
    )
    df = (
        store.spark.read.option("basePath", base_path)
        .schema(stored_schema)
        .parquet(*[files.join(base_path, folder) for folder in folders])
    )
    if table.key and len(folders) > 1:
        version_rank = F.rank().over(
            Window.partitionBy(*table.key).orderBy(F.desc(_COMMIT_COLUMN))
        )
        df = df.withColumn("_age", version_rank).where(F.col("_age") == 1)
    return df.drop("_age", _COMMIT_COLUMN)


def _read_snapshot(
    store: Store, table: Table, schema: StructType, folders: Collection[str]
) -> DataFrame:
    df = _read_latest_versions(store, table, schema, folders)
    return df.where(F.col(_TOMBSTONE_COLUMN).isNull()).select(
        *map(column, schema.names)
    )
