"""Partitioned Parquet tables on shared storage.

Writes only add files, so a job that fails at any point leaves existing data intact and can be
retried. ``AppendTable`` stores immutable rows, ``SnapshotTable`` supports partition overwrites, and
``KeyedTable`` supports row-level upserts.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators.joins import Lookup
from flowsieve.operators.ordering import latest
from flowsieve.session import create_small_df
from flowsieve.sources.layouts import Layout
from flowsieve.sources.loads import UNLIMITED_FILE_AGE, append_load
from flowsieve.sources.storage import Location

REWRITES_DIR = "_rewrites"
_DECLARATION = "_table.json"
_REPLACED_LOADS = "_replaces.json"


class TableNotFound(FileNotFoundError):
    """Raised when no table exists at the given path."""


class _Table:
    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.root = Location(spark, path)
        self.layout = layout

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: Layout) -> Self:
        """Create an empty table, or open the existing table if its layout matches."""
        metadata_path = Location(spark, path) / _DECLARATION
        if not metadata_path.exists():
            metadata_path.create_json({"kind": cls.__name__, **layout.to_json()})
            return cls(spark, path, layout)
        table = cls.open(spark, path)
        if table.layout != layout:
            raise ValueError(f"the table at {path} has another layout")
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table."""
        metadata_path = Location(spark, path) / _DECLARATION
        if not metadata_path.exists():
            raise TableNotFound(f"no table at {path}; create it first")
        metadata = metadata_path.read_json()
        if (table_type := metadata.pop("kind")) != cls.__name__:
            raise ValueError(
                f"the table at {path} is a {table_type}, not a {cls.__name__}"
            )
        return cls(spark, path, Layout.from_json(metadata))

    def _scan(
        self,
        paths: Sequence[str],
        base_path: Location | None = None,
        extra: Sequence[str] = (),
    ) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.layout.schema)
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", (base_path or self.root).path
        )
        return reader.parquet(*paths).selectExpr(*self.layout.schema.names, *extra)


class AppendTable(_Table):
    """An append-only table stored as ``<partition>=<value>/load=<id>/``, readable by any Parquet reader.

    Partition rewrites are stored in a hidden directory. ``read`` uses them instead of the loads they replace, while
    streams and other readers still see the original loads, so no reader gets duplicate rows or missing files.
    """

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows. Idempotent per ``load_id``."""
        load_id = load_id or f"batch-{uuid.uuid4().hex}"
        append_load(
            self.root,
            load_id,
            partial(self.layout.write, df),
            lambda partition_dir: f"{partition_dir}/load={load_id}",
        )

    def read(
        self, partitions: Iterable | None = None, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Read all rows, or only the given partitions; other partitions are pruned without being listed.

        ``extra`` holds additional SQL expressions to select, which may reference the ``_metadata`` column.
        """
        rewritten_partitions = set((self.root / REWRITES_DIR).names())
        if partitions is None and not rewritten_partitions:
            return self._scan([self.root.path], extra=extra)
        rewrite_paths, load_paths = [], []
        for partition_dir in map(
            self._folder_name, self.partitions() if partitions is None else partitions
        ):
            if partition_dir in rewritten_partitions:
                latest_rewrite, _, new_loads = self._state(partition_dir)
                rewrite_paths += latest_rewrite
                load_paths += [f"{partition_dir}/{load}" for load in new_loads]
            elif (self.root / partition_dir).exists():
                load_paths.append(partition_dir)
        return self._scan_both(rewrite_paths, load_paths, extra)

    def stream(self) -> DataFrame:
        """Stream rows as they are appended, without the partition column."""
        reader = self.spark.readStream.schema(self.layout.schema)
        df = reader.options(
            recursiveFileLookup="true", maxFileAge=UNLIMITED_FILE_AGE
        ).parquet(self.root.path)
        return df.drop(self.layout.partition)

    def partitions(self) -> list[str]:
        """List the partition values as they appear in directory names."""
        return sorted(
            {
                name.partition("=")[2]
                for name in (*self.root.names(), *(self.root / REWRITES_DIR).names())
            }
        )

    def has_new_loads(self, partition: object) -> bool:
        """Return whether a partition has loads not yet included in a rewrite."""
        return bool(self._state(self._folder_name(partition))[2])

    def rewrite(
        self, partition: object, write_fn: Callable[[DataFrame, int, str], None]
    ) -> None:
        """Rewrite a partition by calling ``write_fn`` with its rows, its stored size in bytes and a new directory."""
        partition_dir = self._folder_name(partition)
        latest_rewrite, replaced_loads, new_loads = self._state(partition_dir)
        load_paths = [f"{partition_dir}/{load}" for load in new_loads]
        input_dirs = [
            *(self.root / REWRITES_DIR / path for path in latest_rewrite),
            *(self.root / path for path in load_paths),
        ]

        def write_partition(output_dir: str) -> None:
            write_fn(
                self._scan_both(latest_rewrite, load_paths),
                sum(input_dir.size() for input_dir in input_dirs),
                output_dir,
            )
            (Location(self.spark, output_dir) / _REPLACED_LOADS).create_json(
                replaced_loads + new_loads
            )

        (
            self.root
            / REWRITES_DIR
            / partition_dir
            / f"load={len(replaced_loads + new_loads):012d}"
        ).create(write_partition)

    def superseded_folders(self) -> list[str]:
        """List the directories that ``read`` no longer needs.

        Once a retention job deletes any of them, the table must be accessed through ``read``.
        """
        superseded_dirs = []
        for name in (self.root / REWRITES_DIR).names():
            existing_loads = set((self.root / name).names())
            superseded_dirs += [
                self.root / name / load
                for load in self._state(name)[1]
                if load in existing_loads
            ]
            superseded_dirs += [
                self.root / REWRITES_DIR / name / old_rewrite
                for old_rewrite in (self.root / REWRITES_DIR / name).names()[:-1]
            ]
        return [directory.path for directory in superseded_dirs]

    def _folder_name(self, partition: object) -> str:
        return f"{self.layout.partition}={partition}"

    def _state(self, partition_dir: str) -> tuple[list[str], list[str], list[str]]:
        """Return a partition's latest rewrite (if any), the loads it replaces, and the remaining loads."""
        latest_rewrite = [
            f"{partition_dir}/{name}"
            for name in (self.root / REWRITES_DIR / partition_dir).names()[-1:]
        ]
        replaced_loads = (
            (self.root / REWRITES_DIR / latest_rewrite[0] / _REPLACED_LOADS).read_json()
            if latest_rewrite
            else []
        )
        return (
            latest_rewrite,
            replaced_loads,
            sorted(set((self.root / partition_dir).names()).difference(replaced_loads)),
        )

    def _scan_both(
        self,
        rewrite_paths: Sequence[str],
        load_paths: Sequence[str],
        extra: Sequence[str] = (),
    ) -> DataFrame:
        sources = [
            (base, paths)
            for base, paths in (
                (self.root / REWRITES_DIR, rewrite_paths),
                (self.root, load_paths),
            )
            if paths
        ]
        dfs = [
            self._scan([(base / path).path for path in paths], base, extra)
            for base, paths in sources
        ]
        return reduce(DataFrame.union, dfs) if dfs else self._scan([])


class SnapshotTable(_Table):
    """A table stored as ``load=<id>/<partition>=<value>/``, with a manifest mapping each partition to its current load.

    Writing the next manifest commits all changed partitions atomically. Concurrent writers are not supported.
    """

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partition values."""
        _, manifest = self._snapshot()
        if partitions is not None:
            requested_dirs = {
                f"{self.layout.partition}={value}" for value in partitions
            }
            manifest = {
                partition: load
                for partition, load in manifest.items()
                if partition in requested_dirs
            }
        return self._scan(
            [
                f"{self.root.path}/{load}/{partition}"
                for partition, load in manifest.items()
            ]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, keep_others=False)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._commit(df, keep_others=True)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
    ) -> None:
        """Upsert ``df``, keeping the latest existing or incoming row per key, ordered by ``version_cols``.

        Only partitions present in ``df`` are read and rewritten, so the key must determine the
        partition. ``df`` is evaluated twice; cache it if it is expensive to compute.
        """
        affected_partitions = [
            row[0] for row in df.select(self.layout.partition).distinct().collect()
        ]
        if affected_partitions:
            self.replace_partitions(
                latest(
                    self.read(affected_partitions).union(self.layout.conform(df)),
                    key_cols,
                    version_cols,
                )
            )

    def superseded_folders(self) -> list[str]:
        """List directories the table no longer reads. A retention job may delete them while no writer is active."""
        _, manifest = self._snapshot()
        return [
            f"{self.root.path}/{load}/{partition}"
            for load in self.root.names()
            for partition in (self.root / load).names()
            if manifest.get(partition) != load
        ]

    def snapshot_number(self) -> int:
        """Return the number of commits. Manifests are numbered consecutively, so no directory listing is needed."""
        upper_bound = 1
        while self._snapshot_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._snapshot_file(n).exists(),
        )

    def _snapshot_file(self, snapshot_id: int) -> Location:
        return self.root / "_snapshots" / f"{snapshot_id:012d}"

    def _snapshot(self) -> tuple[int, dict[str, str]]:
        snapshot_id = self.snapshot_number()
        return snapshot_id, (
            self._snapshot_file(snapshot_id).read_json() if snapshot_id else {}
        )

    def _commit(self, df: DataFrame, keep_others: bool) -> None:
        snapshot_id, manifest = self._snapshot()
        load = f"load=v{snapshot_id + 1}-{uuid.uuid4().hex}"
        self.layout.write(df, (self.root / load).path)
        new_entries = dict.fromkeys((self.root / load).names(), load)
        self._snapshot_file(snapshot_id + 1).create_json(
            manifest | new_entries if keep_others else new_entries
        )


class KeyedTable(SnapshotTable):
    """A merge-on-read table that keeps the row with the highest version for each key.

    Every update is committed as a new directory under ``_updates``, which readers merge with the snapshot. ``compact``
    writes the updates into the snapshot; it should run on a schedule and may run concurrently with a writer. Updates
    are idempotent, so retries and interrupted compactions are safe.
    """

    def update(self, df: DataFrame, load_id: str) -> None:
        """Upsert rows, replacing existing ones that have a lower version. No existing data is read."""
        update_dir = self.root / "_updates" / f"load={load_id}"
        if not update_dir.exists():
            update_dir.create(self.layout.conform(df).hint("rebalance").write.parquet)

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partition values."""
        df = self._resolved(self._pending(), partitions)
        return df.filter(f"NOT {self.layout.removed}") if self.layout.removed else df

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must have unique keys."""
        pending_loads = self._pending()
        super().replace(df)
        self._mark_folded(pending_loads)

    def compact(self) -> None:
        """Rewrite the partitions that have pending updates, so readers no longer need to merge them."""
        if pending_loads := self._pending():
            affected_partitions = [
                row[0]
                for row in self._updates(pending_loads)
                .select(self.layout.partition)
                .distinct()
                .collect()
            ]
            self.replace_partitions(self._resolved(pending_loads, affected_partitions))
            self._mark_folded(pending_loads)

    def superseded_folders(self) -> list[str]:
        compacted_loads = set((self.root / "_folded").names()).intersection(
            (self.root / "_updates").names()
        )
        return super().superseded_folders() + [
            f"{self.root.path}/_updates/{load}" for load in sorted(compacted_loads)
        ]

    def _pending(self) -> list[str]:
        return sorted(
            set((self.root / "_updates").names()).difference(
                (self.root / "_folded").names()
            )
        )

    def _mark_folded(self, loads: Sequence[str]) -> None:
        for load in loads:
            (self.root / "_folded" / load).make_folder()

    def _updates(self, loads: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.layout.schema).parquet(
            *[f"{self.root.path}/_updates/{load}" for load in loads]
        )

    def _resolved(
        self, pending_loads: Sequence[str], partitions: Sequence | None
    ) -> DataFrame:
        """Merge pending updates with the snapshot. Snapshot rows are shuffled only if their key has an update."""
        snapshot_df = super().read(partitions)
        key_cols = self.layout.key
        if not pending_loads:
            return snapshot_df
        updates_df = self._updates(pending_loads)
        if partitions is not None:
            updates_df = updates_df.filter(
                updates_df[self.layout.partition].isin(list(partitions))
            )
        updated_keys = Lookup(updates_df.select(*key_cols).distinct())
        candidates_df = updated_keys.attach(snapshot_df, key_cols, "semi").union(
            updates_df
        )
        return updated_keys.attach(snapshot_df, key_cols, "anti").union(
            latest(candidates_df, key_cols, self.layout.version)
        )


def is_table(spark: SparkSession, path: str) -> bool:
    return (Location(spark, path) / _DECLARATION).exists()


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of any type, falling back to plain Parquet if ``path`` is not a table."""
    if not is_table(spark, path):
        return spark.read.parquet(path)
    table_classes = {
        table_cls.__name__: table_cls
        for table_cls in (AppendTable, SnapshotTable, KeyedTable)
    }
    return (
        table_classes[(Location(spark, path) / _DECLARATION).read_json()["kind"]]
        .open(spark, path)
        .read()
    )
