"""A Parquet table store with atomic multi-table commits.

Spark cannot overwrite a path that it is reading, nor publish two paths atomically. Data is
therefore always written to a new folder, ``<root>/<table>/<id>``, and becomes visible only once a
small versioned manifest in ``<root>/_commits`` references it. Uncommitted output from an
interrupted job is never read. Nothing is overwritten or deleted, so readers get snapshot isolation.

Large tables are hash-partitioned by key into a bounded number of partitions. The affected
partitions can be determined from a batch alone, and only those are read and rewritten. The manifest
lists folders, never files.

A store supports one writer at a time. A commit based on a stale version is rejected.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.joins import estimate_size_bytes
from claimloom.operators.key_filter import should_split, no_split, build_key_splitter
from claimloom.session import run_concurrently
from claimloom.sources.filesystem import Folder
from claimloom.sources.scratch import COMPACT_CODEC, create_scratch_folder

COMMITS_DIR = "_commits"

# Session config key for the target size of a table partition.
PARTITION_BYTES_CONF = "spark.claimloom.partitionBytes"
MAX_PARTITIONS = 4096

_DEFAULT_PARTITION_BYTES = 256 << 20
# Repartition a table once its partitions reach this multiple of the target size.
_REPARTITION_GROWTH_FACTOR = 4
# Each task may write a file to up to this many partitions. More would produce too many small files.
_SMALL_PARTITION_COUNT = 16
# This many appended folders in one tier are compacted into a single folder in the next tier.
_COMPACTION_FACTOR = 16
_PARTITION_COLUMN = "key_hash"


class StaleStoreError(RuntimeError):
    """Another writer committed after this one opened the store."""


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version.

    Attributes:
        partitions: The folders of each partition. Rows are assigned by the hash of ``keys``.
        appends: The number of appends so far.
        version: The version of the commit that created this snapshot.
    """

    ddl: str
    partitions: Sequence[Sequence[str]] = ((),)
    keys: Sequence[str] = ()
    appends: int = 0
    version: int = 0

    @classmethod
    def like(cls, df: DataFrame) -> Snapshot:
        """Return an empty snapshot with the schema of ``df``."""
        return cls(", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes))

    @property
    def paths(self) -> list[str]:
        return [path for folders in self.partitions for path in folders]

    def partition(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(len(self.partitions))).alias(
            _PARTITION_COLUMN
        )

    def only(self, partition_ids: Iterable[int]) -> Snapshot:
        """Return a copy pruned to the given partitions, with all others left empty."""
        partition_ids = set(partition_ids)
        pruned = [
            folders if i in partition_ids else ()
            for i, folders in enumerate(self.partitions)
        ]
        return replace(self, partitions=pruned)

    def moved(self, old_root: str, new_root: str) -> Snapshot:
        def rebase(path: str) -> str:
            return (
                new_root + path[len(old_root) :]
                if path.startswith(f"{old_root}/")
                else path
            )

        return replace(
            self, partitions=[list(map(rebase, folders)) for folders in self.partitions]
        )


@dataclass(frozen=True)
class Change:
    """A pending write that adds ``rows``, sorted by ``order`` within files, to snapshot ``keep``.

    Attributes:
        gather: Whether to shuffle rows by partition before writing, to reduce the file count.
    """

    table: str
    rows: DataFrame
    keep: Snapshot | None = None
    order: Sequence[str] = ()
    gather: bool = True


@dataclass(frozen=True)
class KeyLookupResult:
    """A table split into the rows that may match a set of keys and the remainder.

    Attributes:
        rows: All rows matching the keys, and possibly others from the same partitions.
        bystanders: The remaining rows of those partitions, which are rewritten unchanged.
        untouched: A snapshot of the unaffected partitions.
        gather: See :class:`Change`.
    """

    table: str
    rows: DataFrame
    bystanders: DataFrame
    untouched: Snapshot
    gather: bool = True

    def replaced_by(self, df: DataFrame, sort_by: Sequence[str] = ()) -> Change:
        """Build a change that replaces the located rows with ``df`` and keeps everything else."""
        rewritten_df = df.unionByName(self.bystanders)
        return Change(self.table, rewritten_df, self.untouched, sort_by, self.gather)


class TableStore:
    """The tables under ``root``, as of the latest commit when the store was opened.

    Attributes:
        version: The latest commit version, or 0 if there is none.
        last_batch_id: The ID of the last committed micro-batch, or -1 if there is none.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._commits = Folder(spark, f"{root}/{COMMITS_DIR}")
        self.root = self._commits.location.removesuffix(f"/{COMMITS_DIR}")
        stems = (name.removesuffix(".json") for name in self._commits.names())
        self.version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        self.last_batch_id = -1
        self.snapshots: dict[str, Snapshot] = {}
        if self.version:
            manifest = json.loads(self._commits.read_text(_manifest_name(self.version)))
            self.last_batch_id = manifest["last_batch_id"]
            self.snapshots = {
                name: Snapshot(**entry).moved(".", self.root)
                for name, entry in manifest["tables"].items()
            }

    def read(self, table: str) -> DataFrame:
        """Return a table's committed rows."""
        if table not in self.snapshots:
            raise KeyError(f"{self.root} has no table named {table}")
        return self.scan(self.snapshots[table])

    def count(self, table: str) -> int:
        """Return a table's committed row count, read from the Parquet footers."""
        return self.read(table).count() if self.snapshots[table].paths else 0

    def scan(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a snapshot, optionally pruned to the partitions that may contain the given keys."""
        if keys_df is not None:
            snapshot = snapshot.only(_find_candidate_partitions(snapshot, keys_df))
        return self.spark.read.schema(snapshot.ddl).parquet(*snapshot.paths)

    def locate(
        self, table: str, keys_df: DataFrame, key_count: int | None = None
    ) -> KeyLookupResult:
        """Find the part of a table that must be rewritten to change the given keys.

        Regardless of the number of keys, nearly all other rows in the affected partitions bypass
        the merge. A table that has outgrown its partitions is fully rewritten into more of them.
        ``keys_df`` should be materialized. Passing ``key_count`` avoids an extra pass over it.
        """
        snapshot = self.snapshots[table]
        affected_ids = _find_candidate_partitions(snapshot, keys_df)
        num_partitions = len(snapshot.partitions)
        df = self.scan(snapshot.only(affected_ids))
        estimated_bytes = estimate_size_bytes(df) * num_partitions / max(
            len(affected_ids), 1
        ) + estimate_size_bytes(keys_df)
        target_bytes = int(
            self.spark.conf.get(PARTITION_BYTES_CONF, str(_DEFAULT_PARTITION_BYTES))
        )
        target_partitions = min(
            max(math.ceil(estimated_bytes / target_bytes), 1), MAX_PARTITIONS
        )
        base_snapshot = snapshot.only(set(range(num_partitions)) - affected_ids)
        needs_more_partitions = (
            num_partitions < target_partitions
            and target_partitions
            >= min(_REPARTITION_GROWTH_FACTOR * num_partitions, MAX_PARTITIONS)
        )
        if needs_more_partitions or list(snapshot.keys) != keys_df.columns:
            df, base_snapshot = self.read(table), Snapshot(
                snapshot.ddl, [()] * target_partitions, keys_df.columns
            )
        if not should_split(df):
            return KeyLookupResult(table, *no_split(df), base_snapshot)
        should_rebalance = (
            sum(not folders for folders in base_snapshot.partitions)
            > _SMALL_PARTITION_COUNT
        )
        return KeyLookupResult(
            table,
            *build_key_splitter(keys_df, key_count)(df),
            base_snapshot,
            should_rebalance,
        )

    def appending(self, table: str, df: DataFrame) -> Change:
        """Build a change that appends ``df`` to a log table, creating the table if needed.

        Tiered compaction periodically rewrites the most recent folders along with the new rows,
        so the folder count grows only logarithmically with the number of appends.
        """
        snapshot = self.snapshots.get(table) or Snapshot.like(df)
        num_retained = len(snapshot.paths)
        tier_appends = snapshot.appends + 1
        while tier_appends % _COMPACTION_FACTOR == 0:
            num_retained = num_retained - (_COMPACTION_FACTOR - 1)
            tier_appends = tier_appends // _COMPACTION_FACTOR
        if paths_to_compact := snapshot.paths[num_retained:]:
            df = self.scan(Snapshot(snapshot.ddl, [paths_to_compact])).unionByName(df)
        return Change(
            table,
            df,
            Snapshot(
                snapshot.ddl,
                [snapshot.paths[:num_retained]],
                appends=snapshot.appends + 1,
            ),
        )

    def write(self, *changes: Change) -> dict[str, Snapshot]:
        """Write the changes concurrently. They are not visible to readers until committed."""
        snapshots = run_concurrently(self.spark, self._write_one, changes)
        return {
            change.table: snapshot
            for change, snapshot in zip(changes, snapshots, strict=True)
        }

    def commit(
        self, snapshots: Mapping[str, Snapshot], batch_id: int | None = None
    ) -> None:
        """Commit the snapshots atomically, leaving other tables unchanged."""
        version = self.version + 1
        new_snapshots = self.snapshots | {
            name: replace(snapshot, version=version)
            for name, snapshot in snapshots.items()
        }
        last_batch_id = self.last_batch_id if batch_id is None else batch_id
        # Record paths inside the store relative to its root, so that the store can be moved.
        tables = {
            name: asdict(snapshot.moved(self.root, "."))
            for name, snapshot in new_snapshots.items()
        }
        manifest = {"last_batch_id": last_batch_id, "tables": tables}
        try:
            self._commits.create_text(_manifest_name(version), json.dumps(manifest))
        except FileExistsError as error:
            raise StaleStoreError(f"{self.root} changed after it was opened") from error
        self.version, self.snapshots, self.last_batch_id = (
            version,
            new_snapshots,
            last_batch_id,
        )

    def apply(self, *changes: Change) -> None:
        """Write the changes and commit them atomically."""
        self.commit(self.write(*changes))

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored table."""
        self.apply(Change(table, df))
        return self.read(table)

    def unused_folders(self) -> list[str]:
        """List the folders that no current snapshot references, for a retention job to remove."""
        referenced_paths = {
            path for snapshot in self.snapshots.values() for path in snapshot.paths
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}

        def find_unused(parent: str) -> Iterable[str]:
            for folder in (
                f"{parent}/{name}" for name in Folder(self.spark, parent).names()
            ):
                if folder in referenced_parents:
                    yield from find_unused(folder)
                elif folder not in referenced_paths and not folder.endswith(
                    "/_SUCCESS"
                ):
                    yield folder

        return [
            path
            for name in sorted(self.snapshots)
            for path in find_unused(f"{self.root}/{name}")
        ]

    def _write_one(self, change: Change) -> Snapshot:
        folder = f"{self.root}/{change.table}/{uuid.uuid4().hex}"
        df = change.rows
        base_snapshot = change.keep or Snapshot.like(df)
        # Use the compact codec for merged tables and logs, which are large; else the session's.
        compression = COMPACT_CODEC if change.keep else None
        if len(base_snapshot.partitions) == 1:
            sorted_df = df.sortWithinPartitions(*change.order) if change.order else df
            sorted_df.write.parquet(folder, compression=compression)
            return replace(base_snapshot, partitions=[[*base_snapshot.paths, folder]])
        partitioned_df = df.select("*", base_snapshot.partition())
        if change.gather:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        sorted_df = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *change.order
        )
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            folder, compression=compression
        )
        partitions = [list(folders) for folders in base_snapshot.partitions]
        for name in Folder(self.spark, folder).names():
            if name.startswith(f"{_PARTITION_COLUMN}="):
                partitions[int(name.partition("=")[2])].append(f"{folder}/{name}")
        return replace(base_snapshot, partitions=partitions)


def open_output_store(spark: SparkSession, out_dir: str | None) -> TableStore:
    """Open the store at ``out_dir``, or a temporary store in scratch space if no path is given."""
    return TableStore(spark, out_dir or create_scratch_folder(spark, "output"))


def _find_candidate_partitions(snapshot: Snapshot, keys_df: DataFrame) -> set[int]:
    """Return the IDs of the partitions that may contain the given keys."""
    if len(snapshot.partitions) == 1 or list(snapshot.keys) != keys_df.columns:
        return set(range(len(snapshot.partitions)))
    return {row[0] for row in keys_df.select(snapshot.partition()).distinct().collect()}


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
