"""The claims warehouse: a :class:`TableStore` that holds the seven tables of the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.schema import TABLES, Table
from claimloom.sources.filesystem import Folder
from claimloom.sources.published import CURRENT_DIR
from claimloom.sources.store import Change, Snapshot, TableStore
from claimloom.sources.tables import Tables


class Warehouse(TableStore):
    """An existing warehouse, as of the latest commit when it was opened."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        if not TABLES.keys() <= self.snapshots.keys():
            raise FileNotFoundError(
                f"No warehouse at {root}; create one with init_warehouse."
            )

    def tables(self) -> Tables:
        """Return a consistent snapshot of all tables, isolated from later commits."""
        return _StoredTables(self)

    def compact(self, table: Table) -> None:
        """Compact a table fragmented by many small loads into well-sized files."""
        snapshot = self.snapshots[table.name]
        df = self.read(table.name).hint("rebalance")
        empty_snapshot = Snapshot(
            snapshot.ddl, [()] * len(snapshot.partitions), snapshot.keys
        )
        self.apply(Change(table.name, df, empty_snapshot, table.sort_by))


class _StoredTables(Tables):
    def __init__(self, warehouse: Warehouse):
        self._scan = warehouse.scan
        self._snapshots = warehouse.snapshots
        super().__init__(lambda table: self._scan(self._snapshots[table.name]))

    def around(self, table: Table, keys_df: DataFrame) -> DataFrame:
        return self._scan(self._snapshots[table.name], keys_df)

    def version(self, *tables: Table) -> int:
        return max(self._snapshots[table.name].version for table in tables)


def init_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Create the seven empty tables, truncating any that already exist. Idempotent."""
    TableStore(spark, root).commit(
        {name: Snapshot(table.ddl) for name, table in TABLES.items()}
    )
    return Warehouse(spark, root)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table from a warehouse, another table store or a published output folder."""
    if Folder(spark, root).holds(f"{CURRENT_DIR}/{name}"):
        return spark.read.parquet(f"{root}/{CURRENT_DIR}/{name}")
    return TableStore(spark, root).read(name)
