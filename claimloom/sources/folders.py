"""Readers for the tables in a *data folder*, the input to the named queries.

A data folder contains stored tables, a raw delivery, or both:

- Stored tables are a warehouse, or Parquet tables named ``claims.parquet`` and so on.
- A delivery is six CSV files, or Parquet tables named ``raw_claims.parquet`` and so on, with
  ``row_no`` followed by the file's columns as strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.cleaning.cleaners import clean_payers
from claimloom.schema import PAYERS, ROW_NO, TABLES, Table
from claimloom.sources.csv_files import number_records, read_delivery
from claimloom.sources.filesystem import Folder
from claimloom.sources.scratch import create_scratch_folder
from claimloom.sources.store import COMMITS_DIR, Snapshot, TableStore
from claimloom.sources.tables import Tables
from claimloom.sources.warehouse import Warehouse


def read_stored_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the stored tables with their fixed schemas.

    If a Parquet folder has no payers table, fall back to cleaning its raw payer file.
    """
    folder = Folder(spark, data_dir)
    if folder.holds(COMMITS_DIR):
        return Warehouse(spark, data_dir).tables()

    def load_table(table: Table) -> DataFrame:
        if table is PAYERS and not folder.holds("payers.parquet"):
            return clean_payers(read_raw_tables(spark, data_dir).payers).drop(ROW_NO)
        return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")

    return Tables(load_table)


def read_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the delivery as numbered rows of strings. Each CSV file is parsed once, on first use."""
    folder = Folder(spark, data_dir)

    def load_table(table: Table) -> DataFrame:
        if folder.holds(f"{table.name}.csv"):
            numbered_df = number_records(read_delivery(spark, data_dir)[table])
            return numbered_df.selectExpr(f"position AS {ROW_NO}", *table.file_columns)
        return spark.read.schema(table.raw_ddl).parquet(
            f"{data_dir}/{table.raw_name}.parquet"
        )

    return Tables(load_table)


def read_exported_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the unvalidated tables of a warehouse migrated from another system.

    They are named ``adopted_claims.parquet`` and so on. Payers, drugs, prescribers and patients
    share ``adopted_master.parquet``, with ``table_name`` as the discriminator column.
    """
    folder = Folder(spark, data_dir)

    def load_table(table: Table) -> DataFrame:
        if folder.holds(f"adopted_{table.name}.parquet"):
            df = spark.read.parquet(f"{data_dir}/adopted_{table.name}.parquet")
        else:
            master_df = spark.read.parquet(f"{data_dir}/adopted_master.parquet")
            df = master_df.filter(master_df.table_name == table.name)
        return df.select(*table.columns)

    return Tables(load_table)


def adopt_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Create a warehouse as a shallow clone of a data folder's stored tables.

    Missing tables start empty. Changes are written to ``root`` (scratch space by default) and
    never to the source folder, so the clone is safe for a dry run of a load.
    """
    folder = Folder(spark, data_dir)

    def build_snapshot(table: Table) -> Snapshot:
        name = f"{table.name}.parquet"
        return Snapshot(
            table.ddl, [[f"{folder.location}/{name}"] if folder.holds(name) else []]
        )

    store = TableStore(spark, root or create_scratch_folder(spark, "warehouse"))
    if store.version:
        raise FileExistsError(f"{store.root} already holds tables")
    if folder.holds(COMMITS_DIR):
        source = Warehouse(spark, data_dir)
        store.commit({name: source.snapshots[name] for name in TABLES})
    else:
        store.commit({name: build_snapshot(table) for name, table in TABLES.items()})
    return Warehouse(spark, store.root)
