"""Dry runs of the jobs that modify data.

Each creates a scratch warehouse from the stored tables in a data directory, runs the real job
against it and returns the written result. The data directory itself is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.audit.entries import with_key_fields
from claimloom.cleaning.cleaners import clean
from claimloom.defaults import COLD_CHAIN_BRANDS, LOADED_AT, TRIAL_SECRET
from claimloom.operators import merge
from claimloom.plans import changes, feeds, load, publish, restate
from claimloom.plans.changes import Stamp
from claimloom.schema import (
    AUDIT_LOG,
    CLAIMS,
    DISPENSING_EVENTS,
    PATIENTS,
    PAYERS,
    PRESCRIBERS,
    Table,
)
from claimloom.sources.folders import adopt_tables, read_raw_tables, read_stored_tables
from claimloom.sources.scratch import create_scratch_folder
from claimloom.sources.tables import cast_to_stored_types
from claimloom.sources.warehouse import Warehouse

AUDIT_STAMP = Stamp(LOADED_AT)
STRICT_POLICY = load.LoadPolicy(cold_chain_brands=COLD_CHAIN_BRANDS)
QUARANTINE_POLICY = load.LoadPolicy(
    quarantine=True, cold_chain_brands=COLD_CHAIN_BRANDS
)


def upsert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned patients file without validation and return the updated table."""
    return _merge_cleaned_file(spark, data_dir, PATIENTS).read(PATIENTS.name)


def upsert_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned claims file without validation and return the updated table."""
    return _merge_cleaned_file(spark, data_dir, CLAIMS).read(CLAIMS.name)


def upsert_dispensing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dispensing file, quarantining invalid rows, and return the updated table.

    An event may reference a stored claim or one in the cleaned claims file.
    """
    warehouse = adopt_tables(spark, data_dir)
    raw_tables = read_raw_tables(spark, data_dir)
    stored_tables = warehouse.tables()
    claim_ids = stored_tables.claims.select("claim_id").union(
        clean(raw_tables.claims, CLAIMS).select("claim_id")
    )
    parent_tables = stored_tables.replace(claims=claim_ids.dropna().distinct())
    load.load_table(
        warehouse,
        DISPENSING_EVENTS,
        raw_tables.dispensing_events,
        AUDIT_STAMP,
        QUARANTINE_POLICY,
        parent_tables,
    )
    return warehouse.read(DISPENSING_EVENTS.name)


def load_table(
    spark: SparkSession, data_dir: str, table: Table = PRESCRIBERS
) -> DataFrame:
    """Clean, validate and load one file with quarantine enabled, and return the updated table."""
    warehouse = adopt_tables(spark, data_dir)
    load.load_table(
        warehouse,
        table,
        read_raw_tables(spark, data_dir)[table],
        AUDIT_STAMP,
        QUARANTINE_POLICY,
    )
    return warehouse.read(table.name)


def apply_defaults(
    spark: SparkSession, data_dir: str, table: Table = PATIENTS
) -> DataFrame:
    """Return a file's typed, uncleaned records with the insert defaults applied."""
    records = cast_to_stored_types(read_raw_tables(spark, data_dir)[table], table)
    return merge.apply_defaults(records, table, LOADED_AT)


def audit_claim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the claims file and return the new audit entries, with key fields as columns."""
    warehouse = _merge_cleaned_file(spark, data_dir, CLAIMS)
    entries = with_key_fields(_read_new_audit_entries(warehouse, data_dir))
    return entries.drop("old_updated_at", "new_updated_at")


def delete_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to delete all reversed claims, and return each outcome with its table and log state."""
    warehouse = adopt_tables(spark, data_dir)
    reversed_claims = warehouse.read(CLAIMS.name).filter("claim_status = 'Reversed'")
    outcomes = changes.delete_claims(warehouse, reversed_claims, AUDIT_STAMP)

    remaining = warehouse.read(CLAIMS.name).selectExpr(
        "claim_id", "true AS still_stored"
    )
    audit_counts = (
        _read_new_audit_entries(warehouse, data_dir)
        .groupBy(F.col("record_id").alias("claim_id"))
        .agg(F.count("*").alias("log_entries"))
    )
    return (
        outcomes.join(remaining, "claim_id", "left")
        .join(audit_counts, "claim_id", "left")
        .fillna({"still_stored": False, "log_entries": 0})
    )


def load_and_restate_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly claim counts and paid totals before and after upserting the claims file."""
    raw_claims = read_raw_tables(spark, data_dir).claims
    return restate.load_and_restate_quarters(
        adopt_tables(spark, data_dir), raw_claims, AUDIT_STAMP
    )


def publish_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned payers file, then write the eleven reports and return their row counts."""
    warehouse = _merge_cleaned_file(spark, data_dir, PAYERS)
    out_dir = out_dir or create_scratch_folder(spark, "reports")
    return publish.publish_reports(spark, warehouse.root, out_dir)


def export_manufacturer_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return all manufacturer feeds, tokenized with ``TRIAL_SECRET``."""
    warehouse_dir = adopt_tables(spark, data_dir).root
    out_dir = out_dir or create_scratch_folder(spark, "feeds")
    return feeds.export_manufacturer_feeds(spark, warehouse_dir, TRIAL_SECRET, out_dir)


def _read_new_audit_entries(warehouse: Warehouse, data_dir: str) -> DataFrame:
    max_log_id = (
        read_stored_tables(warehouse.spark, data_dir)
        .audit_log.agg(F.max("log_id"))
        .first()[0]
    )
    return warehouse.read(AUDIT_LOG.name).filter(F.col("log_id") > (max_log_id or 0))


def _merge_cleaned_file(spark: SparkSession, data_dir: str, table: Table) -> Warehouse:
    warehouse = adopt_tables(spark, data_dir)
    cleaned = clean(read_raw_tables(spark, data_dir)[table], table, COLD_CHAIN_BRANDS)
    changes.upsert_table(warehouse, table, cleaned, AUDIT_STAMP)
    return warehouse
