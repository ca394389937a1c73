"""Queries over the audit log in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.audit import history
from claimloom.defaults import AS_OF
from claimloom.sources.folders import read_stored_tables


def claims_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the claims table."""
    return history.claims_as_of(read_stored_tables(spark, data_dir), moment)


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level claim changes with the user and the old and new values."""
    return history.field_changes(read_stored_tables(spark, data_dir).audit_log)


def claim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's status periods with their start, end and next status."""
    return history.status_history(read_stored_tables(spark, data_dir).audit_log)


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose audit trail has gaps or does not match the stored row."""
    return history.reconcile(read_stored_tables(spark, data_dir))
