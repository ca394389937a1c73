"""Cleaning and diagnostic queries over the source files in a data directory.

Queries that also write a table save it under ``out_dir``, which defaults to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.cleaning import cleaners, diagnostics
from claimloom.defaults import COLD_CHAIN_BRANDS
from claimloom.operators.reshape import union_all
from claimloom.schema import CLAIMS, PATIENTS
from claimloom.sources.folders import read_raw_tables
from claimloom.sources.store import open_output_store


def clean_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payers with trimmed text and a valid payer type."""
    return cleaners.clean_payers(read_raw_tables(spark, data_dir).payers)


def clean_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated drugs with a positive cost and derived attributes."""
    return cleaners.clean_drugs(
        read_raw_tables(spark, data_dir).drugs, COLD_CHAIN_BRANDS
    )


def clean_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated prescribers with the NPI padded to ten characters."""
    return cleaners.clean_prescribers(read_raw_tables(spark, data_dir).prescribers)


def clean_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cleaned patients and write the enrollment dates that would fail a load."""
    raw_df = read_raw_tables(spark, data_dir).patients
    invalid_dates = diagnostics.unreadable_dates(raw_df, PATIENTS)
    open_output_store(spark, out_dir).save("unreadable_enrollment_dates", invalid_dates)
    return cleaners.clean_patients(raw_df)


def clean_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cleaned claims and write the service dates that would fail a load."""
    raw_df = read_raw_tables(spark, data_dir).claims
    invalid_dates = diagnostics.unreadable_dates(raw_df, CLAIMS)
    open_output_store(spark, out_dir).save("unreadable_service_dates", invalid_dates)
    return cleaners.clean_claims(raw_df)


def clean_dispensing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated dispensing events with parsed dates and integer counts."""
    return cleaners.clean_dispensing(read_raw_tables(spark, data_dir).dispensing_events)


def issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records rejected by each cleaning rule."""
    return diagnostics.issue_report(read_raw_tables(spark, data_dir))


def claim_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned claims by status."""
    return diagnostics.claim_status_profile(
        cleaners.clean_claims(read_raw_tables(spark, data_dir).claims)
    )


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable enrollment and service dates that would fail a regular load."""
    raw_tables = read_raw_tables(spark, data_dir)
    return union_all(
        diagnostics.unreadable_dates(raw_tables[table], table)
        for table in (PATIENTS, CLAIMS)
    )


def dropped_claim_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write dropped claim records with their raw values, and return the drop reasons."""
    dropped = diagnostics.dropped_claim_rows(read_raw_tables(spark, data_dir).claims)
    return (
        open_output_store(spark, out_dir)
        .save("dropped_claim_rows", dropped)
        .drop(cleaners.RAW)
    )


def claim_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claim values replaced with a default, by payer, column and cause."""
    return diagnostics.claim_repair_counts(read_raw_tables(spark, data_dir).claims)
