"""Preview individual cleaning steps on a full source file in a data directory.

The cleaners chain these steps. Viewing one in isolation shows its effect, which helps explain an
unexpected value to a sender. Values are computed by the actual cleaners, applied to every record.
Steps that modify values return only the changes, as ``row_no``, ``column_name``, ``delivered``
and ``cleaned``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from claimloom.cleaning import cleaners
from claimloom.cleaning.cleaners import RAW
from claimloom.defaults import COLD_CHAIN_BRANDS
from claimloom.functions.values import parse_number
from claimloom.operators import cleaning as steps
from claimloom.operators.reshape import Finding, explode_findings
from claimloom.schema import (
    CLAIMS,
    DISPENSING_EVENTS,
    DRUGS,
    PATIENTS,
    PRESCRIBERS,
    ROW_NO,
    SMALLINT,
    Table,
)
from claimloom.sources.folders import read_raw_tables


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw claims with missing-value markers replaced by null."""
    return _read_records(spark, data_dir, CLAIMS)


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dispensing events by id, keeping the first record."""
    return steps.dedup_first(
        _read_records(spark, data_dir, DISPENSING_EVENTS), ["dispense_id"], ROW_NO
    )


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw patient records that pass the gender and insurance type rules."""
    return steps.reject_rows(_read_standardized(spark, data_dir, PATIENTS)).select(
        ROW_NO, f"{RAW}.*"
    )


def derive_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived tier, prior-auth and cold-chain attributes for each drug record."""
    derived_columns = [
        name for name in DRUGS.data_columns if name not in DRUGS.file_columns
    ]
    return _read_standardized(spark, data_dir, DRUGS).select(
        ROW_NO, "drug_id", "brand_name", *derived_columns
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient values changed by trimming and upper-casing."""
    return _diff_against_raw(
        _read_standardized(spark, data_dir, PATIENTS),
        ["gender", "state", "insurance_type"],
    )


def pad_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescriber NPIs changed by padding."""
    return _diff_against_raw(_read_standardized(spark, data_dir, PRESCRIBERS), ["npi"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim amounts that are reformatted, rounded, defaulted or out of range."""
    return _diff_against_raw(
        _read_standardized(spark, data_dir, CLAIMS), cleaners.CLAIM_AMOUNT_DEFAULTS
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispensing dates that are trimmed or cannot be parsed."""
    date_columns = ["dispense_date", "ship_date", "delivery_date"]
    return _diff_against_raw(
        _read_standardized(spark, data_dir, DISPENSING_EVENTS), date_columns
    )


def default_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days-supply values that are defaulted because the parsed value is not allowed."""
    claims = _read_standardized(spark, data_dir, CLAIMS)
    is_unchanged = parse_number(f"{RAW}.days_supply", SMALLINT).eqNullSafe(
        claims.days_supply
    )
    return _diff_against_raw(claims.filter(~is_unchanged), ["days_supply"])


def impute_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denial reasons imputed for denied claims."""
    return _diff_against_raw(
        _read_standardized(spark, data_dir, CLAIMS), ["denial_reason"]
    )


def _read_records(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return steps.normalize_nulls(
        read_raw_tables(spark, data_dir)[table], table.file_columns
    )


def _read_standardized(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return cleaners.standardize_and_validate(
        _read_records(spark, data_dir, table), table, COLD_CHAIN_BRANDS
    )


def _diff_against_raw(standardized: DataFrame, columns: Iterable[str]) -> DataFrame:
    differences = (
        Finding(
            name,
            f"NOT string({name}) <=> {RAW}.{name}",
            {"delivered": f"{RAW}.{name}", "cleaned": f"string({name})"},
        )
        for name in columns
    )
    return explode_findings(standardized, [ROW_NO], differences)
