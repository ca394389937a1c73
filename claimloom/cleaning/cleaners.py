"""Cleaning functions, one per source file.

Every cleaner starts by normalizing headers and deduplicating by id, keeping the first record. Ids
must match exactly, and all missing ids are treated as one key. Deduplication runs before the
rejection rules, so a later duplicate never replaces a rejected first record.

Cleaning repairs or rejects only the cases listed here. Other data quality issues, such as negative
amounts, are left to :mod:`claimloom.validation`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom import schema
from claimloom.functions.terms import DEFAULT_SUPPLY_DAYS, is_denied
from claimloom.functions.values import ISO_DATE, null_if_missing, strip_whitespace
from claimloom.operators import cleaning as steps
from claimloom.operators.key_filter import build_duplicate_key_splitter
from claimloom.schema import DATE, MONEY, ROW_NO, SMALLINT, TEXT, Table
from claimloom.sources.scratch import COMPACT_CODEC, materialize

# Struct column that preserves a record's raw string values.
RAW = "raw"

# Default list of brands that require cold-chain shipping.
STANDARD_COLD_CHAIN_BRANDS = ("Humira", "Enbrel", "Stelara")

# Defaults for missing or unparseable claim values.
CLAIM_AMOUNT_DEFAULTS = {
    "billed_amount_usd": 0,
    "paid_amount_usd": 0,
    "patient_copay_usd": 0,
}
CLAIM_COUNT_DEFAULTS = {"days_supply": DEFAULT_SUPPLY_DAYS, "quantity_dispensed": 1}
UNSPECIFIED_REASON = "Unspecified"


def clean_payers(raw_df: DataFrame) -> DataFrame:
    """Drop records without an id, trim text, and default invalid payer types to ``Commercial``."""
    return clean(raw_df, schema.PAYERS)


def clean_drugs(
    raw_df: DataFrame, cold_chain_brands: Sequence[str] = STANDARD_COLD_CHAIN_BRANDS
) -> DataFrame:
    """Drop records without an id or a positive cost; add tier, prior-auth and cold-chain fields."""
    return clean(raw_df, schema.DRUGS, cold_chain_brands)


def clean_prescribers(raw_df: DataFrame) -> DataFrame:
    """Pad the NPI to ten characters and normalize text. No records are rejected."""
    return clean(raw_df, schema.PRESCRIBERS)


def clean_patients(raw_df: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Normalize and cast values; drop records with an invalid gender or insurance type."""
    return clean(raw_df, schema.PATIENTS, date_format=date_format)


def clean_claims(raw_df: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Cast values with defaults, impute missing denial reasons, and drop invalid statuses."""
    return clean(raw_df, schema.CLAIMS, date_format=date_format)


def clean_dispensing(raw_df: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Parse dates leniently and default counts to 0. No records are rejected."""
    return clean(raw_df, schema.DISPENSING_EVENTS, date_format=date_format)


def clean(
    raw_df: DataFrame,
    table: Table,
    cold_chain_brands: Sequence[str] = STANDARD_COLD_CHAIN_BRANDS,
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Clean a table's source file. Returns ``row_no`` and the table's non-timestamp columns."""
    standardized = standardize_and_validate(
        deduplicate_records(raw_df, table), table, cold_chain_brands, date_format
    )
    return steps.reject_rows(standardized).select(ROW_NO, *table.data_columns)


def deduplicate_records(
    raw_df: DataFrame,
    table: Table,
    count_column: str | None = None,
    reusable: bool = False,
) -> DataFrame:
    """Keep the first raw record per id, optionally adding the id's row count as ``count_column``.

    For large files, only the ids and the records with duplicate ids need to be shuffled. When
    counting, ``reusable`` materializes the shuffle output, so each read of the result is a scan.
    """
    records = steps.normalize_headers(raw_df).select(
        ROW_NO, *table.file_columns, null_if_missing(table.key).alias("_id")
    )
    duplicate_rows, unique_rows = build_duplicate_key_splitter(records, ["_id"])(
        records
    )
    if count_column:
        deduped = steps.dedup_counting(duplicate_rows, ["_id"], ROW_NO, count_column)
        if reusable:
            deduped = materialize(deduped, "firsts", COMPACT_CODEC)
        return deduped.unionByName(unique_rows.withColumn(count_column, F.lit(1))).drop(
            "_id"
        )
    return (
        steps.dedup_first(duplicate_rows, ["_id"], ROW_NO)
        .unionByName(unique_rows)
        .drop("_id")
    )


def with_raw_text(records: DataFrame, table: Table) -> DataFrame:
    """Add the ``raw`` struct to preserve the original strings before columns are converted."""
    return records.withColumn(RAW, F.expr(f"struct({', '.join(table.file_columns)})"))


def standardize_and_validate(
    records: DataFrame,
    table: Table,
    cold_chain_brands: Sequence[str] = STANDARD_COLD_CHAIN_BRANDS,
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Standardize values and add the ``raw`` and ``rejection`` columns without dropping rows.

    All transformations are row-level, so ``records`` may be a streaming DataFrame.
    """
    standardize = {
        "payers": _standardize_payers,
        "drugs": partial(_standardize_drugs, cold_chain_brands=cold_chain_brands),
        "prescribers": _standardize_prescribers,
        "patients": _standardize_patients,
        "claims": _standardize_claims,
        "dispensing_events": _standardize_dispensing,
    }[table.name]
    text_columns = [field.name for field in table.file_fields if field.type == TEXT]
    date_columns = [field.name for field in table.file_fields if field.type == DATE]
    return (
        with_raw_text(records, table)
        .transform(steps.normalize_nulls, text_columns)
        .transform(steps.parse_dates, date_columns, date_format=date_format)
        .transform(standardize)
    )


def has_invalid_status() -> Column:
    """Check whether the trimmed claim status is null or not one of the four valid statuses."""
    return ~F.coalesce(
        strip_whitespace("claim_status").isin(*schema.CLAIM_STATUSES), F.lit(False)
    )


def _column_defaults(table: Table, *names: str) -> dict[str, Column]:
    return {
        name: F.lit(table.field(name).default).cast(table.field(name).type)
        for name in names
    }


def _standardize_payers(records: DataFrame) -> DataFrame:
    return (
        records.transform(steps.normalize_text, strip=["payer_name", "payer_type"])
        .transform(
            steps.default_invalid, "payer_type", schema.PAYER_TYPES, "Commercial"
        )
        .transform(
            steps.label_rejects, {"payers: missing payer_id": F.isnull("payer_id")}
        )
    )


def _standardize_drugs(
    records: DataFrame, cold_chain_brands: Sequence[str]
) -> DataFrame:
    cost_column = "avg_monthly_cost_usd"
    rules = {
        "drugs: missing drug_id": F.isnull("drug_id"),
        # A cost that overflows is parsed as null, so take its sign from the raw string.
        "drugs: invalid cost": F.coalesce(
            F.col(cost_column) <= 0,
            strip_whitespace(f"{RAW}.{cost_column}").startswith("-"),
        ),
    }
    return (
        records.transform(steps.coerce_numeric, MONEY, {cost_column: 0})
        .transform(
            steps.derive_attributes,
            constants=_column_defaults(
                schema.DRUGS, "formulary_tier", "requires_prior_auth"
            ),
            flags={"is_cold_chain": ("brand_name", cold_chain_brands)},
        )
        .transform(steps.label_rejects, rules)
    )


def _standardize_prescribers(records: DataFrame) -> DataFrame:
    return (
        records.transform(steps.pad_identifier, "npi")
        .transform(steps.normalize_text, strip=["specialty"], upper=["state"])
        .transform(
            steps.derive_attributes, _column_defaults(schema.PRESCRIBERS, "is_active")
        )
        .transform(steps.label_rejects, {})
    )


def _standardize_patients(records: DataFrame) -> DataFrame:
    rules = {
        "patients: invalid gender": ~steps.is_in("gender", schema.GENDERS),
        "patients: invalid insurance type": ~steps.is_in(
            "insurance_type", schema.INSURANCE_TYPES
        ),
    }
    return (
        records.transform(
            steps.normalize_text, strip=["gender", "insurance_type"], upper=["state"]
        )
        .transform(steps.coerce_numeric, SMALLINT, {"age": None})
        .transform(
            steps.derive_attributes, _column_defaults(schema.PATIENTS, "is_active")
        )
        .transform(steps.label_rejects, rules)
    )


def _standardize_claims(records: DataFrame) -> DataFrame:
    return (
        records.transform(
            steps.label_rejects, {"claims: invalid status": has_invalid_status()}
        )
        .transform(steps.normalize_text, strip=["claim_status"])
        .transform(steps.coerce_numeric, MONEY, CLAIM_AMOUNT_DEFAULTS)
        .transform(steps.coerce_numeric, SMALLINT, CLAIM_COUNT_DEFAULTS)
        .transform(
            steps.default_invalid,
            "days_supply",
            schema.SUPPLY_DAYS,
            DEFAULT_SUPPLY_DAYS,
        )
        .transform(steps.impute_when, "denial_reason", is_denied(), UNSPECIFIED_REASON)
    )


def _standardize_dispensing(records: DataFrame) -> DataFrame:
    count_defaults = {"refill_number": 0, "days_to_ship": 0, "days_to_deliver": 0}
    return steps.label_rejects(
        steps.coerce_numeric(records, SMALLINT, count_defaults), {}
    )
