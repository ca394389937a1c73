"""Entry points that run the insight queries on the stored tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.insights import (
    adherence,
    backlog,
    billing,
    delivery,
    denials,
    networks,
    sketches,
    spend,
)
from claimloom.sources.folders import read_stored_tables
from claimloom.sources.store import open_output_store


def yoy_therapy_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly spend per therapy area with year-over-year change and year-to-date total."""
    return spend.yoy_therapy_spend(read_stored_tables(spark, data_dir))


def high_cost_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 1% of patients by spend and their cumulative share of the total."""
    return spend.high_cost_patients(read_stored_tables(spark, data_dir))


def member_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-member-per-month (PMPM) spend by insurance type."""
    return spend.member_month_spend(read_stored_tables(spark, data_dir))


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each therapy area's yearly spend change into volume, price and drug mix effects."""
    return spend.spend_change_drivers(read_stored_tables(spark, data_dir))


def therapy_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each therapy area's spend for the next three months using a linear trend."""
    return spend.therapy_spend_forecast(read_stored_tables(spark, data_dir))


def drug_payer_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payer's denial rate per drug with that of all other payers."""
    return denials.drug_payer_denial_rates(read_stored_tables(spark, data_dir))


def denial_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each denied claim to the next approval within 30 days, if any."""
    return denials.denial_resubmissions(read_stored_tables(spark, data_dir))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved claims that duplicate an earlier fill under a different claim id."""
    return billing.duplicate_billing(read_stored_tables(spark, data_dir))


def claim_dispense_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved claims that were never dispensed and shipments without an approved claim."""
    return billing.claim_dispense_mismatches(read_stored_tables(spark, data_dir))


def days_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of days covered (PDC) per patient and drug."""
    return adherence.days_covered(read_stored_tables(spark, data_dir))


def refills_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients to contact because their refill is due soon or recently overdue."""
    return adherence.refills_due(read_stored_tables(spark, data_dir))


def pending_claim_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending claim counts and billed amounts by payer and aging bucket."""
    return backlog.pending_claim_aging(read_stored_tables(spark, data_dir))


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative spend by service month and claim submission lag."""
    return backlog.claim_lag_triangle(read_stored_tables(spark, data_dir))


def refill_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refill retention for each monthly cohort of new patients."""
    return adherence.refill_cohort_retention(read_stored_tables(spark, data_dir))


def cold_chain_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA metrics for cold-chain drugs by month and delivery method."""
    return delivery.cold_chain_delivery_sla(read_stored_tables(spark, data_dir))


def prescriber_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group prescribers into networks based on shared patients."""
    return networks.prescriber_networks(read_stored_tables(spark, data_dir))


def approx_unique_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches under ``out_dir``, and estimate distinct patients from them."""
    monthly = sketches.monthly_patient_sketches(read_stored_tables(spark, data_dir))
    return sketches.unique_patients(
        open_output_store(spark, out_dir).save("patient_sketches", monthly)
    )


def approx_paid_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 paid amounts per drug."""
    return sketches.paid_percentiles(read_stored_tables(spark, data_dir))
