"""Entry points that run the standard reports on the tables stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.reports import dispensing, quality, spend
from claimloom.sources.folders import read_stored_tables


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts, approval rate, billed and paid totals, mean copay and payment ratio."""
    return spend.executive_summary(read_stored_tables(spark, data_dir))


def therapy_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim volume and spend per month and therapy area."""
    return spend.therapy_monthly_trend(read_stored_tables(spark, data_dir))


def top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 drugs by paid amount."""
    return spend.top_drugs(read_stored_tables(spark, data_dir))


def denial_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denial counts and percentages per brand and denial reason."""
    return spend.denial_breakdown(read_stored_tables(spark, data_dir))


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim volume, spend and denial rate per payer."""
    return spend.payer_mix(read_stored_tables(spark, data_dir))


def dispensing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping and delivery times and the late rate per delivery method."""
    return dispensing.dispensing_performance(read_stored_tables(spark, data_dir))


def patient_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fills and spend per patient and therapy area."""
    return dispensing.patient_refills(read_stored_tables(spark, data_dir))


def refill_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each therapy area's share of patients with at least three fills."""
    return dispensing.refill_adherence(read_stored_tables(spark, data_dir))


def top_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 prescribers by paid amount among those with at least 10 claims."""
    return spend.top_prescribers(read_stored_tables(spark, data_dir))


def claims_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim and patient counts, spend and denial rate per patient state."""
    return spend.claims_by_state(read_stored_tables(spark, data_dir))


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim volume and spend per quarter, with the quarter-over-quarter change in spend."""
    return spend.quarterly_trend(read_stored_tables(spark, data_dir))


def warehouse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue counts for the five data quality checks on claims, events and patients."""
    return quality.warehouse_quality(read_stored_tables(spark, data_dir))
