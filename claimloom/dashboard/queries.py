"""Queries that build the dashboard datasets from the raw files in a data directory.

All filters are set to "all" unless a query states otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.dashboard import charts, cube, explore, quality, views
from claimloom.dashboard.selection import Selection
from claimloom.sources.folders import read_raw_tables
from claimloom.sources.tables import Tables, cast_raw_tables

# Recent approved or denied claims in three high-cost therapy areas.
RECENT_DECIDED = Selection(
    years=(2024, 2025),
    therapy_areas=("Autoimmune", "Solid Tumors", "Blood Disorders"),
    payer_types=("Commercial", "Government"),
    statuses=("Approved", "Denied"),
)


def enrich_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every claim record with drug, patient, payer, prescriber and calendar columns."""
    return views.enrich_claims(_files(spark, data_dir))


def filter_claims(
    spark: SparkSession, data_dir: str, selection: Selection = RECENT_DECIDED
) -> DataFrame:
    """Filter enriched claims to the selected years, therapy areas, payer types and statuses."""
    enriched = views.enrich_claims(_files(spark, data_dir), to_filter=True)
    return views.filter_claims(enriched, selection)


def enrich_dispensing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every dispensing record with the therapy area and brand of its claim."""
    return views.enrich_dispensing(_files(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the four filters."""
    return explore.filter_options(_files(spark, data_dir))


def claims_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 enriched claim rows for the data explorer."""
    return explore.claims_sample(_files(spark, data_dir), Selection())


def insurance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients with a claim by insurance type."""
    return explore.insurance_mix(_files(spark, data_dir), Selection())


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six KPIs as numbers and formatted labels."""
    return charts.kpi_cards(_claim_facts(spark, data_dir))


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute KPIs for every single-value combination of the filters."""
    return cube.filter_totals(_claim_facts(spark, data_dir))


def monthly_status_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claim rows by month and status."""
    return charts.monthly_status_volume(_claim_facts(spark, data_dir))


def monthly_therapy_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum approved spend by month and therapy area."""
    return charts.monthly_therapy_spend(_claim_facts(spark, data_dir))


def quarterly_billed_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed and paid amounts by quarter."""
    return charts.quarterly_billed_paid(_claim_facts(spark, data_dir))


def top_brands_by_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by approved spend."""
    return charts.top_brands_by_paid(_claim_facts(spark, data_dir))


def brand_denial_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by denial rate."""
    return charts.brand_denial_rate(_claim_facts(spark, data_dir))


def denial_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of denials by reason."""
    return charts.denial_reason_mix(_claim_facts(spark, data_dir))


def therapy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of claims by therapy area."""
    return charts.therapy_mix(_claim_facts(spark, data_dir))


def payer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum approved spend by payer name and type."""
    return charts.payer_spend(_claim_facts(spark, data_dir))


def payer_denial_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denial rate and claim volume per payer name."""
    return charts.payer_denial_rate(_claim_facts(spark, data_dir))


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days to ship and deliver per delivery method."""
    return charts.delivery_times(views.dispensing_facts(_files(spark, data_dir)))


def delivery_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of dispensing events by delivery method."""
    return charts.delivery_method_mix(views.dispensing_facts(_files(spark, data_dir)))


def refill_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dispensing events by refill number."""
    return charts.refill_histogram(views.dispensing_facts(_files(spark, data_dir)))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue counts and statuses for five data quality checks on all enriched claims."""
    return quality.quality_checks(_files(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of data quality checks that pass."""
    return quality.quality_score(quality_checks(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> Tables:
    return cast_raw_tables(read_raw_tables(spark, data_dir))


def _claim_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.claim_facts(_files(spark, data_dir), Selection())
