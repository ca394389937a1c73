"""Reports on claim volume, spend and denials.

Reports that accept ``shared`` skip the claims scan when given the result of
:func:`compute_shared_totals`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import TOTAL, mean, percentage, ratio, total
from claimloom.functions.terms import if_approved, is_approved, is_denied, is_pending
from claimloom.operators.joins import lookup_join
from claimloom.sources.tables import Tables


def compute_shared_totals(claims: DataFrame) -> DataFrame:
    """Pre-aggregate claims by drug and month. ``service_date`` is the first day of the month."""
    return _aggregate_claims(
        claims, F.trunc("service_date", "month").alias("service_date"), "drug_id"
    )


def _aggregate_claims(claims: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate claims by ``keys`` using only additive measures. Spark prunes the unused ones."""
    return claims.groupBy(*keys).agg(
        F.count("*").alias("claim_count"),
        F.count_if(is_approved()).alias("approved"),
        F.count_if(is_denied()).alias("denied"),
        F.count_if(is_pending()).alias("pending"),
        total("billed_amount_usd").alias("total_billed"),
        total("paid_amount_usd").alias("total_paid"),
        total(if_approved("paid_amount_usd")).alias("approved_paid"),
        F.count(if_approved("paid_amount_usd")).alias("approved_payments"),
        total(if_approved("patient_copay_usd")).alias("approved_copay"),
        F.count(if_approved("patient_copay_usd")).alias("approved_copays"),
    )


def _get_totals_by(
    tables: Tables, shared: DataFrame | None, *keys: Column | str
) -> DataFrame:
    if shared is None:
        return _aggregate_claims(tables.claims, *keys)
    measures = shared.drop("service_date", "drug_id").dtypes
    sums = (F.sum(name).cast(data_type).alias(name) for name, data_type in measures)
    return shared.groupBy(*keys).agg(*sums)


def executive_summary(tables: Tables, *, shared: DataFrame | None = None) -> DataFrame:
    """Return one row of summary metrics. With no claims, counts are 0 and other metrics are null."""
    return _get_totals_by(tables, shared).select(
        F.zeroifnull("claim_count").alias("total_claims"),
        F.zeroifnull("approved").alias("approved_claims"),
        F.zeroifnull("denied").alias("denied_claims"),
        F.zeroifnull("pending").alias("pending_claims"),
        percentage("approved", "claim_count").alias("approval_rate_pct"),
        F.col("total_billed").alias("total_billed_usd"),
        F.col("total_paid").alias("total_paid_usd"),
        ratio("approved_copay", "approved_copays").alias("avg_patient_copay_usd"),
        percentage("total_paid", "total_billed").alias("payment_ratio_pct"),
    )


def compute_monthly_drug_totals(claims: DataFrame) -> DataFrame:
    """Aggregate volume and spend by month and drug. ``claims`` may be a streaming DataFrame."""
    return claims.groupBy(
        F.trunc("service_date", "month").alias("month"), "drug_id"
    ).agg(
        F.count("*").alias("claim_count"),
        total("billed_amount_usd").alias("total_billed"),
        total("paid_amount_usd").alias("total_paid"),
    )


def aggregate_by_therapy_area(drug_totals: DataFrame, drugs: DataFrame) -> DataFrame:
    """Roll up the result of :func:`compute_monthly_drug_totals` by month and therapy area.

    ``avg_claim_value`` is the mean billed amount.
    """
    return (
        drug_totals.join(drugs.select("drug_id", "therapy_area"), "drug_id")
        .groupBy("month", "therapy_area")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            total("total_billed").alias("total_billed"),
            total("total_paid").alias("total_paid"),
        )
        .withColumn("avg_claim_value", ratio("total_billed", "claim_count"))
        .orderBy("month", "therapy_area")
    )


def therapy_monthly_trend(
    tables: Tables, *, shared: DataFrame | None = None
) -> DataFrame:
    """Return volume and spend for each month and therapy area with claims, ordered by month."""
    month = F.trunc("service_date", "month").alias("month")
    return aggregate_by_therapy_area(
        _get_totals_by(tables, shared, month, "drug_id"), tables.drugs
    )


def top_drugs(
    tables: Tables, k: int = 10, *, shared: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` drugs by paid amount, with each drug's share of total spend."""
    per_drug = _get_totals_by(tables, shared, "drug_id").select(
        "drug_id",
        F.col("claim_count").alias("total_claims"),
        F.col("approved").alias("approved_claims"),
        F.col("total_paid").alias("total_paid_usd"),
        ratio("approved_paid", "approved_payments").alias("avg_paid_per_claim"),
    )
    # The unpartitioned window has only one row per drug and avoids a second scan of the claims.
    total_spend = F.sum("total_paid_usd").over(Window.partitionBy())
    return (
        tables.drugs.select(
            "drug_id", "brand_name", "generic_name", "therapy_area", "manufacturer"
        )
        .join(per_drug, "drug_id")
        .withColumn("pct_of_total_spend", percentage("total_paid_usd", total_spend))
        .orderBy(F.desc("total_paid_usd"), "drug_id")
        .limit(k)
    )


def denial_breakdown(tables: Tables) -> DataFrame:
    """Return denial counts and percentages per brand and reason. Null reasons form their own group.

    Reasons are free text with unbounded cardinality, so brand totals use a join instead of a window.
    """
    per_reason = (
        tables.claims.filter(is_denied())
        .join(tables.drugs.select("drug_id", "brand_name"), "drug_id")
        .groupBy("brand_name", "denial_reason")
        .agg(F.count("*").alias("denial_count"))
    )
    per_brand = per_reason.groupBy("brand_name").agg(
        F.sum("denial_count").alias("denials")
    )
    return (
        lookup_join(per_reason, per_brand, ["brand_name"])
        .withColumn("pct_of_drug_denials", percentage("denial_count", "denials"))
        .drop("denials")
        .orderBy(
            "brand_name", F.desc("denial_count"), F.asc_nulls_last("denial_reason")
        )
    )


def payer_mix(tables: Tables) -> DataFrame:
    """Return volume, spend, mean approved-claim copay and denial rate per payer, ordered by spend."""
    per_payer = tables.claims.groupBy("payer_id").agg(
        F.count("*").alias("total_claims"),
        total("billed_amount_usd").alias("total_billed"),
        total("paid_amount_usd").alias("total_paid"),
        mean(if_approved("patient_copay_usd")).alias("avg_copay"),
        percentage(F.count_if(is_denied()), F.count("*")).alias("denial_rate_pct"),
    )
    return (
        tables.payers.select("payer_id", "payer_name", "payer_type")
        .join(per_payer, "payer_id")
        .orderBy(F.desc("total_paid"), "payer_id")
    )


def top_prescribers(tables: Tables, min_claims: int = 10, k: int = 20) -> DataFrame:
    """Return the top ``k`` prescribers by paid amount among those with at least ``min_claims`` claims.

    ``avg_claim_value`` is the mean paid amount of approved claims. Counting distinct patients
    shuffles one row per prescriber and patient, so it is done only for the top ``k`` prescribers.
    """
    spend_order: list[Column | str] = [F.desc("total_paid_usd"), "prescriber_id"]
    per_prescriber = tables.claims.groupBy("prescriber_id").agg(
        F.count("*").alias("total_claims"),
        total("paid_amount_usd").alias("total_paid_usd"),
        mean(if_approved("paid_amount_usd")).alias("avg_claim_value"),
        percentage(F.count_if(is_denied()), F.count("*")).alias("denial_rate_pct"),
    )
    top_k_prescribers = (
        per_prescriber.filter(F.col("total_claims") >= min_claims)
        .join(
            tables.prescribers.select("prescriber_id", "specialty", "state"),
            "prescriber_id",
        )
        .orderBy(*spend_order)
        .limit(k)
    )
    return (
        tables.claims.select("prescriber_id", "patient_id")
        .join(top_k_prescribers, "prescriber_id")
        .groupBy(*top_k_prescribers.columns)
        .agg(F.count_distinct("patient_id").alias("unique_patients"))
        .select(
            "prescriber_id",
            "specialty",
            "state",
            "total_claims",
            "unique_patients",
            "total_paid_usd",
            "avg_claim_value",
            "denial_rate_pct",
        )
        .orderBy(*spend_order)
        .limit(k)
    )


def claims_by_state(tables: Tables) -> DataFrame:
    """Return claim and patient counts, spend and denial rate per patient state, ordered by volume.

    ``avg_claim_value`` is the mean paid amount of approved claims.
    """
    per_patient = tables.claims.groupBy("patient_id").agg(
        F.count("*").alias("claims"),
        F.count_if(is_approved()).alias("approved"),
        F.count_if(is_denied()).alias("denied"),
        total("paid_amount_usd").alias("paid"),
        total(if_approved("paid_amount_usd")).alias("approved_paid"),
    )
    return (
        per_patient.join(tables.patients.select("patient_id", "state"), "patient_id")
        .groupBy("state")
        .agg(
            F.sum("claims").alias("total_claims"),
            F.count("*").alias("unique_patients"),
            total("paid").alias("total_paid_usd"),
            ratio(total("approved_paid"), F.sum("approved")).alias("avg_claim_value"),
            percentage(F.sum("denied"), F.sum("claims")).alias("denial_rate_pct"),
        )
        .orderBy(F.desc("total_claims"), "state")
    )


def quarterly_trend(tables: Tables, *, shared: DataFrame | None = None) -> DataFrame:
    """Return quarterly volume and spend, and the spend change from the previous quarter with claims."""
    # The unpartitioned window has only one row per calendar quarter.
    previous_paid = F.lag("total_paid").over(Window.orderBy("year", "quarter"))
    quarter_keys = F.year("service_date").alias("year"), F.quarter(
        "service_date"
    ).alias("quarter")
    return (
        _get_totals_by(tables, shared, *quarter_keys)
        .withColumnsRenamed(
            {"claim_count": "total_claims", "approved": "approved_claims"}
        )
        .select(
            "year",
            "quarter",
            "total_claims",
            "approved_claims",
            "total_billed",
            "total_paid",
        )
        .withColumn(
            "qoq_spend_change", (F.col("total_paid") - previous_paid).cast(TOTAL)
        )
        .orderBy("year", "quarter")
    )
