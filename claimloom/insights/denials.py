"""Claim denial rates and resubmission outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import percentage
from claimloom.functions.terms import is_approved, is_denied
from claimloom.operators.joins import lookup_join
from claimloom.sources.tables import Tables


def drug_payer_denial_rates(tables: Tables, min_claims: int = 10) -> DataFrame:
    """Compute the denial rate, other payers' rate and top denial reason per drug and payer.

    Pairs with fewer than ``min_claims`` claims are omitted from the output, but still count toward
    ``other_payers_rate_pct``.
    """
    reason = F.when(is_denied(), F.col("denial_reason")).alias("reason")
    reason_sort_key = F.when(
        F.isnotnull("reason"), F.struct(-F.col("denied"), "reason")
    )
    drug_window = Window.partitionBy("drug_id")
    other_payers_denied = F.sum("denied_claims").over(drug_window) - F.col(
        "denied_claims"
    )
    other_payers_total = F.sum("total_claims").over(drug_window) - F.col("total_claims")
    return (
        tables.claims.groupBy("drug_id", "payer_id", reason)
        .agg(F.count("*").alias("claims"), F.count_if(is_denied()).alias("denied"))
        .groupBy("drug_id", "payer_id")
        .agg(
            F.sum("claims").alias("total_claims"),
            F.sum("denied").alias("denied_claims"),
            F.min(reason_sort_key)["reason"].alias("top_reason"),
        )
        .select(
            "drug_id",
            "payer_id",
            "total_claims",
            "denied_claims",
            percentage("denied_claims", "total_claims").alias("denial_rate_pct"),
            percentage(other_payers_denied, other_payers_total).alias(
                "other_payers_rate_pct"
            ),
            "top_reason",
        )
        .filter(F.col("total_claims") >= min_claims)
    )


def denial_resubmissions(tables: Tables, within_days: int = 30) -> DataFrame:
    """Match each denied claim to the next approved claim for the same patient and drug, if any.

    The approval may come from any payer, with a service date 0 to ``within_days`` days later; ties
    are broken by lowest id. To avoid a range join between denials and approvals, the next approval
    is backfilled over one row per day, and denials are joined to that on their own service date.
    """
    fill_keys = ["patient_id", "drug_id", "service_date"]
    approval = F.when(
        is_approved(), F.struct("claim_id", "service_date", "paid_amount_usd")
    )
    backfill_window = Window.partitionBy("patient_id", "drug_id").orderBy(
        F.desc("service_date")
    )
    next_approvals = (
        tables.claims.filter(is_approved() | is_denied())
        .groupBy(*fill_keys)
        .agg(
            F.min(approval).alias("approval"),
            F.bool_or(is_denied()).alias("has_denial"),
        )
        .withColumn(
            "approval", F.last("approval", ignorenulls=True).over(backfill_window)
        )
        .filter("has_denial")
        .selectExpr(
            *fill_keys,
            "approval.claim_id AS approved_claim_id",
            "datediff(approval.service_date, service_date) AS days_to_approval",
            "approval.paid_amount_usd",
        )
        .filter(F.col("days_to_approval") <= within_days)
    )
    denials = tables.claims.filter(is_denied()).select(
        "claim_id", *fill_keys, "denial_reason"
    )
    return lookup_join(denials, next_approvals, fill_keys).drop("service_date")
