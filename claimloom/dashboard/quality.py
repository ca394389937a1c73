"""Datasets for the dashboard's data quality tab. Dashboard filters do not apply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.dashboard.views import with_copies
from claimloom.functions.measures import sum_or_zero
from claimloom.sources.tables import Tables

# Claim-level checks: display name mapped to the SQL predicate that matches failing rows.
CLAIM_CHECKS = {
    "Claims with missing diagnosis code": "diagnosis_code IS NULL",
    "Approved claims with $0 paid": "claim_status = 'Approved' AND paid_amount_usd = 0",
    "Paid amount exceeds billed": "paid_amount_usd > billed_amount_usd",
    "Missing denial reason on denials": "claim_status = 'Denied' AND denial_reason IS NULL",
}
STATE_CHECK = "Patients with missing state"

HEALTHY_SCORE_THRESHOLD = 80


def quality_checks(tables: Tables) -> DataFrame:
    """Return the failing wide-view row count and status (Pass or Review) for all five checks.

    The state check also counts claim rows, including those with no matching patient.
    """
    fanout = F.expr("drugs * payers * prescribers")
    per_patient = (
        tables.claims.transform(with_copies, tables.drugs, "drug_id", "drugs")
        .transform(with_copies, tables.payers, "payer_id", "payers")
        .transform(with_copies, tables.prescribers, "prescriber_id", "prescribers")
        .groupBy("patient_id")
        .agg(
            F.sum(fanout).alias("claim_rows"),
            *(
                F.sum(F.when(F.expr(sql), fanout)).alias(name)
                for name, sql in CLAIM_CHECKS.items()
            ),
        )
    )
    patient_record_counts = tables.patients.groupBy("patient_id").agg(
        F.count("*").alias("records"), F.count_if(F.isnull("state")).alias("stateless")
    )
    return (
        per_patient.join(patient_record_counts, "patient_id", "left")
        .fillna({"records": 1, "stateless": 1})
        .agg(
            *(
                sum_or_zero(F.col(name) * F.col("records")).alias(name)
                for name in CLAIM_CHECKS
            ),
            sum_or_zero(F.expr("claim_rows * stateless")).alias(STATE_CHECK),
        )
        .unpivot([], None, "check_name", "issues_found")
        .withColumn("status", F.expr("IF(issues_found = 0, 'Pass', 'Review')"))
    )


def quality_score(checks: DataFrame) -> DataFrame:
    """Return one row for the gauge with the percentage of :func:`quality_checks` that pass.

    ``healthy`` requires a score above 80, so passing four of five checks is not enough.
    """
    return (
        checks.agg(
            F.sum("issues_found").alias("issues_total"),
            F.count_if(F.col("issues_found") == 0).cast("int").alias("pass_count"),
            F.count("*").cast("int").alias("total_checks"),
        )
        .withColumn("score", 100.0 * F.col("pass_count") / F.col("total_checks"))
        .withColumn("healthy", F.col("score") > HEALTHY_SCORE_THRESHOLD)
    )
