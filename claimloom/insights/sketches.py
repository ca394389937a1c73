"""Bounded-size sketches that approximate aggregates that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.terms import is_approved
from claimloom.sources.tables import Tables

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14

# The relative rank error of approximate percentiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def monthly_patient_sketches(tables: Tables) -> DataFrame:
    """Compute the claim count and a HyperLogLog sketch of patients per therapy area and month."""
    # Hash the ids first: sketches ignore empty strings, which are valid patient ids.
    patient_sketch = F.hll_sketch_agg(F.xxhash64("patient_id"), _LOG_REGISTERS)
    return (
        tables.claims.join(tables.drugs.select("drug_id", "therapy_area"), "drug_id")
        .groupBy("therapy_area", F.trunc("service_date", "month").alias("month"))
        .agg(F.count("*").alias("claims"), patient_sketch.alias("patients"))
    )


def unique_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per therapy area at monthly, yearly and all-time grain.

    Only the monthly sketches are read. Merging them deduplicates patients across months.
    """
    periods_sql = """stack(3,
        'month', date_format(month, 'yyyy-MM'),
        'year', date_format(month, 'yyyy'),
        'all', 'all'
    ) AS (grain, period)"""
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("therapy_area", "grain", "period")
        .agg(
            F.sum("claims").alias("total_claims"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def paid_percentiles(tables: Tables) -> DataFrame:
    """Estimate the p50, p90 and p99 paid amounts of approved claims per drug."""
    quantiles = F.percentile_approx("paid_amount_usd", [0.5, 0.9, 0.99], _RANK_ACCURACY)
    return (
        tables.claims.filter(is_approved())
        .groupBy("drug_id")
        .agg(F.count("*").alias("approved_claims"), quantiles.alias("paid"))
        .selectExpr(
            "drug_id",
            "approved_claims",
            "paid[0] AS p50_paid",
            "paid[1] AS p90_paid",
            "paid[2] AS p99_paid",
        )
    )
