"""Reports on delivery times and refills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.measures import mean, percentage, ratio, sum_or_zero, total
from claimloom.functions.terms import ADHERENT_FILLS, LATE_AFTER_DAYS, is_approved
from claimloom.sources.tables import Tables


def dispensing_performance(
    tables: Tables, late_after: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return shipping and delivery times and the late rate per delivery method, fastest first.

    Events with a null day count are not considered late and are excluded from the means and median.
    The median is exact, computed from a histogram with at most one row per method and smallint value.
    """
    histogram = tables.dispensing_events.groupBy(
        "delivery_method", "days_to_deliver"
    ).agg(
        F.count("*").alias("events"),
        F.count("days_to_deliver").alias("delivered"),
        F.count("days_to_ship").alias("shipped"),
        F.sum("days_to_ship").alias("ship_days"),
    )
    days = F.col("days_to_deliver")
    return (
        histogram.groupBy("delivery_method")
        .agg(
            F.sum("events").alias("dispense_count"),
            ratio(F.sum("ship_days"), F.sum("shipped")).alias("avg_days_to_ship"),
            ratio(F.sum(days * F.col("events")), F.sum("delivered")).alias(
                "avg_days_to_deliver"
            ),
            F.percentile(days, 0.5, F.col("events"))
            .cast("decimal(10,1)")
            .alias("median_days_to_deliver"),
            sum_or_zero(F.when(days > late_after, F.col("events"))).alias(
                "late_deliveries"
            ),
        )
        .withColumn(
            "late_delivery_rate_pct", percentage("late_deliveries", "dispense_count")
        )
        .orderBy(F.asc_nulls_last("avg_days_to_deliver"), "delivery_method")
    )


def get_filled_claims(tables: Tables) -> DataFrame:
    """Return approved, dispensed claims for known drugs. Each dispensing event is one *fill*.

    Adds ``therapy_area``, ``fills`` and ``max_refill`` to the claim columns. Events are
    pre-aggregated by claim, so both sides of the large join have unique keys.
    """
    fills_per_claim = tables.dispensing_events.groupBy("claim_id").agg(
        F.count("*").alias("fills"), F.max("refill_number").alias("max_refill")
    )
    return (
        tables.claims.filter(is_approved())
        .join(fills_per_claim, "claim_id")
        .join(tables.drugs.select("drug_id", "therapy_area"), "drug_id")
    )


def patient_refills(tables: Tables) -> DataFrame:
    """Return fill count, highest refill number, fill dates and spend per patient and therapy area.

    Fill dates are service dates. A claim's paid amount is counted once per fill.
    """
    return (
        get_filled_claims(tables)
        .groupBy("patient_id", "therapy_area")
        .agg(
            F.sum("fills").alias("total_fills"),
            F.max("max_refill").alias("max_refill_num"),
            F.min("service_date").alias("first_fill_date"),
            F.max("service_date").alias("last_fill_date"),
            total(F.col("paid_amount_usd") * F.col("fills")).alias("total_paid"),
        )
    )


def refill_adherence(tables: Tables, min_fills: int = ADHERENT_FILLS) -> DataFrame:
    """Return each therapy area's share of patients with at least ``min_fills`` fills, highest first."""
    return (
        patient_refills(tables)
        .groupBy("therapy_area")
        .agg(
            F.count("*").alias("patient_count"),
            mean("total_fills").alias("avg_fills_per_patient"),
            mean("max_refill_num").alias("avg_max_refill"),
            mean("total_paid").alias("avg_total_paid_per_patient"),
            F.count_if(F.col("total_fills") >= min_fills).alias("adherent_patients"),
        )
        .withColumn(
            "adherence_rate_pct", percentage("adherent_patients", "patient_count")
        )
        .orderBy(F.desc("adherence_rate_pct"), "therapy_area")
    )
