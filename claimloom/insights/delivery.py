"""Delivery SLA metrics for cold-chain drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import percentage, sum_or_zero, total, total_or_zero
from claimloom.functions.terms import LATE_AFTER_DAYS
from claimloom.sources.tables import Tables


def cold_chain_delivery_sla(
    tables: Tables, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute cold-chain delivery metrics and spend on late claims by month and delivery method.

    ``p90_days`` is the exact nearest-rank 90th percentile of the non-null delivery times.
    ``late_paid_usd`` counts a claim once per output row, even if it has several late shipments.
    """
    group_keys = ["month", "delivery_method"]
    days = F.col("days_to_deliver")
    events = F.col("events")
    cold_chain_claims = tables.claims.join(
        tables.drugs.filter("is_cold_chain"), "drug_id", "left_semi"
    ).select("claim_id", "paid_amount_usd")

    # Both windows run over rows pre-aggregated by delivery time. A claim's paid amount is
    # attributed to its slowest shipment.
    max_claim_days = F.max(days).over(Window.partitionBy("claim_id", *group_keys))
    histogram = (
        tables.dispensing_events.join(cold_chain_claims, "claim_id")
        .withColumn("month", F.trunc("dispense_date", "month"))
        .groupBy("claim_id", "paid_amount_usd", *group_keys, days)
        .agg(F.count("*").alias("events"), F.count("delivery_date").alias("delivered"))
        .withColumn("paid", F.when(days == max_claim_days, F.col("paid_amount_usd")))
        .groupBy(*group_keys, days)
        .agg(
            F.sum(events).alias("events"),
            F.sum("delivered").alias("delivered"),
            total("paid").alias("paid"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    non_null_count = F.sum(F.when(days.isNotNull(), events))
    reaches_p90 = 10 * non_null_count.over(
        group_window.orderBy(days)
    ) >= 9 * non_null_count.over(group_window)
    late_count = sum_or_zero(F.when(days > late_after_days, events))
    return (
        histogram.withColumn("reaches_p90", reaches_p90)
        .groupBy(*group_keys)
        .agg(
            F.sum(events).alias("dispense_count"),
            F.sum(events - F.col("delivered")).alias("undelivered"),
            late_count.alias("late_deliveries"),
            percentage(late_count, F.sum(events)).alias("late_rate_pct"),
            F.min(F.when(F.col("reaches_p90"), days)).cast("int").alias("p90_days"),
            total_or_zero(F.when(days > late_after_days, F.col("paid"))).alias(
                "late_paid_usd"
            ),
        )
    )
