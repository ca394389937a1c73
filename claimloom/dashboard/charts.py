"""Datasets for each card and chart, aggregated from :mod:`claimloom.dashboard.views` facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.measures import sum_or_zero, total_or_zero
from claimloom.functions.terms import is_approved, is_denied
from claimloom.operators.joins import with_measured_size


def kpi_cards(facts: DataFrame) -> DataFrame:
    """Return the six KPIs in one row, as numbers and formatted labels (1,234, 66.7%, $1.2M).

    Labels use half-even rounding.
    """

    def format_millions(name: str) -> Column:
        return F.concat(
            F.lit("$"), F.bround(F.col(name) / 1_000_000, 1).cast("string"), F.lit("M")
        )

    totals = facts.agg(
        sum_or_zero("row_count").alias("total"),
        _count_rows_where(is_approved()).alias("approved"),
        _count_rows_where(is_denied()).alias("denied"),
        total_or_zero("billed").alias("total_billed"),
        total_or_zero("paid").alias("total_paid"),
    )
    approved = F.col("approved")
    denominator = F.greatest("total", F.lit(1))
    display_rate = (F.bround(_fraction(approved, denominator), 3) * 100).cast(
        "decimal(4,1)"
    )
    return totals.select(
        "total",
        "approved",
        "denied",
        (100.0 * approved / denominator).alias("approval_rate"),
        "total_billed",
        "total_paid",
        F.format_number("total", 0).alias("total_label"),
        F.format_number("approved", 0).alias("approved_label"),
        F.format_number("denied", 0).alias("denied_label"),
        F.concat(display_rate.cast("string"), F.lit("%")).alias("approval_rate_label"),
        format_millions("total_billed").alias("billed_label"),
        format_millions("total_paid").alias("paid_label"),
    )


def monthly_status_volume(facts: DataFrame) -> DataFrame:
    """Count claim rows by month and status."""
    return (
        facts.filter("month IS NOT NULL")
        .groupBy("month", "claim_status")
        .agg(F.sum("row_count").alias("claim_count"))
    )


def monthly_therapy_spend(facts: DataFrame) -> DataFrame:
    """Sum the amount paid on approved claims by month and therapy area."""
    return _approved_spend(facts, "month", "therapy_area")


def quarterly_billed_paid(facts: DataFrame) -> DataFrame:
    """Sum billed and paid amounts by quarter, keyed by the quarter's start date."""
    return (
        facts.filter("month IS NOT NULL")
        .groupBy(F.trunc("month", "quarter").alias("quarter"))
        .agg(
            total_or_zero("billed").alias("billed"), total_or_zero("paid").alias("paid")
        )
    )


def top_brands_by_paid(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` brand and therapy area pairs by amount paid on approved claims."""
    return (
        _approved_spend(facts, "brand_name", "therapy_area")
        .orderBy(F.desc("paid_amount_usd"), "brand_name", "therapy_area")
        .limit(k)
    )


def brand_denial_rate(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` brands by denial rate, with no minimum claim volume."""
    return (
        _denial_rates(facts, "brand_name")
        .orderBy(_fraction(F.col("denied"), F.col("volume")).desc(), "brand_name")
        .limit(k)
        .select("brand_name", "denial_rate", F.col("volume").alias("total_claims"))
    )


def denial_reason_mix(facts: DataFrame) -> DataFrame:
    """Return the distribution of denials by reason, excluding null reasons."""
    return _category_shares(
        facts.filter(is_denied()), "denial_reason", "reason", "claim_count"
    )


def therapy_mix(facts: DataFrame) -> DataFrame:
    """Return the distribution of claim rows by therapy area."""
    return _category_shares(facts, "therapy_area", "therapy_area", "claim_count")


def payer_spend(facts: DataFrame) -> DataFrame:
    """Sum the amount paid on approved claims by payer name and type, highest first."""
    return _approved_spend(facts, "payer_name", "payer_type").orderBy(
        F.desc("paid_amount_usd"), "payer_name", "payer_type"
    )


def payer_denial_rate(facts: DataFrame) -> DataFrame:
    """Return the denial rate and claim volume per payer name."""
    return _denial_rates(facts, "payer_name").select(
        "payer_name", "denial_rate", "volume"
    )


def delivery_times(dispensing_facts: DataFrame) -> DataFrame:
    """Return mean days to ship and deliver per method. ``event_count`` excludes null ids."""
    return (
        dispensing_facts.filter("delivery_method IS NOT NULL")
        .groupBy("delivery_method")
        .agg(
            F.try_divide(F.sum("ship_days"), F.sum("shipped")).alias("avg_ship"),
            F.try_divide(F.sum("delivery_days"), F.sum("delivered")).alias(
                "avg_deliver"
            ),
            F.sum("identified").alias("event_count"),
        )
    )


def delivery_method_mix(dispensing_facts: DataFrame) -> DataFrame:
    """Return the distribution of dispensing events by delivery method."""
    return _category_shares(
        dispensing_facts, "delivery_method", "method", "event_count"
    )


def refill_histogram(dispensing_facts: DataFrame, width: int = 1) -> DataFrame:
    """Count events (not patients) per refill number bin. Bins start at multiples of ``width``."""
    if width < 1:
        raise ValueError(f"The bin width must be at least 1, not {width}.")
    refill = F.col("refill_number").cast("int")
    return (
        dispensing_facts.filter(refill.isNotNull())
        .groupBy((refill - F.pmod(refill, F.lit(width))).alias("bin_start"))
        .agg(F.sum("row_count").alias("event_count"))
    )


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("row_count")))


def _fraction(numerator: Column, denominator: Column) -> Column:
    """Divide counts to 24 decimal places, to distinguish ratios that are equal as doubles."""
    return numerator.cast("decimal(38,24)") / denominator.cast("decimal(14,0)")


def _approved_spend(facts: DataFrame, *keys: str) -> DataFrame:
    return (
        facts.filter(is_approved())
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(total_or_zero("paid").alias("paid_amount_usd"))
    )


def _denial_rates(facts: DataFrame, key: str) -> DataFrame:
    return (
        facts.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.sum("row_count").alias("volume"),
            _count_rows_where(is_denied()).alias("denied"),
        )
        .withColumn("denial_rate", 100.0 * F.col("denied") / F.col("volume"))
    )


def _category_shares(
    facts: DataFrame, key: str, label_col: str, count_col: str
) -> DataFrame:
    """Return the row count and share per ``key``, which may be high-cardinality free text."""
    counts = with_measured_size(
        facts.filter(F.isnotnull(key))
        .groupBy(F.col(key).alias(label_col))
        .agg(F.sum("row_count").alias(count_col))
    )
    share = 100.0 * F.col(count_col) / counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn("share_pct", share).orderBy(F.desc(count_col), label_col)
