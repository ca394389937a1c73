"""Medication adherence and patient retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import percentage
from claimloom.functions.terms import is_approved, supply_days
from claimloom.reports.dispensing import get_filled_claims
from claimloom.sources.tables import Tables


def supply_histories(claims: DataFrame) -> DataFrame:
    """Compute total days supply and the run-out day per patient and drug from approved claims.

    An early refill starts once the prior supply is exhausted. This carry-over has a closed form.
    Define *slack* as the fill day minus cumulative prior supply: a coverage gap precedes a fill if
    and only if its slack exceeds the previous maximum, and the difference is the gap in days.
    Days are numbered as in ``unix_date``, and ``runs_out`` is the first day without supply.
    """
    window = (
        Window.partitionBy("patient_id", "drug_id")
        .orderBy("service_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_supply = F.coalesce(F.sum("supply").over(window), F.lit(0))
    return (
        claims.filter(is_approved())
        .groupBy("patient_id", "drug_id", "service_date")
        .agg(F.count("*").alias("fills"), F.sum(supply_days()).alias("supply"))
        .withColumn("slack", F.unix_date("service_date") - prior_supply)
        .withColumn(
            "gap", F.greatest(F.col("slack") - F.max("slack").over(window), F.lit(0))
        )
        .groupBy("patient_id", "drug_id")
        .agg(
            F.sum("fills").alias("fill_count"),
            F.min("service_date").alias("first_fill_date"),
            F.max("service_date").alias("last_fill_date"),
            F.sum("supply").alias("supply"),
            (F.max("slack") + F.sum("supply")).alias("runs_out"),
            F.max("gap").cast("int").alias("longest_gap_days"),
        )
    )


def days_covered(tables: Tables) -> DataFrame:
    """Compute the proportion of days covered (PDC) and longest refill gap per patient and drug.

    The period runs from the patient's first fill to the latest service date of any claim.
    """
    period_end = tables.claims.agg(F.unix_date(F.max("service_date")) + 1).scalar()
    return (
        supply_histories(tables.claims)
        .withColumn("period_end", period_end)
        .withColumns(
            {
                "period_days": F.expr("period_end - unix_date(first_fill_date)"),
                "covered_days": F.expr(
                    "int(supply - greatest(runs_out - period_end, 0))"
                ),
            }
        )
        .select(
            "patient_id",
            "drug_id",
            "fill_count",
            "first_fill_date",
            "period_days",
            "covered_days",
            percentage("covered_days", "period_days").alias("covered_pct"),
            "longest_gap_days",
        )
    )


def refills_due(
    tables: Tables, lookahead_days: int = 7, lapsed_after_days: int = 60
) -> DataFrame:
    """Build an outreach list of patients whose refill is due soon or recently overdue.

    ``days_left`` counts from the latest service date of any claim, and is negative when overdue.
    Patients more than ``lapsed_after_days`` overdue are treated as discontinued and excluded.
    """
    as_of_day = tables.claims.agg(F.unix_date(F.max("service_date"))).scalar()
    return (
        supply_histories(tables.claims)
        .withColumn("days_left", F.col("runs_out") - as_of_day)
        .filter(F.col("days_left").between(-lapsed_after_days, lookahead_days))
        .selectExpr(
            "patient_id",
            "drug_id",
            "fill_count",
            "last_fill_date",
            "date_from_unix_date(int(runs_out)) AS runs_out_date",
            "int(days_left) AS days_left",
        )
    )


def refill_cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly patient retention by therapy area and first-fill month cohort."""
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every patient is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_patients").over(
        Window.partitionBy("therapy_area", "cohort_month")
    )
    return (
        get_filled_claims(tables)
        .groupBy("patient_id", "therapy_area")
        .agg(F.collect_set(F.trunc("service_date", "month")).alias("months"))
        .withColumn("cohort_month", F.array_min("months"))
        .withColumn("month", F.explode("months"))
        .groupBy("therapy_area", "cohort_month", months_since)
        .agg(F.count("*").alias("active_patients"))
        .select(
            "therapy_area",
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_patients",
        )
        .withColumn("retention_pct", percentage("active_patients", "cohort_size"))
    )
