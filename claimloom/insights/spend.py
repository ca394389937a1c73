"""Spend analyses: year-over-year trends, per-patient costs and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import TOTAL, percentage, ratio, total, total_or_zero
from claimloom.functions.terms import is_approved, supply_days
from claimloom.operators.ranking import rank_rows, add_running_total
from claimloom.reports.spend import compute_monthly_drug_totals
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables


def yoy_therapy_spend(tables: Tables) -> DataFrame:
    """Return quarterly spend per therapy area with year-over-year change and year-to-date total.

    The year-over-year columns are null if the same quarter of the prior year has no claims.
    """
    quarter_index = F.col("year") * 4 + F.col("quarter")
    prior_year_window = (
        Window.partitionBy("therapy_area").orderBy(quarter_index).rangeBetween(-4, -4)
    )
    ytd_window = Window.partitionBy("therapy_area", "year").orderBy("quarter")
    return (
        _monthly_spend(tables)
        .groupBy(
            "therapy_area",
            F.year("month").alias("year"),
            F.quarter("month").alias("quarter"),
        )
        .agg(total("total_paid").alias("total_paid"))
        .withColumn("prior_year_paid", F.max("total_paid").over(prior_year_window))
        .withColumn(
            "yoy_change", (F.col("total_paid") - F.col("prior_year_paid")).cast(TOTAL)
        )
        .withColumn("yoy_change_pct", percentage("yoy_change", "prior_year_paid"))
        .withColumn("ytd_paid", F.sum("total_paid").over(ytd_window).cast(TOTAL))
    )


def high_cost_patients(tables: Tables, top_percent: int = 1) -> DataFrame:
    """Return each year's top ``top_percent`` percent of patients by spend, rounding the count up.

    ``cumulative_share_pct`` is the share of yearly spend for the patient and all ranked higher. A
    spend histogram determines a cutoff bin, so only patients in or above that bin are sorted.
    """
    per_patient = tables.claims.groupBy(
        F.year("service_date").alias("year"), "patient_id"
    ).agg(
        F.count("*").alias("total_claims"),
        total("paid_amount_usd").alias("total_paid_usd"),
    )
    spend_bin = F.expr("floor(100 * ln(greatest(double(total_paid_usd), 0.001)))")
    binned = materialize(per_patient.withColumn("bin", spend_bin), "patient-years")
    year_window = Window.partitionBy("year")
    bin_desc_window = year_window.orderBy(F.desc("bin"))
    yearly_cutoffs = materialize(
        binned.groupBy("year", "bin")
        .agg(F.count("*").alias("patients"), F.sum("total_paid_usd").alias("paid"))
        .withColumn(
            "above", F.sum("patients").over(bin_desc_window) - F.col("patients")
        )
        .withColumn(
            "places", F.ceil(F.sum("patients").over(year_window) * top_percent / 100)
        )
        .groupBy("year", "places")
        .agg(
            total("paid").alias("year_paid"),
            F.expr("min(IF(above < places, bin, NULL)) AS cut"),
        ),
        "cut-offs",
    )
    candidates = binned.join(yearly_cutoffs, "year").filter("bin >= cut")
    ranked = rank_rows(candidates, ["year"], [F.desc("total_paid_usd"), "patient_id"])
    top_patients = ranked.filter("position <= places")
    return add_running_total(
        top_patients, ["year"], "total_paid_usd", "paid_so_far"
    ).select(
        "year",
        "patient_id",
        F.col("position").alias("spend_rank"),
        "total_claims",
        "total_paid_usd",
        percentage("paid_so_far", "year_paid").alias("cumulative_share_pct"),
    )


def therapy_spend_forecast(tables: Tables, months_ahead: int = 3) -> DataFrame:
    """Forecast monthly spend per therapy area using least-squares linear regression.

    An area's history runs from its first claim to the latest month across all areas. Months without
    claims count as 0; they contribute nothing to either sum below, so no gap filling is needed.
    """
    month_index = F.year("month") * 12 + F.month("month")
    area_stats = (
        _monthly_spend(tables)
        .groupBy("therapy_area")
        .agg(
            F.min(month_index).alias("first_no"),
            F.max("month").alias("month"),
            F.sum("total_paid").alias("paid"),
            F.sum(month_index * F.col("total_paid")).alias("moment"),
        )
        # An unpartitioned window is safe here: there is only one row per therapy area.
        .withColumn("month", F.max("month").over(Window.partitionBy()))
        .withColumn("history_months", month_index - F.col("first_no") + 1)
    )
    n = F.col("history_months").cast("double")
    # Center the months in decimal arithmetic to avoid catastrophic cancellation with doubles.
    twice_sxy = 2 * F.col("moment") - (F.col("first_no") + month_index) * F.col("paid")
    slope = F.when(n > 1, 6 * twice_sxy.cast("double") / (n * (n * n - 1))).otherwise(
        0.0
    )
    mean_paid = F.col("paid").cast("double") / n
    return area_stats.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(months_ahead)))
    ).select(
        "therapy_area",
        F.add_months("month", F.col("ahead")).alias("forecast_month"),
        (mean_paid + slope * ((n - 1) / 2 + F.col("ahead"))).alias("forecast_paid"),
        slope.alias("monthly_slope"),
        "history_months",
    )


def member_month_spend(tables: Tables) -> DataFrame:
    """Compute per-member-per-month (PMPM) spend by month and insurance type.

    PMPM separates cost growth from membership growth. A patient is a member from their enrollment
    month onward, and a claim counts only if its patient is a member in the service month. The
    output spans the months from the first claim to the last.
    """
    group_keys = ["month", "insurance_type"]
    claims = tables.claims.withColumn("month", F.trunc("service_date", "month"))
    patients = tables.patients.withColumn("since", F.trunc("enrollment_date", "month"))
    month_spine = claims.agg(
        F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    )
    members = (
        patients.groupBy("insurance_type", "since")
        .count()
        .withColumn("months", month_spine.scalar())
        .withColumn("month", F.explode("months"))
        .filter("month >= since")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("members"))
    )
    utilization = (
        claims.groupBy("patient_id", "month")
        .agg(F.count("*").alias("claims"), F.sum("paid_amount_usd").alias("paid"))
        .join(patients, "patient_id")
        .filter("month >= since")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("patients_served"),
            F.sum("claims").alias("claim_count"),
            total("paid").alias("total_paid"),
        )
    )
    member_spend = members.join(utilization, group_keys, "left").fillna(0)
    return member_spend.withColumn("paid_per_member", ratio("total_paid", "members"))


def spend_change_drivers(tables: Tables) -> DataFrame:
    """Decompose each therapy area's yearly change in approved spend into volume, price and mix.

    Volume is days of supply. ``volume_effect`` values the area's volume change at the prior year's
    mean price. ``price_effect`` covers drugs present in both years: their actual spend minus the
    same volume at each drug's prior-year price. ``mix_effect`` is the residual: shifts between
    drugs, including new and discontinued ones.
    """

    def with_prior_year(totals: DataFrame, key: str) -> DataFrame:
        prior_year_window = Window.partitionBy(key).orderBy("year").rangeBetween(-1, -1)
        prior_cols = {
            f"prior_{name}": F.max(name).over(prior_year_window)
            for name in ("paid", "volume")
        }
        numerator = F.col("prior_paid") * F.col("volume").cast("decimal(17,0)")
        expected_paid = ratio(numerator, "prior_volume")
        return totals.withColumns(prior_cols).withColumn("expected", expected_paid)

    per_drug = (
        tables.claims.filter(is_approved())
        .groupBy("drug_id", F.year("service_date").alias("year"))
        .agg(
            total("paid_amount_usd").alias("paid"), F.sum(supply_days()).alias("volume")
        )
    )
    per_area = (
        with_prior_year(per_drug, "drug_id")
        .join(tables.drugs.select("drug_id", "therapy_area"), "drug_id")
        .groupBy("therapy_area", "year")
        .agg(
            total("paid").alias("paid"),
            F.sum("volume").alias("volume"),
            total_or_zero(F.expr("paid - expected")).alias("price_effect"),
        )
    )
    return (
        with_prior_year(per_area, "therapy_area")
        .filter("expected IS NOT NULL")
        .selectExpr(
            "therapy_area",
            "year",
            "paid AS total_paid",
            "prior_paid AS prior_year_paid",
            f"CAST(expected - prior_paid AS {TOTAL}) AS volume_effect",
            "price_effect",
            f"CAST(paid - expected - price_effect AS {TOTAL}) AS mix_effect",
        )
    )


def _monthly_spend(tables: Tables) -> DataFrame:
    therapy_areas = tables.drugs.select("drug_id", "therapy_area")
    return compute_monthly_drug_totals(tables.claims).join(therapy_areas, "drug_id")
