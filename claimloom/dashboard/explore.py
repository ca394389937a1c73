"""Dashboard filter options, patient mix and row explorer, read directly from the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.dashboard.selection import OFFERED_STATUSES, Selection
from claimloom.dashboard.views import with_copies
from claimloom.operators.reshape import union_all
from claimloom.schema import ROW_NO
from claimloom.session import create_literal_df
from claimloom.sources.tables import Tables


def filter_options(tables: Tables) -> DataFrame:
    """Return sorted ``facet``/``value`` pairs: the offered statuses and values used by claims."""
    claims = tables.claims

    def select_facet(name: str, df: DataFrame, value: Column) -> DataFrame:
        return df.select(
            F.lit(name).alias("facet"), value.cast("string").alias("value")
        )

    def keep_referenced(dimension: DataFrame, key: str) -> DataFrame:
        return dimension.join(claims.select(key).distinct(), key, "left_semi")

    statuses = [("claim_status", status) for status in OFFERED_STATUSES]
    options = [
        select_facet("year", claims, F.year("service_date")),
        select_facet(
            "therapy_area",
            keep_referenced(tables.drugs, "drug_id"),
            F.col("therapy_area"),
        ),
        select_facet(
            "payer_type",
            keep_referenced(tables.payers, "payer_id"),
            F.col("payer_type"),
        ),
        create_literal_df(claims.sparkSession, statuses, "facet string, value string"),
    ]
    return union_all(options).dropna().distinct().orderBy("facet", "value")


def insurance_mix(tables: Tables, selection: Selection) -> DataFrame:
    """Count distinct patients with a selected claim by the insurance type on their first record."""
    patient_ids = (
        tables.claims.filter(selection.on_claims())
        .join(tables.drugs.filter(selection.on_drugs()), "drug_id", "left_semi")
        .join(tables.payers.filter(selection.on_payers()), "payer_id", "left_semi")
        .select("patient_id")
        .distinct()
    )
    return (
        tables.patients.groupBy("patient_id")
        .agg(F.min_by("insurance_type", ROW_NO).alias("insurance_type"))
        .filter("insurance_type IS NOT NULL")
        .join(patient_ids, "patient_id")
        .groupBy("insurance_type")
        .agg(F.count("*").alias("patient_count"))
        .orderBy(F.desc("patient_count"), "insurance_type")
    )


def claims_sample(tables: Tables, selection: Selection, n: int = 50) -> DataFrame:
    """Return the first ``n`` rows of the filtered wide view, numbered by ``position``.

    Rows are sorted by claims file order, then by drug, patient, payer and prescriber file order.
    Patients and prescribers contribute no output columns, so they are joined only to the first
    ``n`` claims, to reproduce the join fan-out.
    """
    drugs = tables.drugs.filter(selection.on_drugs())
    payers = tables.payers.filter(selection.on_payers())
    sort_keys = [ROW_NO, "drug_row", "patient_copy", "payer_row", "prescriber_copy"]

    def explode_copies(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(1), F.least(count_col, F.lit(n))))

    return (
        tables.claims.filter(selection.on_claims())
        .join(
            drugs.selectExpr("drug_id", "brand_name", f"{ROW_NO} AS drug_row"),
            "drug_id",
        )
        .join(
            payers.selectExpr("payer_id", "payer_name", f"{ROW_NO} AS payer_row"),
            "payer_id",
        )
        .orderBy(ROW_NO, "drug_row", "payer_row")
        .limit(n)
        .transform(with_copies, tables.patients, "patient_id", "patients")
        .transform(with_copies, tables.prescribers, "prescriber_id", "prescribers")
        .withColumn("patient_copy", explode_copies("patients"))
        .withColumn("prescriber_copy", explode_copies("prescribers"))
        .orderBy(*sort_keys)
        .limit(n)
        .select(
            F.row_number().over(Window.orderBy(*sort_keys)).alias("position"),
            "claim_id",
            "patient_id",
            "brand_name",
            "claim_status",
            "billed_amount_usd",
            "paid_amount_usd",
            "service_date",
            "payer_name",
        )
    )
