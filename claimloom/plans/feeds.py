"""De-identified claim feeds for drug manufacturers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join, with_measured_size
from claimloom.sources.published import publish
from claimloom.sources.scratch import Workspace
from claimloom.sources.tables import Tables
from claimloom.sources.warehouse import Warehouse

FEEDS_DATASET = "manufacturer_feeds"
MIN_PATIENTS = 5

_PROFILE_COLUMNS = ["state", "age_band"]


def export_manufacturer_feeds(
    spark: SparkSession,
    warehouse_dir: str,
    secret: str,
    out_dir: str,
    min_patients: int = MIN_PATIENTS,
) -> DataFrame:
    """Write the claims partitioned by manufacturer, and return all written rows.

    Ids are tokenized using the secret and the manufacturer, so two feeds cannot be joined. State
    and age band are suppressed unless at least ``min_patients`` patients in the feed share them.
    Output goes to ``<out_dir>/current/manufacturer_feeds/feed=<manufacturer>``.
    """
    group_cols = ["manufacturer", *_PROFILE_COLUMNS]
    with Workspace(spark, "feeds") as workspace:
        claims = workspace.keep(
            _enrich_claims(Warehouse(spark, warehouse_dir).tables())
        )
        meets_threshold = (F.count_distinct("patient_id") >= min_patients).alias(
            "is_common"
        )
        feeds = lookup_join(
            claims,
            with_measured_size(claims.groupBy(*group_cols).agg(meets_threshold)),
            group_cols,
        ).select(
            _tokenize_id(secret, "claim_id").alias("claim_token"),
            _tokenize_id(secret, "patient_id").alias("patient_token"),
            *claims.drop("claim_id", "patient_id", *_PROFILE_COLUMNS).columns,
            *(
                F.when(F.col("is_common"), F.col(name)).alias(name)
                for name in _PROFILE_COLUMNS
            ),
            F.col("manufacturer").alias("feed"),
        )
        # Sort by token, because the stored row order would leak information about the original ids.
        sorted_feeds = feeds.hint("rebalance", "feed").sortWithinPartitions(
            "feed", "claim_token"
        )
        return publish(spark, out_dir, {FEEDS_DATASET: sorted_feeds}, ["feed"])[
            FEEDS_DATASET
        ].drop("feed")


def _tokenize_id(secret: str, id_col: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(secret), "manufacturer", id_col), 256)


def _enrich_claims(tables: Tables) -> DataFrame:
    age_band = "int(IF(age >= 0, least(age DIV 10 * 10, 90), NULL)) AS age_band"
    demographics = tables.patients.selectExpr("patient_id", "state", age_band)
    return (
        tables.claims.join(demographics, "patient_id", "left")
        .join(tables.drugs.select("drug_id", "manufacturer", "brand_name"), "drug_id")
        .select(
            "claim_id",
            "patient_id",
            "manufacturer",
            "brand_name",
            F.trunc("service_date", "month").alias("service_month"),
            "claim_status",
            "days_supply",
            "quantity_dispensed",
            *_PROFILE_COLUMNS,
        )
    )
