"""Publish the reports and dashboard datasets.

Each is written to ``<out_dir>/current/<name>`` as plain Parquet. A run replaces all previous
outputs together, so readers never see a mix of results from different runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.dashboard import charts, explore, views
from claimloom.dashboard.quality import quality_checks, quality_score
from claimloom.dashboard.selection import Selection
from claimloom.functions.measures import sum_or_zero
from claimloom.operators.reshape import union_all
from claimloom.reports import dispensing, quality, spend
from claimloom.schema import DELIVERED_TABLES, Table
from claimloom.session import create_literal_df, run_concurrently
from claimloom.sources.csv_files import read_typed_csv
from claimloom.sources.published import publish
from claimloom.sources.scratch import Workspace, materialize
from claimloom.sources.tables import Tables
from claimloom.sources.warehouse import Warehouse

# Report name -> (report function, count column summed for its control total).
REPORTS = {
    "executive_summary": (spend.executive_summary, "total_claims"),
    "therapy_monthly_trend": (spend.therapy_monthly_trend, "claim_count"),
    "top_drugs": (spend.top_drugs, "total_claims"),
    "denial_breakdown": (spend.denial_breakdown, "denial_count"),
    "payer_mix": (spend.payer_mix, "total_claims"),
    "dispensing_performance": (dispensing.dispensing_performance, "dispense_count"),
    "refill_adherence": (dispensing.refill_adherence, "patient_count"),
    "top_prescribers": (spend.top_prescribers, "total_claims"),
    "claims_by_state": (spend.claims_by_state, "total_claims"),
    "quarterly_trend": (spend.quarterly_trend, "total_claims"),
    "warehouse_quality": (quality.warehouse_quality, "issue_count"),
}
# Reports that share a single scan of the claims table.
_SHARED_TOTALS_REPORTS = (
    "executive_summary",
    "therapy_monthly_trend",
    "top_drugs",
    "quarterly_trend",
)


def publish_reports(spark: SparkSession, warehouse_dir: str, out_dir: str) -> DataFrame:
    """Write the eleven reports from a consistent snapshot of the warehouse.

    Returns each report's ``row_count`` and ``control_total``, computed from the written output.
    """
    tables = Warehouse(spark, warehouse_dir).tables()
    with Workspace(spark, "reports") as workspace:
        shared_totals = workspace.keep(spend.compute_shared_totals(tables.claims))
        reports = {
            name: (
                build_report(tables, shared=shared_totals)
                if name in _SHARED_TOTALS_REPORTS
                else build_report(tables)
            )
            for name, (build_report, _) in REPORTS.items()
        }
        published = publish(spark, out_dir, reports)

    names_df = create_literal_df(spark, zip(REPORTS), "report_name string")
    counts = union_all(
        published[name].selectExpr(
            f"'{name}' AS report_name", f"{count_col} AS counted"
        )
        for name, (_, count_col) in REPORTS.items()
    )
    return (
        counts.unionByName(names_df, allowMissingColumns=True)
        .groupBy("report_name")
        .agg(
            F.count("counted").alias("row_count"),
            sum_or_zero("counted").alias("control_total"),
        )
    )


def refresh_dashboard(
    spark: SparkSession, input_dir: str, selection: Selection, out_dir: str
) -> DataFrame:
    """Write the nineteen dashboard datasets from the six raw CSV files.

    Returns each dataset's written ``row_count`` and whether it was filtered by ``selection``.
    """
    csv_tables = read_typed_csv(spark, input_dir)

    def materialize_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, materialize(csv_tables[table], table.raw_name)

    tables = Tables.of(
        **dict(run_concurrently(spark, materialize_table, DELIVERED_TABLES))
    )
    filtered, unfiltered = build_dashboard_datasets(tables, selection)
    datasets = publish(spark, out_dir, filtered | unfiltered)

    names_df = create_literal_df(
        spark,
        ((name, name in filtered) for name in datasets),
        "dataset_name string, is_filtered boolean",
    )
    published_rows = union_all(
        datasets[n].select(F.lit(n).alias("dataset_name")) for n in datasets
    )
    counts = published_rows.groupBy("dataset_name").agg(F.count("*").alias("row_count"))
    return names_df.join(counts, "dataset_name", "left").fillna({"row_count": 0})


def build_dashboard_datasets(
    tables: Tables, selection: Selection
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the filtered and unfiltered dashboard datasets, each keyed by name.

    Fifteen of them derive from three small aggregates, which are materialized once here.
    """
    claims, events, checks = run_concurrently(
        tables.claims.sparkSession,
        lambda df: materialize(df, "dashboard"),
        [
            views.roll_up(views.claim_facts(tables, selection)),
            views.dispensing_facts(tables),
            quality_checks(tables),
        ],
    )
    filtered = {
        "filter_claims": views.filter_claims(
            views.enrich_claims(tables, True), selection
        ),
        "kpi_cards": charts.kpi_cards(claims),
        "monthly_status_volume": charts.monthly_status_volume(claims),
        "monthly_therapy_spend": charts.monthly_therapy_spend(claims),
        "quarterly_billed_paid": charts.quarterly_billed_paid(claims),
        "top_brands_by_paid": charts.top_brands_by_paid(claims),
        "brand_denial_rate": charts.brand_denial_rate(claims),
        "denial_reason_mix": charts.denial_reason_mix(claims),
        "therapy_mix": charts.therapy_mix(claims),
        "payer_spend": charts.payer_spend(claims),
        "payer_denial_rate": charts.payer_denial_rate(claims),
        "insurance_mix": explore.insurance_mix(tables, selection),
        "claims_sample": explore.claims_sample(tables, selection),
    }
    unfiltered = {
        "filter_options": explore.filter_options(tables),
        "delivery_times": charts.delivery_times(events),
        "delivery_method_mix": charts.delivery_method_mix(events),
        "refill_histogram": charts.refill_histogram(events),
        "quality_checks": checks,
        "quality_score": quality_score(checks),
    }
    return filtered, unfiltered
