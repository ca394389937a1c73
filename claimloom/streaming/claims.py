"""Streaming jobs for claim records and claim changes.

Each ``start_*`` function starts a query that writes to the store at ``root``; see
:func:`~claimloom.streaming.runner.start_stream` for ``root`` and ``every``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.audit.history import claim_entries
from claimloom.cleaning.cleaners import RAW, standardize_and_validate
from claimloom.functions.images import read_image
from claimloom.functions.measures import total_or_zero
from claimloom.functions.terms import is_approved
from claimloom.operators.cleaning import REJECTION_COLUMN, dedup_first
from claimloom.reports.spend import (
    aggregate_by_therapy_area,
    compute_monthly_drug_totals,
)
from claimloom.schema import CLAIMS, ROW_NO
from claimloom.sources.scratch import COMPACT_CODEC, materialize
from claimloom.sources.store import Snapshot, TableStore
from claimloom.sources.tables import Tables
from claimloom.streaming.runner import start_aggregate_stream, start_stream

CURRENT_CLAIMS = "current_claims"
REJECTED_RECORDS = "rejected_records"
THERAPY_MONTHLY_TREND = "therapy_monthly_trend"
PAID_LEDGER = "paid_ledger"


def start_claim_upserts(
    records: DataFrame,
    root: str,
    seed_snapshot: Snapshot | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert raw claim records into ``current_claims`` and log rejects to ``rejected_records``.

    Each record is treated as a separate load, so each claim keeps the accepted record with the
    highest ``row_no``, regardless of arrival order. That number is stored as ``source_row_no``.
    Values are converted as in a file load, but no constraints are checked.

    ``seed_snapshot`` provides the initial claims for a new table and is never modified. Each
    micro-batch reads and rewrites only the partitions that contain its claims.
    """

    def validate_and_split(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        reason = F.when(F.isnull("claim_id"), "claims: missing claim_id").otherwise(
            F.col(REJECTION_COLUMN)
        )
        validated_df = standardize_and_validate(batch_df, CLAIMS).withColumn(
            "reason", reason
        )
        accepted_df = validated_df.filter("reason IS NULL").selectExpr(
            *CLAIMS.data_columns, f"{ROW_NO} AS source_row_no"
        )
        return accepted_df, validated_df.filter("reason IS NOT NULL").select(
            ROW_NO, "reason", f"{RAW}.*"
        )

    def process_batch(batch_df: DataFrame, store: TableStore) -> dict[str, Snapshot]:
        accepted_df, rejected_df = validate_and_split(batch_df)
        accepted_df = materialize(accepted_df, "accepted", COMPACT_CODEC)
        key_lookup = store.locate(CURRENT_CLAIMS, accepted_df.select("claim_id"))
        latest_df = dedup_first(
            key_lookup.rows.unionByName(accepted_df),
            ["claim_id"],
            F.desc_nulls_last("source_row_no"),
        )
        return store.write(
            key_lookup.replaced_by(latest_df, CLAIMS.sort_by),
            store.appending(REJECTED_RECORDS, rejected_df),
        )

    claims_snapshot, rejected_snapshot = map(Snapshot.like, validate_and_split(records))
    claims_snapshot = replace(seed_snapshot or claims_snapshot, ddl=claims_snapshot.ddl)
    initial_snapshots = {
        CURRENT_CLAIMS: claims_snapshot,
        REJECTED_RECORDS: rejected_snapshot,
    }
    return start_stream(records, root, initial_snapshots, process_batch, every)


def start_therapy_monthly_trend(
    claims: DataFrame,
    get_lookups: Callable[[], Tables],
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``therapy_monthly_trend``. Late-arriving claims count in their service month.

    State is keyed by drug, and therapy areas are read from ``get_lookups`` for every micro-batch.
    A claim that arrives before its drug is therefore not dropped, and reclassifying a drug moves
    its historical totals to the new therapy area.
    """

    def build_report(drug_totals_df: DataFrame) -> DataFrame:
        return aggregate_by_therapy_area(drug_totals_df, get_lookups().drugs)

    return start_aggregate_stream(
        compute_monthly_drug_totals(claims),
        root,
        THERAPY_MONTHLY_TREND,
        every,
        build_report,
    )


def start_paid_ledger(
    audit_log: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Update :func:`paid_ledger` incrementally as audit entries arrive."""
    return start_aggregate_stream(paid_ledger(audit_log), root, PAID_LEDGER, every)


def paid_ledger(audit_log: DataFrame) -> DataFrame:
    """Aggregate net changes by change date and payer from a batch or streaming audit log.

    Each change subtracts its before image and adds its after image, so corrections, reversals,
    deletions and moves between payers need no special handling.
    """
    fields = [
        CLAIMS.field(name) for name in ("payer_id", "claim_status", "paid_amount_usd")
    ]
    sign = F.col("sign")
    return (
        claim_entries(audit_log)
        .selectExpr(
            "date(changed_at) AS change_date",
            """stack(2,
                1, new_values, action IN ('INSERT', 'UPDATE'),
                -1, old_values, action IN ('UPDATE', 'DELETE')
            ) AS (sign, image, is_posted)""",
        )
        .filter("is_posted")
        .transform(read_image, "image", "claim", fields)
        .select("change_date", sign, "claim.*")
        .groupBy("change_date", "payer_id")
        .agg(
            F.count("*").alias("postings"),
            F.sum(sign).alias("net_claims"),
            F.sum(F.when(is_approved(), sign).otherwise(0)).alias("net_approved"),
            total_or_zero(sign * F.col("paid_amount_usd")).alias("net_paid_usd"),
        )
    )
