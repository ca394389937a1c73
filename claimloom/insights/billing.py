"""Billing audits: duplicate claims and reconciliation of claims with dispensing events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.terms import is_approved
from claimloom.operators.joins import lookup_join, with_measured_size
from claimloom.sources.tables import Tables


def duplicate_billing(tables: Tables) -> DataFrame:
    """Return approved claims that duplicate an earlier one's patient, drug and service date.

    The original is the claim with the earliest ``created_at`` (nulls last), then the lowest id.
    """
    fill_keys = ["patient_id", "drug_id", "service_date"]
    approved = tables.claims.filter(is_approved())
    sort_key = F.struct(F.isnull("created_at"), "created_at", "claim_id")
    duplicate_fills = with_measured_size(
        approved.groupBy(*fill_keys)
        .agg(
            F.min(sort_key)["claim_id"].alias("original_claim_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    claims = approved.select("claim_id", *fill_keys, "paid_amount_usd")
    return lookup_join(claims, duplicate_fills, fill_keys, "inner").filter(
        "claim_id <> original_claim_id"
    )


def claim_dispense_mismatches(tables: Tables) -> DataFrame:
    """Reconcile claims with dispensing events and return the mismatched claim ids.

    ``finding`` is ``approved_not_dispensed``, ``dispensed_not_approved`` or, for an id that appears
    only in dispensing events, ``unknown_claim``.
    """
    events = tables.dispensing_events.groupBy("claim_id").agg(
        F.count("*").alias("event_count"),
        F.min("dispense_date").alias("first_dispense_date"),
    )
    is_dispensed = F.col("event_count") > 0
    finding = (
        F.when(F.isnull("claim_status"), "unknown_claim")
        .when(is_approved() & ~is_dispensed, "approved_not_dispensed")
        .when(~is_approved() & is_dispensed, "dispensed_not_approved")
    )
    return (
        tables.claims.join(events, "claim_id", "full")
        .fillna({"event_count": 0})
        .select(
            "claim_id",
            finding.alias("finding"),
            "claim_status",
            "billed_amount_usd",
            "event_count",
            "first_dispense_date",
        )
        .filter("finding IS NOT NULL")
    )
