"""Risk models for claim denials and late deliveries.

Both use a time-based train/score split, and only features available before the outcome is known.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.terms import (
    LATE_AFTER_DAYS,
    is_approved,
    is_denied,
    is_pending,
)
from claimloom.models.risk import train_and_score
from claimloom.sources.store import TableStore
from claimloom.sources.tables import Tables

# Maps each categorical feature to its SQL expression. Arrays define feature crosses.
DENIAL_FEATURES = {
    "payer": "payer_id",
    "drug": "drug_id",
    "area": "therapy_area",
    "tier": "formulary_tier",
    "prior_auth": "requires_prior_auth",
    "payer_prior_auth": "array(payer_id, string(requires_prior_auth))",
    "supply": "days_supply",
    "has_diagnosis": "diagnosis_code IS NOT NULL",
    "bill_size": "floor(log2(greatest(billed_amount_usd, 1)))",
}

DELIVERY_FEATURES = {
    "method": "delivery_method",
    "destination": "state",
    "method_destination": "array(delivery_method, state)",
    "weekday": "dayofweek(dispense_date)",
    "method_weekday": "array(delivery_method, string(dayofweek(dispense_date)))",
    "season": "month(dispense_date)",
    "is_new_prescription": "refill_number = 0",
    # Delivery time is measured from the service date, so days elapsed before dispensing matter.
    "days_gone": "least(greatest(datediff(dispense_date, service_date), -1), 8)",
}


def build_denial_examples(tables: Tables) -> DataFrame:
    """Build features for approved, denied and pending claims. ``outcome`` is null if pending."""
    drugs_df = tables.drugs.select(
        "drug_id", "therapy_area", "formulary_tier", "requires_prior_auth"
    )
    return (
        tables.claims.filter(is_approved() | is_denied() | is_pending())
        .join(drugs_df, "drug_id", "left")
        .select(
            "claim_id",
            "service_date",
            F.when(~is_pending(), is_denied()).alias("outcome"),
            *_build_categorical_columns(DENIAL_FEATURES),
        )
    )


def build_delivery_examples(
    tables: Tables, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Build features for all dispensing events. ``outcome`` is null if undelivered."""
    was_late = F.when(
        F.isnotnull("delivery_date"), F.col("days_to_deliver") > late_after_days
    )
    claims_df = tables.claims.select("claim_id", "patient_id", "service_date")
    return (
        tables.dispensing_events.join(claims_df, "claim_id", "left")
        .join(tables.patients.select("patient_id", "state"), "patient_id", "left")
        .select(
            "dispense_id",
            "dispense_date",
            was_late.alias("outcome"),
            *_build_categorical_columns(DELIVERY_FEATURES),
        )
    )


def denial_risk_model(tables: Tables, score_from: date, store: TableStore) -> DataFrame:
    """Train on adjudicated claims with a service date before ``score_from``; score later claims."""
    examples_df = build_denial_examples(tables)
    in_scoring_period = F.col("service_date") >= score_from
    train_df = examples_df.filter(~in_scoring_period)
    scoring_df = examples_df.filter(in_scoring_period)
    scores_df = train_and_score(
        train_df, scoring_df, "claim_id", list(DENIAL_FEATURES), store
    )
    return scores_df.toDF("claim_id", "was_denied", "denial_probability")


def late_delivery_model(
    tables: Tables, score_from: date, store: TableStore
) -> DataFrame:
    """Train on shipments dispensed before ``score_from``; score later shipments."""
    examples_df = build_delivery_examples(tables)
    in_scoring_period = F.col("dispense_date") >= score_from
    train_df = examples_df.filter(~in_scoring_period)
    scoring_df = examples_df.filter(in_scoring_period)
    scores_df = train_and_score(
        train_df, scoring_df, "dispense_id", list(DELIVERY_FEATURES), store
    )
    return scores_df.toDF("dispense_id", "was_late", "late_probability")


def _build_categorical_columns(features: Mapping[str, str]) -> list[Column]:
    """Cast each feature to string, treating null as a separate category."""
    return [
        F.expr(f"coalesce(string({sql}), '?')").alias(name)
        for name, sql in features.items()
    ]
