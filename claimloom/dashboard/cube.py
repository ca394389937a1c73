"""Precomputed KPIs for every single-value combination of the four filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.dashboard.views import fact_aggregates
from claimloom.functions.measures import total_or_zero

# Each filter's bit in the ``rolled_up`` bitmask, set when the row covers all of its values.
FACET_BITS = {"year": 8, "therapy_area": 4, "payer_type": 2, "claim_status": 1}


def filter_totals(facts: DataFrame) -> DataFrame:
    """Compute row counts, exact distinct patients and amounts for one or all values per filter.

    A plain ``cube`` with a distinct count would shuffle sixteen copies of every patient. Instead,
    for each of the sixteen grouping sets, a patient is counted in only one of the *cells* (full
    combinations of the four filter values) that roll up into a group. This makes patient counts
    additive, so only the small table of cells is replicated sixteen times.
    """
    grouping_masks = range(sum(FACET_BITS.values()) + 1)
    # Two cells fall in the same group if the mask covers every filter in which they differ.
    patient_counts_sql = ", ".join(
        f"count_if(is_known AND NOT exists(differences, bits -> (bits | {mask}) = {mask}))"
        for mask in grouping_masks
    )
    facet_columns = [
        F.expr(f"IF((rolled_up & {bit}) = 0, {facet}, NULL)").alias(facet)
        for facet, bit in FACET_BITS.items()
    ]
    return (
        _patient_cells(facts)
        .groupBy(*FACET_BITS)
        .agg(
            *fact_aggregates(), F.expr(f"array({patient_counts_sql})").alias("credited")
        )
        .selectExpr("*", "posexplode(credited) AS (rolled_up, patients)")
        .groupBy("rolled_up", *facet_columns)
        .agg(
            F.sum("row_count").alias("total"),
            F.sum("patients").alias("unique_patients"),
            total_or_zero("billed").alias("total_billed"),
            total_or_zero("paid").alias("total_paid"),
        )
    )


def _patient_cells(facts: DataFrame) -> DataFrame:
    """Return one row per patient and cell, with diff bitmasks against the patient's earlier cells.

    The array collected per patient is bounded by the number of filter combinations.
    """
    diff_mask_sql = " + ".join(
        f"IF(earlier.{facet} <=> cell.{facet}, 0, {bit})"
        for facet, bit in FACET_BITS.items()
    )
    return (
        facts.withColumn("year", F.year("month"))
        .groupBy("patient_id", *FACET_BITS)
        .agg(*fact_aggregates())
        .groupBy("patient_id")
        .agg(
            F.collect_list(F.struct(*FACET_BITS, "row_count", "billed", "paid")).alias(
                "cells"
            )
        )
        # Sort for determinism, so a retried task counts the patient in the same cells.
        .withColumn("cells", F.sort_array("cells"))
        .selectExpr("*", "posexplode(cells) AS (place, cell)")
        .selectExpr(
            "cell.*",
            "patient_id IS NOT NULL AS is_known",
            f"transform(slice(cells, 1, place), earlier -> {diff_mask_sql}) AS differences",
        )
    )
