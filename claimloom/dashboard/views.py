"""The dashboard's denormalized wide views, and the compact *facts* used for aggregation.

In raw data, duplicate keys in a dimension table fan out the matching claims in the wide view, and
the dashboard counts those rows. Materializing them only to aggregate them would be quadratic for
a key that is heavily duplicated on both sides. Facts give the same totals from one row per claim,
weighted by the number of wide rows it represents.

``tables`` always holds the raw tables cast to their storage types; see
:func:`~claimloom.sources.tables.cast_raw_tables`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.dashboard.selection import Selection
from claimloom.functions.measures import TOTAL, total
from claimloom.operators.joins import (
    is_broadcastable,
    salted_left_join,
    lookup_join,
    with_measured_size,
)
from claimloom.operators.reshape import union_all
from claimloom.schema import (
    CLAIMS,
    DISPENSING_EVENTS,
    DRUGS,
    PATIENTS,
    PAYERS,
    PRESCRIBERS,
    ROW_NO,
)
from claimloom.sources.tables import Tables
from claimloom.validation.constraints import find_duplicate_values

_CLAIM_FACT_KEYS = (
    "month",
    "claim_status",
    "denial_reason",
    "brand_name",
    "therapy_area",
    "payer_name",
    "payer_type",
)


def enrich_claims(tables: Tables, to_filter: bool = False) -> DataFrame:
    """Enrich every claim record with drug, patient, payer, prescriber and calendar columns.

    Unmatched claims are kept, with nulls. ``state`` is the patient's and ``state_pr`` the
    prescriber's. Drugs and payers are joined last to avoid shuffling their text columns. With
    ``to_filter`` they are joined first, so filters on them drop claims before any shuffle.
    """
    dimensions = {
        table.key: tables[table].select(ROW_NO, *table.file_columns)
        for table in (DRUGS, PATIENTS, PAYERS, PRESCRIBERS)
    }
    dimensions["prescriber_id"] = dimensions["prescriber_id"].withColumnRenamed(
        "state", "state_pr"
    )
    enriched = tables.claims.select(ROW_NO, *CLAIMS.file_columns)
    lookup_keys = ["drug_id", "payer_id"]
    person_keys = ["prescriber_id", "patient_id"]
    for key in lookup_keys + person_keys if to_filter else person_keys + lookup_keys:
        enriched = salted_left_join(enriched, dimensions[key], key, ROW_NO)
    return enriched.select(
        ROW_NO,
        *CLAIMS.file_columns,
        *(
            name
            for key, df in dimensions.items()
            for name in df.drop(ROW_NO, key).columns
        ),
        F.trunc("service_date", "month").alias("month"),
        F.trunc("service_date", "quarter").alias("quarter"),
        F.year("service_date").alias("year"),
    )


def filter_claims(enriched: DataFrame, selection: Selection) -> DataFrame:
    """Apply all four filters to the wide view. Spark pushes each predicate below the joins."""
    return enriched.filter(
        selection.on_claims() & selection.on_drugs() & selection.on_payers()
    )


def enrich_dispensing(tables: Tables) -> DataFrame:
    """Join each dispensing record to the distinct therapy area and brand pairs of its claim id.

    Events with no matching claim are kept, with nulls.
    """
    events = tables.dispensing_events.select(ROW_NO, *DISPENSING_EVENTS.data_columns)
    return lookup_join(events, _claim_products(tables), ["claim_id"])


def with_copies(rows: DataFrame, file: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name`` with each row's fan-out in a left join with ``file`` on ``key``.

    Only duplicate keys are looked up, so the lookup is normally tiny even if ``file`` is large.
    """
    duplicate_counts = find_duplicate_values(file, key).withColumnRenamed(
        "occurrences", name
    )
    return lookup_join(rows, with_measured_size(duplicate_counts), [key]).fillna(
        {name: 1}
    )


def claim_facts(tables: Tables, selection: Selection) -> DataFrame:
    """Build claim facts, the compact equivalent of the filtered wide view.

    ``row_count`` is the number of wide rows that a fact row represents, and ``billed`` and
    ``paid`` are the amounts summed over those rows.
    """

    def build_lookup(
        file: DataFrame, condition: Column, keys: list[str], name: str
    ) -> DataFrame:
        return file.filter(condition).groupBy(*keys).agg(F.count("*").alias(name))

    drug_columns = ["drug_id", "brand_name", "therapy_area"]
    payer_columns = ["payer_id", "payer_name", "payer_type"]
    drugs = build_lookup(tables.drugs, selection.on_drugs(), drug_columns, "drugs")
    payers = build_lookup(tables.payers, selection.on_payers(), payer_columns, "payers")
    return (
        tables.claims.filter(selection.on_claims())
        .join(drugs, "drug_id")
        .join(payers, "payer_id")
        .transform(with_copies, tables.patients, "patient_id", "patients")
        .transform(with_copies, tables.prescribers, "prescriber_id", "prescribers")
        .withColumn("row_count", F.expr("drugs * payers * patients * prescribers"))
        .withColumn("month", F.trunc("service_date", "month"))
        .selectExpr(
            *_CLAIM_FACT_KEYS,
            "patient_id",
            "row_count",
            f"CAST(billed_amount_usd * row_count AS {TOTAL}) AS billed",
            f"CAST(paid_amount_usd * row_count AS {TOTAL}) AS paid",
        )
    )


def fact_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll claim facts up to a coarser grain."""
    return [
        F.sum("row_count").alias("row_count"),
        total("billed").alias("billed"),
        total("paid").alias("paid"),
    ]


def roll_up(facts: DataFrame) -> DataFrame:
    """Aggregate claim facts across patients into a small table that serves every claims chart."""
    return facts.groupBy(*_CLAIM_FACT_KEYS).agg(*fact_aggregates())


def dispensing_facts(tables: Tables) -> DataFrame:
    """Aggregate the rows of :func:`enrich_dispensing` by delivery method and refill number."""
    fanout = F.col("copies")

    def count_non_null(name: str) -> Column:
        return F.sum(F.when(F.isnotnull(name), fanout).otherwise(0))

    products = _claim_products(tables.replace(claims=_fanout_candidate_claims(tables)))
    return (
        with_copies(tables.dispensing_events, products, "claim_id", "copies")
        .groupBy("delivery_method", "refill_number")
        .agg(
            F.sum(fanout).alias("row_count"),
            count_non_null("dispense_id").alias("identified"),
            count_non_null("days_to_ship").alias("shipped"),
            count_non_null("days_to_deliver").alias("delivered"),
            F.sum(F.col("days_to_ship") * fanout).alias("ship_days"),
            F.sum(F.col("days_to_deliver") * fanout).alias("delivery_days"),
        )
    )


def _products(tables: Tables) -> DataFrame:
    return tables.drugs.select("drug_id", "therapy_area", "brand_name").distinct()


def _fanout_candidate_claims(tables: Tables) -> DataFrame:
    """Return claims with a duplicate id or multi-product drug, or all claims if broadcastable."""
    claims = tables.claims.select("claim_id", "drug_id")
    if is_broadcastable(claims):
        return claims
    return union_all(
        lookup_join(
            claims,
            with_measured_size(find_duplicate_values(df, key)),
            [key],
            "left_semi",
        )
        for key, df in (("claim_id", claims), ("drug_id", _products(tables)))
    )


def _claim_products(tables: Tables) -> DataFrame:
    """Return the distinct therapy area and brand pairs for each claim id."""
    return (
        tables.claims.filter("claim_id IS NOT NULL")
        .join(_products(tables), "drug_id", "left")
        .select("claim_id", "therapy_area", "brand_name")
        .distinct()
    )
