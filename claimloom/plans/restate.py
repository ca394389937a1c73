"""Quarterly claim totals, maintained incrementally with each load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.cleaning.cleaners import clean_claims
from claimloom.functions.measures import TOTAL, total_or_zero
from claimloom.operators.merge import BEFORE_COLUMN
from claimloom.plans.changes import Stamp, prepare_upsert
from claimloom.schema import CLAIMS
from claimloom.sources.scratch import COMPACT_CODEC, materialize
from claimloom.sources.store import Change
from claimloom.sources.warehouse import Warehouse

QUARTERLY_TOTALS = "quarterly_totals"

_QUARTER_KEYS = ["year", "quarter"]


def quarterly_totals(claims: DataFrame) -> DataFrame:
    """Return the ``claims`` count and ``paid`` total per service year and quarter."""
    return _sum_by_quarter(_by_quarter(claims.withColumn("sign", F.lit(1))))


def load_and_restate_quarters(
    warehouse: Warehouse, raw_claims: DataFrame, stamp: Stamp
) -> DataFrame:
    """Upsert a claims file and return each quarter's totals before and after the load.

    Late-arriving and corrected claims restate past quarters. The stored totals are updated
    incrementally, by subtracting each merged claim from its old quarter and adding it to its new
    one, and are committed with the claims. They are fully recomputed only if they are missing or
    another job has modified the claims.
    """
    totals_snapshot = warehouse.snapshots.get(QUARTERLY_TOTALS)
    if (
        totals_snapshot is None
        or totals_snapshot.version < warehouse.snapshots[CLAIMS.name].version
    ):
        warehouse.save(QUARTERLY_TOTALS, quarterly_totals(warehouse.read(CLAIMS.name)))
    totals_before = warehouse.read(QUARTERLY_TOTALS)

    batch = materialize(clean_claims(raw_claims), "batch", COMPACT_CODEC)
    merge = prepare_upsert(warehouse, CLAIMS, batch, stamp)
    deltas = merge.changed.selectExpr(f"""stack(2,
            1, service_date, paid_amount_usd,
            -1, {BEFORE_COLUMN}.service_date, {BEFORE_COLUMN}.paid_amount_usd
        ) AS (sign, service_date, paid_amount_usd)""")
    restated = _sum_by_quarter(totals_before.unionByName(_by_quarter(deltas))).filter(
        "claims > 0"
    )
    warehouse.commit(
        merge.snapshots | warehouse.write(Change(QUARTERLY_TOTALS, restated))
    )

    totals_after = warehouse.read(QUARTERLY_TOTALS)
    return (
        totals_before.toDF("year", "quarter", "claims_before", "paid_before")
        .join(
            totals_after.toDF("year", "quarter", "claims_after", "paid_after"),
            _QUARTER_KEYS,
            "full",
        )
        .fillna(0)
        .select(
            *_QUARTER_KEYS, "claims_before", "claims_after", "paid_before", "paid_after"
        )
        .withColumn(
            "paid_change", (F.col("paid_after") - F.col("paid_before")).cast(TOTAL)
        )
    )


def _by_quarter(signed_claims: DataFrame) -> DataFrame:
    return signed_claims.filter("service_date IS NOT NULL").selectExpr(
        "year(service_date) AS year",
        "quarter(service_date) AS quarter",
        "sign AS claims",
        "IF(sign > 0, paid_amount_usd, -paid_amount_usd) AS paid",
    )


def _sum_by_quarter(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*_QUARTER_KEYS).agg(
        F.sum("claims").alias("claims"), total_or_zero("paid").alias("paid")
    )
