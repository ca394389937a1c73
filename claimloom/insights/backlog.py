"""Backlog analyses: aging of pending claims and claim submission lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import TOTAL, percentage, total
from claimloom.functions.terms import is_pending
from claimloom.sources.tables import Tables


def pending_claim_aging(
    tables: Tables, bucket_starts: Sequence[int] = (31, 61, 91, 181)
) -> DataFrame:
    """Aggregate pending claim counts and billed amounts by payer and aging bucket.

    Age is measured from the service date to the latest service date of any claim. ``min_age_days``
    is the bucket's lower bound: 0 or one of ``bucket_starts``.
    """
    as_of_date = tables.claims.agg(F.max("service_date")).scalar()
    age = F.col("age_days")
    age_bucket = F.greatest(
        F.lit(0), *(F.when(age >= start, start) for start in bucket_starts)
    )
    payer_backlog = F.sum("billed_usd").over(Window.partitionBy("payer_id"))
    return (
        tables.claims.filter(is_pending())
        .withColumn("age_days", F.datediff(as_of_date, "service_date"))
        .groupBy("payer_id", age_bucket.alias("min_age_days"))
        .agg(
            F.count("*").alias("pending_claims"),
            total("billed_amount_usd").alias("billed_usd"),
            F.max(age).alias("oldest_days"),
        )
        .withColumn("share_of_payer_pct", percentage("billed_usd", payer_backlog))
    )


def claim_lag_triangle(tables: Tables) -> DataFrame:
    """Aggregate claim counts and spend by service month and months of lag until claim creation.

    ``completion_pct`` is cumulative spend at each lag as a percentage of the month's spend to date.
    Older months indicate how much spend is still outstanding for recent ones. Claims with a null
    ``created_at`` are excluded.
    """
    month_window = Window.partitionBy("service_month")
    cumulative_window = month_window.orderBy("lag_months")
    lag = F.months_between(
        F.trunc(F.col("created_at").cast("date"), "month"), "service_month"
    )
    return (
        tables.claims.filter("created_at IS NOT NULL")
        .withColumn("service_month", F.trunc("service_date", "month"))
        .groupBy("service_month", lag.cast("int").alias("lag_months"))
        .agg(
            F.count("*").alias("claim_count"),
            total("paid_amount_usd").alias("paid_usd"),
        )
        .withColumn(
            "paid_so_far_usd", F.sum("paid_usd").over(cumulative_window).cast(TOTAL)
        )
        .withColumn(
            "completion_pct",
            percentage("paid_so_far_usd", F.sum("paid_usd").over(month_window)),
        )
    )
