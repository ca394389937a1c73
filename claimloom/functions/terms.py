"""Business definitions shared across jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.schema import SUPPLY_DAYS, TIMESTAMP

# A delivery is late if it takes more than this many days.
LATE_AFTER_DAYS = 7

# Minimum fills in a therapy area for a patient to count as adherent.
ADHERENT_FILLS = 3

# Fallback for claims with a missing or invalid days supply.
DEFAULT_SUPPLY_DAYS = 30


def is_approved() -> Column:
    return F.expr("claim_status = 'Approved'")


def is_denied() -> Column:
    return F.expr("claim_status = 'Denied'")


def is_pending() -> Column:
    return F.expr("claim_status = 'Pending'")


def if_approved(col_name: str) -> Column:
    """Return the column's value for approved claims, else null, for conditional aggregation."""
    return F.when(is_approved(), F.col(col_name))


def supply_days() -> Column:
    """Return the claim's days supply, or the default if it is missing or invalid."""
    days_supply = F.col("days_supply")
    return F.when(days_supply.isin(*SUPPLY_DAYS), days_supply).otherwise(
        DEFAULT_SUPPLY_DAYS
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal that is independent of the session time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast(TIMESTAMP)
