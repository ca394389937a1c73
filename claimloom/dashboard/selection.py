"""The dashboard's four filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options for the status filter. Reversed claims are included only if explicitly requested.
OFFERED_STATUSES = ("Approved", "Denied", "Pending")


@dataclass(frozen=True)
class Selection:
    """The selected values for each filter. An empty list matches no rows.

    ``None`` selects all available options, which is not the same as no filter: claims without a
    therapy area or a payer type are still excluded.
    """

    years: Sequence[int] | None = None
    therapy_areas: Sequence[str] | None = None
    payer_types: Sequence[str] | None = None
    statuses: Sequence[str] | None = None

    def on_claims(self) -> Column:
        statuses = OFFERED_STATUSES if self.statuses is None else self.statuses
        cond = F.col("claim_status").isin(*statuses)
        return (
            cond
            if self.years is None
            else cond & F.year("service_date").isin(*self.years)
        )

    def on_drugs(self) -> Column:
        return _facet_predicate("therapy_area", self.therapy_areas)

    def on_payers(self) -> Column:
        return _facet_predicate("payer_type", self.payer_types)


def _facet_predicate(col_name: str, values: Sequence[str] | None) -> Column:
    return F.isnotnull(col_name) if values is None else F.col(col_name).isin(*values)
