"""Registry of named queries that run on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from claimloom.audit import queries as audit
from claimloom.cleaning import previews
from claimloom.cleaning import queries as cleaning
from claimloom.dashboard import queries as dashboard
from claimloom.insights import queries as insights
from claimloom.models import queries as models
from claimloom.plans import queries as plans
from claimloom.reports import queries as reports
from claimloom.validation import queries as validation

Query = Callable[[SparkSession, str], DataFrame]


def queries_of(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = queries_of(
    reports, dashboard, cleaning, previews, validation, plans, audit, insights, models
)
