"""Entry points that run the constraint checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.folders import (
    read_exported_tables,
    read_raw_tables,
    read_stored_tables,
)
from claimloom.validation import delivery, stored


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required values that are missing from the delivery."""
    return delivery.check_not_null(read_raw_tables(spark, data_dir))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered values that violate a domain, range or cross-column rule."""
    return delivery.check_rules(read_raw_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids, and NPIs shared by multiple prescribers."""
    return delivery.check_unique(
        read_raw_tables(spark, data_dir), read_stored_tables(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered claims and events that reference a nonexistent parent record."""
    return delivery.check_foreign_keys(
        read_raw_tables(spark, data_dir), read_stored_tables(spark, data_dir)
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered values that are too long, too large or unparseable for their column."""
    return delivery.check_type_bounds(read_raw_tables(spark, data_dir))


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored rows that violate a constraint. The result is empty for a valid warehouse."""
    return stored.check_warehouse(read_stored_tables(spark, data_dir))


def check_adopted_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations in a warehouse migrated from a system that did not enforce constraints."""
    return stored.check_warehouse(read_exported_tables(spark, data_dir))
