"""Load a single source file into its warehouse table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimloom.cleaning.cleaners import (
    RAW,
    STANDARD_COLD_CHAIN_BRANDS,
    deduplicate_records,
)
from claimloom.functions.terms import timestamp_ntz_literal
from claimloom.functions.values import ISO_DATE
from claimloom.operators.cleaning import REJECTION_COLUMN, count_rejects
from claimloom.plans.changes import Stamp, prepare_upsert
from claimloom.schema import ROW_NO, Table
from claimloom.sources import csv_files
from claimloom.sources.csv_files import MALFORMED_COLUMN, get_malformed_records
from claimloom.sources.scratch import materialize_with_metrics, short_lived_scratch
from claimloom.sources.store import Snapshot, TableStore
from claimloom.sources.tables import Tables
from claimloom.sources.warehouse import Warehouse
from claimloom.validation.gate import (
    BAD_DATES_COLUMN,
    FAULTS_COLUMN,
    cascade_unique_violations,
    has_large_parent,
    is_invalid,
    validate_records,
)

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

# Table for CSV records that could not be parsed into columns.
MALFORMED_RECORDS = "malformed_records"


@dataclass(frozen=True)
class LoadPolicy:
    """Validation and error-handling options for a load.

    Attributes:
        quarantine: Quarantine invalid rows and load the rest. Otherwise any constraint violation,
            malformed record, or unparseable service or enrollment date fails the whole file.
        cold_chain_brands: Brands that require refrigerated shipping.
        date_formats: Date format overrides by table name, for files not using ``YYYY-MM-DD``.
    """

    quarantine: bool = False
    cold_chain_brands: Sequence[str] = STANDARD_COLD_CHAIN_BRANDS
    date_formats: Mapping[str, str] = field(default_factory=dict)


@dataclass
class LoadResult:
    """Load status and metrics. Each row read is malformed, duplicate, rejected or cleaned."""

    table_name: str
    status: str
    rows_read: int = 0
    rows_repeated: int = 0
    rows_rejected: int = 0
    rows_cleaned: int = 0
    rows_faulty: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_stored: int = 0
    unreadable_dates: int = 0
    rows_malformed: int = 0
    failure: str | None = None
    issues: dict[str, int] = field(default_factory=dict)


def get_quarantine_table_name(table: Table) -> str:
    """Return the name of the table that accumulates rejected and invalid records across loads."""
    return f"quarantine_{table.name}"


def load_table(
    warehouse: Warehouse,
    table: Table,
    raw_df: DataFrame,
    stamp: Stamp,
    policy: LoadPolicy = LoadPolicy(),
    parent_tables: Tables | None = None,
) -> LoadResult:
    """Clean, validate and atomically upsert one file.

    The table, its audit entries and its quarantined records are committed together. If the load
    fails, only the quarantined records are written, for diagnosis. Foreign keys are checked against
    ``parent_tables``, which defaults to the warehouse's own tables.
    """
    parent_tables = parent_tables or warehouse.tables()
    result, snapshots = prepare_load(
        warehouse, table, raw_df, stamp, policy, parent_tables
    )
    warehouse.commit(snapshots)
    return result


def prepare_load(
    warehouse: Warehouse,
    table: Table,
    raw_df: DataFrame,
    stamp: Stamp,
    policy: LoadPolicy,
    parent_tables: Tables,
) -> tuple[LoadResult, dict[str, Snapshot]]:
    """Stage a load (see :func:`load_table`) and return its result and the snapshots to commit."""
    with short_lived_scratch(warehouse.spark):
        quarantine_changes, rows_malformed = [], 0
        if MALFORMED_COLUMN in raw_df.columns:
            # Materialize so that the steps below do not re-parse the CSV on every read.
            raw_df, (rows_malformed,) = materialize_with_metrics(
                raw_df, "parsed", F.count(MALFORMED_COLUMN).alias("malformed")
            )
            malformed_df = get_malformed_records(raw_df).withColumns(
                {
                    "table_name": F.lit(table.name),
                    "loaded_at": timestamp_ntz_literal(stamp.at),
                }
            )
            if rows_malformed:
                quarantine_changes.append(
                    warehouse.appending(MALFORMED_RECORDS, malformed_df)
                )
                raw_df = raw_df.filter(F.isnull(MALFORMED_COLUMN))

        staged_df, metrics = _stage_records(raw_df, table, policy, parent_tables)
        result = _build_load_result(staged_df, metrics, table, policy, rows_malformed)
        if result.rows_rejected or result.rows_faulty:
            invalid_df = build_quarantine_records(staged_df, stamp)
            quarantine_changes.append(
                warehouse.appending(get_quarantine_table_name(table), invalid_df)
            )

        rows_valid = result.rows_cleaned - result.rows_faulty
        result.rows_stored = rows_before = warehouse.count(table.name)
        if result.status == FAILED or not rows_valid:
            return result, warehouse.write(*quarantine_changes)
        valid_df = staged_df.filter(~is_invalid())
        merge = prepare_upsert(
            warehouse, table, valid_df, stamp, *quarantine_changes, rows_sent=rows_valid
        )
        if merge.rows_inserted is None:
            result.rows_stored = warehouse.scan(merge.snapshots[table.name]).count()
        else:
            result.rows_stored += merge.rows_inserted
        result.rows_inserted = result.rows_stored - rows_before
        result.rows_updated = rows_valid - result.rows_inserted
        return result, merge.snapshots


def quarantine_malformed_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Parse a CSV file and write its malformed records to ``out_dir``.

    Returns every record with its ``position``, its ``problem`` if malformed, and its columns.
    """
    records = csv_files.normalize_null_markers(csv_files.parse_csv(spark, path))
    TableStore(spark, out_dir).save(MALFORMED_RECORDS, get_malformed_records(records))
    columns = records.drop(ROW_NO, MALFORMED_COLUMN).columns
    return csv_files.number_records(records).select(
        "position", f"{MALFORMED_COLUMN}.problem", *columns
    )


def build_quarantine_records(validated_df: DataFrame, stamp: Stamp) -> DataFrame:
    """Return invalid records with failure reasons and raw values, to be fixed and resubmitted."""
    return validated_df.filter(is_invalid()).select(
        timestamp_ntz_literal(stamp.at).alias("loaded_at"),
        F.col(ROW_NO).cast("string"),
        F.expr(f"IF({REJECTION_COLUMN} IS NULL, 'faulty', 'rejected')").alias(
            "verdict"
        ),
        F.split(
            F.concat_ws("; ", REJECTION_COLUMN, FAULTS_COLUMN, BAD_DATES_COLUMN), "; "
        ).alias("reasons"),
        f"{RAW}.*",
    )


def _stage_records(
    raw_df: DataFrame, table: Table, policy: LoadPolicy, parent_tables: Tables
) -> tuple[DataFrame, Row]:
    """Validate the first record per id once, collecting metrics while materializing the result."""
    reusable = has_large_parent(table, parent_tables)
    deduplicated_df = deduplicate_records(raw_df, table, "copies", reusable)
    date_format = policy.date_formats.get(table.name, ISO_DATE)
    validated_df = validate_records(
        deduplicated_df,
        table,
        parent_tables,
        policy.cold_chain_brands,
        date_format,
        reusable,
    )
    unique_fields = [
        column for column in table.fields if column.unique and policy.quarantine
    ]
    if not unique_fields:
        # Stage raw values and row numbers only for the records that will be quarantined.
        validated_df = validated_df.withColumns(
            {n: F.when(is_invalid(), F.col(n)) for n in (RAW, ROW_NO)}
        )
    metric_exprs = (
        F.count("*").alias("ids"),
        F.zeroifnull(F.sum("copies")).alias("records"),
        F.count(REJECTION_COLUMN).alias("rejected"),
        F.collect_set(REJECTION_COLUMN).alias("rules"),
        F.count(FAULTS_COLUMN).alias("faulty"),
        F.count(BAD_DATES_COLUMN).alias("bad_dates"),
    )
    staged_df, metrics = materialize_with_metrics(validated_df, "staged", *metric_exprs)
    if not unique_fields:
        return staged_df, metrics
    for unique_field in unique_fields:
        staged_df = cascade_unique_violations(
            staged_df, table, unique_field, parent_tables
        )
    return staged_df, staged_df.agg(*metric_exprs).first()


def _build_load_result(
    staged_df: DataFrame,
    metrics: Row,
    table: Table,
    policy: LoadPolicy,
    rows_malformed: int,
) -> LoadResult:
    """Build the load result from the validation metrics and determine whether the load fails.

    The staged records are rescanned only to split the reject count across multiple cleaning rules.
    """
    if len(metrics.rules) > 1:
        issues = dict(count_rejects(staged_df).collect())
    else:
        issues = dict.fromkeys(metrics.rules, metrics.rejected)
    result = LoadResult(
        table.name,
        LOADED,
        rows_read=rows_malformed + metrics.records,
        rows_repeated=metrics.records - metrics.ids,
        rows_rejected=metrics.rejected,
        rows_cleaned=metrics.ids - metrics.rejected,
        rows_faulty=metrics.faulty,
        unreadable_dates=metrics.bad_dates,
        rows_malformed=rows_malformed,
        issues=issues,
    )
    if not policy.quarantine and (
        result.rows_faulty or result.unreadable_dates or rows_malformed
    ):
        result.status = FAILED
        result.failure = (
            f"{result.rows_faulty} faulty rows and {result.unreadable_dates} unreadable dates "
            f"(see {get_quarantine_table_name(table)}), "
            f"and {rows_malformed} malformed records (see {MALFORMED_RECORDS})"
        )
    return result
