"""Cleaning diagnostics for the run report and for feedback to the file's sender."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.cleaning import cleaners
from claimloom.cleaning.cleaners import (
    RAW,
    deduplicate_records,
    standardize_and_validate,
)
from claimloom.functions.terms import is_denied
from claimloom.functions.values import (
    ISO_DATE,
    is_number_sql,
    null_if_missing,
    parse_date,
    parse_number,
)
from claimloom.operators import cleaning as steps
from claimloom.operators.joins import lookup_join, with_measured_size
from claimloom.operators.reshape import Finding, explode_findings, union_all
from claimloom.schema import (
    CLAIMS,
    DATE,
    DISPENSING_EVENTS,
    DRUGS,
    PATIENTS,
    PAYERS,
    ROW_NO,
    SMALLINT,
    SUPPLY_DAYS,
    Table,
)
from claimloom.sources.tables import Tables


def issue_report(raw_tables: Tables) -> DataFrame:
    """Count rejected records per cleaning rule. Each record counts under its first failed rule."""
    labels = union_all(
        standardize_and_validate(
            deduplicate_records(raw_tables[table], table), table
        ).select(steps.REJECTION_COLUMN)
        for table in (PAYERS, DRUGS, PATIENTS, CLAIMS)
    )
    return steps.count_rejects(labels)


def claim_status_profile(claims: DataFrame) -> DataFrame:
    """Count claims per status, ordered by descending count."""
    return (
        claims.groupBy("claim_status")
        .agg(F.count("*").alias("claim_count"))
        .orderBy(F.desc("claim_count"), "claim_status")
    )


def unreadable_dates(
    raw_df: DataFrame, table: Table, date_format: str = ISO_DATE
) -> DataFrame:
    """Find dates that would fail a regular load of the claims or patient file.

    Reports unparseable service and enrollment dates on the first record per id, even if cleaning
    rejects that record for another reason. These dates are rare, so only ids with at least one
    unparseable date are deduplicated.
    """
    (date_column,) = (field.name for field in table.fields if field.strict)
    records = raw_df.transform(steps.normalize_headers).transform(
        steps.normalize_nulls, [table.key, date_column]
    )
    is_unparseable = (
        F.isnotnull(date_column) & parse_date(date_column, date_format).isNull()
    )
    candidate_ids = with_measured_size(
        records.filter(is_unparseable).select(table.key).distinct()
    )
    if candidate_ids.isEmpty():
        records = records.limit(0)
    first_records = lookup_join(
        records, candidate_ids, [table.key], "left_semi"
    ).transform(steps.dedup_first, [table.key], ROW_NO)
    finding = Finding(date_column, "true", {"raw_value": date_column})
    return build_findings_report(first_records.filter(is_unparseable), table, [finding])


def read_sender_dates(raw_tables: Tables, date_formats: Mapping[str, str]) -> DataFrame:
    """Return the raw and parsed value of every date, using each file's format (ISO by default).

    ``outcome`` is ``read``, ``missing`` or ``unreadable``. There is no fallback format, since that
    could silently swap day and month.
    """

    def parse_table_dates(table: Table) -> DataFrame:
        date_columns = [field.name for field in table.file_fields if field.type == DATE]
        return (
            raw_tables[table]
            .unpivot(ROW_NO, date_columns, "column_name", "sent")
            .select(
                F.lit(table.raw_name).alias("table_name"),
                ROW_NO,
                "column_name",
                null_if_missing("sent").alias("date_text"),
                parse_date("sent", date_formats.get(table.name, ISO_DATE)).alias(
                    "date_value"
                ),
            )
        )

    outcome = F.when(F.isnull("date_text"), "missing").when(
        F.isnull("date_value"), "unreadable"
    )
    dates = union_all(map(parse_table_dates, (PATIENTS, CLAIMS, DISPENSING_EVENTS)))
    return dates.withColumn("outcome", outcome.otherwise("read"))


def build_findings_report(
    records: DataFrame, table: Table, findings: Iterable[Finding]
) -> DataFrame:
    """Return one row per finding with the source table name, row number and record id."""
    id_exprs = [
        f"'{table.raw_name}' AS table_name",
        ROW_NO,
        f"{table.key} AS record_id",
    ]
    return explode_findings(records, id_exprs, findings)


def dropped_claim_rows(raw_claims: DataFrame) -> DataFrame:
    """Return the claim records dropped by cleaning, with the reason and original values in ``raw``.

    The reason is ``invalid_status`` for the first record of an id. Later duplicates are labeled
    ``exact_repeat``, or ``conflicting_repeat`` if any value differs from the first record.
    ``claim_lost`` flags ids whose records are all dropped.
    """
    compare_columns = [name for name in CLAIMS.file_columns if name != CLAIMS.key]
    records = (
        raw_claims.transform(steps.normalize_headers)
        .transform(cleaners.with_raw_text, CLAIMS)
        .transform(steps.normalize_nulls, CLAIMS.file_columns)
    )
    first_records = with_measured_size(
        steps.dedup_counting(records.drop(RAW), ["claim_id"], ROW_NO, "copies")
        .withColumn("claim_lost", cleaners.has_invalid_status())
        .filter("copies > 1 OR claim_lost")
        .select(
            "claim_id",
            "claim_lost",
            F.struct(ROW_NO, *compare_columns).alias("original"),
        )
    )
    diff_count = F.expr(
        " + ".join(f"int(NOT {name} <=> original.{name})" for name in compare_columns)
    )
    is_first = F.col(ROW_NO) == F.col("original")[ROW_NO]
    reason = (
        F.when(is_first, "invalid_status")
        .when(diff_count == 0, "exact_repeat")
        .otherwise("conflicting_repeat")
    )
    return (
        lookup_join(records, first_records, ["claim_id"], "inner")
        .filter(~is_first | F.col("claim_lost"))
        .select(
            ROW_NO,
            "claim_id",
            F.col("original")[ROW_NO].alias("first_row_no"),
            reason.alias("reason"),
            diff_count.alias("differing_columns"),
            "claim_lost",
            RAW,
        )
    )


def claim_repair_counts(raw_claims: DataFrame) -> DataFrame:
    """Count values replaced with a default in accepted claims, by payer, column and cause."""
    causes = {
        name: _numeric_failure_reason(f"{RAW}.{name}")
        for name in cleaners.CLAIM_AMOUNT_DEFAULTS | cleaners.CLAIM_COUNT_DEFAULTS
    }
    supply_is_allowed = parse_number(f"{RAW}.days_supply", SMALLINT).isin(*SUPPLY_DAYS)
    causes["days_supply"] = (
        causes["days_supply"].when(supply_is_allowed, None).otherwise("not_allowed")
    )
    reason_is_missing = null_if_missing(f"{RAW}.denial_reason").isNull()
    causes["denial_reason"] = F.when(is_denied() & reason_is_missing, "missing")

    valid_claims = steps.reject_rows(
        standardize_and_validate(deduplicate_records(raw_claims, CLAIMS), CLAIMS)
    )
    return (
        valid_claims.select(
            "payer_id", *(cause.alias(name) for name, cause in causes.items())
        )
        .unpivot("payer_id", None, "column_name", "cause")
        .filter("cause IS NOT NULL")
        .groupBy("payer_id", "column_name", "cause")
        .agg(F.count("*").alias("repair_count"))
    )


def _numeric_failure_reason(column: str) -> Column:
    is_unparseable = ~F.expr(is_number_sql(column))
    return F.when(null_if_missing(column).isNull(), "missing").when(
        is_unparseable, "unreadable"
    )
