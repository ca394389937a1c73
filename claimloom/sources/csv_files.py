"""Read and write UTF-8 CSV with headers. See :mod:`~claimloom.sources.csv_records` for the dialect.

A delivery is a directory with ``payers.csv``, ``drugs.csv``, ``prescribers.csv``, ``patients.csv``,
``claims.csv`` and ``dispensing_events.csv``. Each is a single file or a directory of part files
that share a header and whose names sort in record order. File size never affects the parsed result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.values import WHITE_SPACE
from claimloom.operators.cleaning import normalize_nulls
from claimloom.operators.ranking import number_rows_by_block
from claimloom.schema import ROW_NO, Table
from claimloom.sources import csv_records
from claimloom.sources.csv_records import (
    MAX_RECORD_BYTES,
    count_fields,
    split_fields,
    unquote_sql,
)
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables, cast_raw_tables

# Struct column holding the error code (``problem``) and raw ``text`` of a malformed record.
MALFORMED_COLUMN = "_malformed"

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class DeliveryError(ValueError):
    """Raised when a source file is missing or malformed, or its header does not match the schema."""


def parse_csv(
    spark: SparkSession, path: str, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all fields as raw strings, using the trimmed, lowercased header for column names.

    Empty fields and missing trailing fields are null. A record with extra fields or an unclosed
    quote is null in all data columns, with the details in ``_malformed``. ``row_no`` is a struct
    that sorts in file order; :func:`number_records` converts it to a sequential row number.
    """
    try:
        lines = csv_records.read_lines(spark, path)
    except AnalysisException as error:
        raise DeliveryError(f"cannot read {path}: {error.getCondition()}") from error
    nonempty_lines = lines.filter("text != ''").withColumn("fields", split_fields())
    header = (
        nonempty_lines.filter("position.split = 0")
        .select("text", _parse_header_names().alias("names"))
        .first()
    )
    if header is None:
        raise DeliveryError(f"{path} has no header")
    parse_error = csv_records.problem(count_fields(), len(header.names))
    is_header = F.col("text") == header.text
    if _has_only_valid_single_line_records(nonempty_lines, is_header, parse_error):
        return _extract_columns(
            nonempty_lines.filter(~is_header), header.names, F.lit(None).cast("string")
        )

    records = csv_records.assemble_records(lines, max_bytes).withColumn(
        "fields", split_fields()
    )
    column_names = _get_common_header(records, path)
    parse_error = csv_records.problem(F.col("n_fields"), len(column_names))
    return _extract_columns(records.filter("NOT is_header"), column_names, parse_error)


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the ``file``, ``problem`` and raw ``text`` of records flagged by :func:`parse_csv`."""
    return records.filter(F.isnotnull(MALFORMED_COLUMN)).select(
        f"{ROW_NO}.file", f"{MALFORMED_COLUMN}.*"
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with :func:`parse_csv`, raising :class:`DeliveryError` on any malformed record."""
    records = parse_csv(spark, path)
    if malformed := get_malformed_records(records).first():
        raise DeliveryError(
            f"{path} has a record with {malformed.problem} in {malformed.file}"
        )
    return records.drop(MALFORMED_COLUMN)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with :func:`read_csv_text` and convert missing-value markers to null."""
    return normalize_null_markers(read_csv_text(spark, path))


def normalize_null_markers(records: DataFrame) -> DataFrame:
    return normalize_nulls(records, records.drop(ROW_NO, MALFORMED_COLUMN).columns)


def number_records(records: DataFrame) -> DataFrame:
    """Replace the ``row_no`` struct with ``position``, a 1-based row number in file order."""
    split_keys = {"_file": F.col(f"{ROW_NO}.file"), "_split": F.col(f"{ROW_NO}.split")}
    split_row_number = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy(f"{ROW_NO}.line")
    )
    ranked = (
        records.withColumns(split_keys)
        .withColumn("_place", split_row_number)
        .drop(ROW_NO)
    )
    numbered = number_rows_by_block(
        materialize(ranked, "records"), [], list(split_keys), "_place"
    )
    return numbered.drop("group_size", "_place", *split_keys)


def read_delivery(
    spark: SparkSession, files_dir: str, keep_malformed: bool = False
) -> Tables:
    """Read the six source files as strings, matching columns by header name and ignoring extras."""

    def read_table(table: Table) -> DataFrame:
        path = f"{files_dir}/{table.name}.csv"
        records = (
            parse_csv(spark, path) if keep_malformed else read_csv_text(spark, path)
        )
        invalid_columns = [
            name for name in table.file_columns if records.columns.count(name) != 1
        ]
        if invalid_columns:
            raise DeliveryError(
                f"{path} needs exactly one column named {', '.join(invalid_columns)}"
            )
        return records.select(
            ROW_NO, *table.file_columns, *([MALFORMED_COLUMN] if keep_malformed else [])
        )

    return Tables(read_table)


def read_typed_csv(spark: SparkSession, files_dir: str) -> Tables:
    """Read the six source files and cast them to the warehouse types without cleaning.

    Values that fail to cast become null; no rows are dropped.
    """
    return cast_raw_tables(read_delivery(spark, files_dir))


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write one CSV file per partition to a new directory, with headers, in the reader's dialect."""
    df.write.options(**_CSV_OPTIONS).csv(path, header=True, compression=compression)


def _parse_header_names() -> Column:
    return F.expr(
        f"transform(fields, name -> lower(btrim({unquote_sql('name')}, '{WHITE_SPACE}')))"
    )


def _get_common_header(records: DataFrame, path: str) -> list[str]:
    """Return the column names shared by all files, raising if a header is malformed or differs."""
    column_names = F.when(F.isnotnull("n_fields"), _parse_header_names()).alias("names")
    headers = (
        records.filter("is_header")
        .groupBy(column_names)
        .agg(F.min("position.file").alias("file"))
    )
    first, *others = headers.orderBy("file").take(2)
    if first.names is None:
        raise DeliveryError(
            f"{path} has a header with an unclosed quote in {first.file}"
        )
    if others:
        raise DeliveryError(f"{path} has a different header in {others[0].file}")
    return first.names


def _has_only_valid_single_line_records(
    lines: DataFrame, is_header: Column, parse_error: Column
) -> bool:
    """Return whether every file consists of the header followed by valid single-line records.

    Such records can be parsed without a shuffle.
    """
    first_split_line = F.when(F.col("position.split") == 0, F.col("position.line"))
    starts_with_header = F.min(first_split_line).eqNullSafe(
        F.min(F.when(is_header, first_split_line))
    )
    is_valid = (
        starts_with_header & (F.count_if(is_header) == 1) & (F.count(parse_error) == 0)
    )
    return (
        lines.groupBy("position.file")
        .agg(is_valid.alias("plain"))
        .filter("NOT plain")
        .isEmpty()
    )


def _extract_columns(
    records: DataFrame, column_names: list[str], parse_error: Column
) -> DataFrame:
    names_by_index = {
        i: name
        for i, name in enumerate(column_names)
        if name not in (ROW_NO, MALFORMED_COLUMN)
    }
    malformed = F.when(
        parse_error.isNotNull(), F.struct(parse_error.alias("problem"), "text")
    )
    fields = (f"get(fields, {i})" for i in names_by_index)
    return (
        records.withColumns(
            {"bad": malformed, "fields": F.when(parse_error.isNull(), F.col("fields"))}
        )
        .selectExpr(
            *(
                f"""IF({field} IN ('', '""'), NULL, {unquote_sql(field)})"""
                for field in fields
            ),
            "position",
            "bad",
        )
        .toDF(*names_by_index.values(), ROW_NO, MALFORMED_COLUMN)
    )
