"""Cleaning steps for raw string-typed tables, chainable with ``DataFrame.transform``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions import values

REJECTION_COLUMN = "rejection"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def normalize_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings and placeholders such as ``N/A`` with null."""
    return df.withColumns({name: values.null_if_missing(name) for name in columns})


def dedup_first(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare equal.

    Spark also applies the limit before the shuffle, so each map task emits one row per key
    regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def dedup_counting(
    df: DataFrame, keys: Sequence[str], order: str, count_col: str
) -> DataFrame:
    """Deduplicate like :func:`dedup_first` and add each key's row count as ``count_col``.

    Counting in the same pass avoids a second scan of the source. Unused columns are not pruned.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            F.min_by(F.struct(*value_cols), order).alias("_first"),
            F.count("*").alias(count_col),
        )
        .select(*keys, "_first.*", count_col)
    )


def normalize_text(
    df: DataFrame, strip: Iterable[str] = (), upper: Iterable[str] = ()
) -> DataFrame:
    """Trim the ``strip`` columns; trim and uppercase the ``upper`` columns."""
    return df.withColumns(
        {name: values.strip_whitespace(name) for name in strip}
        | {name: F.upper(values.strip_whitespace(name)) for name in upper}
    )


def pad_identifier(df: DataFrame, column: str, width: int = 10) -> DataFrame:
    """Restore the leading zeros that spreadsheets drop from an identifier."""
    cast_df = df.withColumn(column, F.col(column).cast("string"))
    return cast_df.withColumn(column, values.zero_pad(column, width))


def coerce_numeric(
    df: DataFrame, number_type: str, defaults: Mapping[str, int | None]
) -> DataFrame:
    """Parse the columns named in ``defaults`` as money or smallint.

    Missing and unparseable values get the column's default; values that overflow become null.
    """
    return df.withColumns(
        {
            name: values.parse_number(name, number_type, value)
            for name, value in defaults.items()
        }
    )


def parse_dates(
    df: DataFrame,
    columns: Iterable[str],
    strict: bool = False,
    date_format: str = values.ISO_DATE,
) -> DataFrame:
    """Parse dates. Invalid values become null or, if ``strict``, fail the job when evaluated."""

    def parse_column(name: str) -> Column:
        parsed_date = values.parse_date(name, date_format)
        if not strict:
            return parsed_date
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable {name}: "), F.col(name))
        )
        return F.coalesce(
            parsed_date, F.when(values.null_if_missing(name).isNotNull(), parse_error)
        )

    return df.withColumns({name: parse_column(name) for name in columns})


def is_in(column: str, allowed: Iterable[str | int]) -> Column:
    """Check whether ``column`` is in ``allowed``, returning false instead of null."""
    return F.coalesce(F.col(column).isin(*allowed), F.lit(False))


def default_invalid(
    df: DataFrame, column: str, allowed: Iterable[str | int], default: str | int
) -> DataFrame:
    """Replace every value not in ``allowed``, including null, with ``default``."""
    replacement = F.lit(default).cast(df.schema[column].dataType)
    return df.withColumn(
        column, F.when(is_in(column, allowed), F.col(column)).otherwise(replacement)
    )


def impute_when(
    df: DataFrame, column: str, condition: Column, value: str | int
) -> DataFrame:
    """Fill the column's nulls with ``value``, but only where ``condition`` holds."""
    return df.withColumn(column, F.coalesce(column, F.when(condition, value)))


def derive_attributes(
    df: DataFrame,
    constants: Mapping[str, Column | str | int | bool],
    flags: Mapping[str, tuple[str, Iterable[str]]] | None = None,
) -> DataFrame:
    """Add constant columns and boolean flags that test a column against a set of values.

    Existing columns with the same names are overwritten.
    """
    return df.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
        | {
            name: is_in(column, members)
            for name, (column, members) in (flags or {}).items()
        }
    )


def label_rejects(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``rejection`` column with the label of the first matching rule, or null if none match."""
    labels = [F.when(is_violated, label) for label, is_violated in rules.items()]
    return df.withColumn(
        REJECTION_COLUMN, F.coalesce(*labels, F.lit(None).cast("string"))
    )


def reject_rows(labeled_df: DataFrame) -> DataFrame:
    """Drop the rows flagged by :func:`label_rejects`."""
    return labeled_df.filter(f"{REJECTION_COLUMN} IS NULL").drop(REJECTION_COLUMN)


def count_rejects(labeled_df: DataFrame) -> DataFrame:
    """Return ``check_name`` and ``issue_count`` for each rule that rejected a row."""
    return (
        labeled_df.filter(f"{REJECTION_COLUMN} IS NOT NULL")
        .groupBy(F.col(REJECTION_COLUMN).alias("check_name"))
        .agg(F.count("*").alias("issue_count"))
    )
