"""Column-level profiling of a delivery, for reconciliation with the sender's control totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.cleaning.cleaners import RAW, with_raw_text
from claimloom.functions.measures import TOTAL
from claimloom.functions.values import is_present_sql
from claimloom.operators.reshape import union_all
from claimloom.schema import DATE, DELIVERED_TABLES, Field, Table
from claimloom.sources.tables import Tables, cast_to_stored_types


def profile_delivery(raw: Tables) -> DataFrame:
    """Return one row of statistics per file and column, scanning each file once.

    ``bad_count`` counts values that fail to parse or overflow their type. For successfully parsed
    values, the profile also reports the sum of numeric columns and the range of date columns.
    """

    def profile_table(table: Table) -> DataFrame:
        typed_df = cast_to_stored_types(with_raw_text(raw[table], table), table)
        summaries = F.array(*map(_summarize_field, table.file_fields)).alias(
            "summaries"
        )
        table_name_sql = f"'{table.raw_name}' AS table_name"
        return typed_df.agg(summaries).selectExpr(table_name_sql, "inline(summaries)")

    return union_all(map(profile_table, DELIVERED_TABLES))


def _summarize_field(field: Field) -> Column:
    present_count_sql = f"count_if({is_present_sql(f'{RAW}.{field.name}')})"
    number_sql = field.name if field.is_number else "NULL"
    date_sql = field.name if field.type == DATE else "date(NULL)"
    return F.expr(f"""struct(
            '{field.name}' AS column_name,
            count(*) AS row_count,
            count(*) - {present_count_sql} AS missing_count,
            {present_count_sql} - count({field.name}) AS bad_count,
            CAST(sum({number_sql}) AS {TOTAL}) AS value_sum,
            min({date_sql}) AS first_date,
            max({date_sql}) AS last_date
        )""")
