"""Shared test data builders and assertions. All generated rows are synthetic."""

import csv
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from claimloom import schema
from claimloom.schema import DELIVERED_TABLES, ROW_NO
from claimloom.sources.tables import Tables
from tests.awkward import ARROW_TYPES

# Valid column defaults, so each test only specifies the values relevant to it.
VALID_DEFAULTS = {
    "payer_id": "Y1",
    "payer_name": "North",
    "payer_type": "Commercial",
    "drug_id": "D1",
    "brand_name": "Alpha",
    "generic_name": "alphamab",
    "therapy_area": "Immunology",
    "manufacturer": "Maker",
    "avg_monthly_cost_usd": "100.00",
    "prescriber_id": "R1",
    "npi": "0000000001",
    "specialty": "Skin",
    "state": "OH",
    "patient_id": "P1",
    "gender": "F",
    "age": "40",
    "insurance_type": "Commercial",
    "enrollment_date": "2020-01-01",
    "claim_id": "C1",
    "service_date": "2024-01-10",
    "claim_status": "Approved",
    "billed_amount_usd": "100.00",
    "paid_amount_usd": "80.00",
    "patient_copay_usd": "8.00",
    "diagnosis_code": "X1",
    "days_supply": "30",
    "quantity_dispensed": "1",
    "dispense_id": "E1",
    "dispense_date": "2024-01-10",
    "ship_date": "2024-01-11",
    "delivery_date": "2024-01-13",
    "delivery_method": "Mail",
    "refill_number": "0",
    "days_to_ship": "1",
    "days_to_deliver": "3",
    "table_name": "claims",
    "record_id": "C1",
}

_TEXT_PARSERS = {
    schema.MONEY: Decimal,
    schema.SMALLINT: int,
    schema.DATE: date.fromisoformat,
    schema.TIMESTAMP: datetime.fromisoformat,
}


def stored(spark, table, rows):
    """Build a typed DataFrame from overrides of ``VALID_DEFAULTS``, parsing string values."""

    def build_column(field):
        values = [(VALID_DEFAULTS | row).get(field.name) for row in rows]
        parse = _TEXT_PARSERS.get(field.type, str)
        typed_values = [
            parse(value) if isinstance(value, str) else value for value in values
        ]
        return pa.array(typed_values, ARROW_TYPES[field.type])

    arrow_table = pa.table({field.name: build_column(field) for field in table.fields})
    return spark.createDataFrame(arrow_table, table.ddl)


def records(table, rows):
    """Build raw source records, as dicts of strings, from overrides of ``VALID_DEFAULTS``."""
    return [
        {name: (VALID_DEFAULTS | row).get(name) for name in table.file_columns}
        for row in rows
    ]


def raw(spark, table, rows):
    """Build a raw source DataFrame of string columns, with row numbers starting at 1."""
    arrow_schema = pa.schema(
        {ROW_NO: pa.int64()} | dict.fromkeys(table.file_columns, pa.string())
    )
    numbered_rows = [
        {ROW_NO: row_no} | row for row_no, row in enumerate(records(table, rows), 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(numbered_rows, arrow_schema))


def write_delivery(folder, **rows):
    """Write the six source CSVs, defaulting to one valid record each. ``None`` omits a file."""
    folder.mkdir()
    for table in DELIVERED_TABLES:
        if (table_rows := rows.get(table.name, [{}])) is not None:
            with open(folder / f"{table.name}.csv", "w", newline="") as file:
                writer = csv.DictWriter(file, sorted(table.file_columns))
                writer.writeheader()
                writer.writerows(records(table, table_rows))
    return str(folder)


def make_tables(spark, build=stored, **rows):
    """Build all tables from the given rows. Unspecified tables get one valid row."""
    return Tables(lambda table: build(spark, table, rows.get(table.name, [{}])))


def make_dict_rows(columns, *rows):
    """Build dicts from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def shown(frame, *columns):
    """Collect rows in order, stringifying decimals, dates and times to compare with literals."""
    rows = (frame.select(*columns) if columns else frame).collect()
    return [
        tuple(str(v) if isinstance(v, Decimal | date) else v for v in row)
        for row in rows
    ]


def to_multiset(rows):
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def run_sql(data_dir, sql):
    """Run DuckDB SQL on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in sql:
                connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _get_column_types(rows):
    """Return each column's Python types, since equality cannot distinguish 1, 1.0 and True."""
    return [set(map(type, column)) for column in zip(*rows, strict=True)]


def assert_matches_sql(frame, data_dir, sql):
    expected_columns, expected_rows = run_sql(data_dir, sql)
    actual = to_multiset(frame.collect())
    expected = to_multiset(expected_rows)
    assert frame.columns == expected_columns
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), "columns of different types"
    assert not actual - expected, "rows that the SQL does not return"
    assert not expected - actual, "rows that only the SQL returns"


@contextmanager
def settings(spark, changed):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Disable auto-broadcast joins and partition coalescing so small inputs behave like large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
