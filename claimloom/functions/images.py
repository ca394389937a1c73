"""Serialize and parse row images, the audit log's before and after JSON snapshots of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.values import DATE_PATTERN
from claimloom.schema import DATE, MONEY, SMALLINT, TEXT, TIMESTAMP, Field

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"
_JSON_LITERAL_PATTERN = r"^([\[{]|(-?\d[\d.eE+-]*|true|false)\z)"


def serialize_image(row: Column) -> Column:
    """Serialize a struct to JSON, keeping null fields and using ISO dates and timestamps."""
    return F.to_json(row, _WRITE_OPTIONS)


def read_image(
    entries: DataFrame, source: str, name: str, fields: Sequence[Field]
) -> DataFrame:
    """Parse the JSON image in column ``source`` into a struct ``name`` with typed ``fields``.

    The struct itself is never null. A field is null if it is missing or has the wrong type,
    or if the image is null or not a JSON object.
    """
    raw_schema = ", ".join(
        f"{f.name} {'double' if f.is_number else 'string'}" for f in fields
    )
    # from_json would silently ignore trailing content after the closing brace.
    image = F.col(source)
    checked_image = F.when(image.endswith("}") | image.rlike(r"\}\s+\z"), image)
    # Exploding a one-element array keeps Spark from inlining the costly parse into later filters.
    parsed = F.explode(F.array(F.from_json(checked_image, raw_schema, _READ_OPTIONS)))
    casts_sql = ", ".join(
        f"{_cast_field_sql(field, source)} AS {field.name}" for field in fields
    )
    parsed_entries = entries.withColumn("_parsed", parsed)
    return parsed_entries.withColumn(name, F.expr(f"struct({casts_sql})")).drop(
        "_parsed"
    )


def _cast_field_sql(field: Field, source: str) -> str:
    """Build SQL that casts a field parsed as a string or double to its target type."""
    value = f"_parsed.{field.name}"
    if field.type == TEXT:
        # from_json reads 5 and "5" as the same string. Run the slower variant parse that
        # distinguishes them only on text that could be a non-string JSON value.
        variant_sql = f"variant_get(try_parse_json({source}), '$.{field.name}')"
        return f"""CASE
            WHEN {value} IS NULL OR {value} NOT RLIKE r'{_JSON_LITERAL_PATTERN}' THEN {value}
            WHEN schema_of_variant({variant_sql}) = 'STRING' THEN {value}
        END"""
    type_check = {
        MONEY: "true",
        SMALLINT: f"{value} = rint({value})",
        DATE: f"{value} RLIKE r'{DATE_PATTERN}'",
        TIMESTAMP: f"{value} RLIKE r'{_TIMESTAMP_PATTERN}'",
    }[field.type]
    return f"CASE WHEN {type_check} THEN try_cast({value} AS {field.type}) END"
