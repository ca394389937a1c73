"""Parse raw string columns: missing-value markers, whitespace, numbers and dates.

Spark's casts alone are too lenient (``12d`` is a double, ``2024`` a date), so each is guarded by
a regex. Most values are well-formed and take a fast path that skips trimming.

Every function takes a column name, which may refer to a nested field (``raw.age``). The expressions
are written as SQL because they are built for every column of every file, and one parsed string
is far cheaper to send to the JVM than dozens of chained ``Column`` calls.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.schema import DATE, MONEY, SMALLINT, Field

# Strings that represent missing values in spreadsheet and DataFrame exports.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ISO_DATE = "YYYY-MM-DD"
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_PLAIN_PATTERNS = {MONEY: r"^\d++\.?\d*\z", SMALLINT: r"^\d+\z"}


def _quote_identifier(col_name: str) -> str:
    return ".".join(f"`{part}`" for part in col_name.split("."))


def _strip_sql(col_name: str) -> str:
    return f"btrim({_quote_identifier(col_name)}, '{WHITE_SPACE}')"


def is_present_sql(col_name: str) -> str:
    """Build SQL that checks the value is not a missing-value marker. Null input yields null."""
    return f"{_quote_identifier(col_name)} NOT IN {MISSING_MARKERS}"


def is_number_sql(col_name: str) -> str:
    """Build SQL that checks the trimmed value is a decimal of any size. Null input yields null."""
    rlike_sql = f"RLIKE r'{_NUMBER_PATTERN}'"
    return f"({_quote_identifier(col_name)} {rlike_sql} OR {_strip_sql(col_name)} {rlike_sql})"


def null_if_missing(col_name: str) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    return F.expr(
        f"CASE WHEN {is_present_sql(col_name)} THEN {_quote_identifier(col_name)} END"
    )


def strip_whitespace(col_name: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.expr(_strip_sql(col_name))


def zero_pad(col_name: str, width: int) -> Column:
    """Trim the value and left-pad it with zeros. Longer values are never truncated."""
    trimmed = strip_whitespace(col_name)
    return F.lpad(trimmed, F.greatest(F.length(trimmed), F.lit(width)), F.lit("0"))


def parse_number(col_name: str, number_type: str, default: int | None = None) -> Column:
    """Parse a string as money (rounded to cents) or as a smallint (truncated toward zero).

    Null and non-numeric values return ``default``. A number that overflows the type returns
    null, never the default, so validation can distinguish the two cases.
    """
    raw = _quote_identifier(col_name)
    trimmed = _strip_sql(col_name)
    # Spark's decimal parser infers magnitude from the exponent alone and would reject 0e99.
    number = f"IF(abs(try_cast({trimmed} AS double)) < 0.001, '0', {trimmed})"
    if number_type == SMALLINT:
        # Parsing rounds to 32 decimal places. Breaking up runs of nines keeps that rounding from
        # carrying into the integer part before truncation.
        number = f"replace({number}, '{'9' * 16}', '{'9' * 15}0')"
        number = f"try_cast({number} AS decimal(38,32)) DIV 1"
    return F.expr(f"""CASE
            WHEN {raw} RLIKE r'{_PLAIN_PATTERNS[number_type]}'
                THEN try_cast({raw} AS {number_type})
            WHEN {trimmed} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({number} AS {number_type})
            ELSE CAST({"NULL" if default is None else default} AS {number_type})
        END""")


def parse_date(col_name: str, date_format: str = ISO_DATE) -> Column:
    """Parse a valid date (years 1 to 9999) in exactly this format; return null otherwise.

    The format must contain ``YYYY``, ``MM`` and ``DD`` once each, such as ``DD.MM.YYYY``.
    """
    raw = _quote_identifier(col_name)
    trimmed = _strip_sql(col_name)
    if date_format != ISO_DATE:
        pattern = _date_pattern(date_format)
        iso_string = F.regexp_replace(F.expr(trimmed), pattern, "${YYYY}-${MM}-${DD}")
        return F.when(F.expr(trimmed).rlike(pattern), iso_string).try_cast("date")
    return F.expr(f"""try_cast(CASE
            WHEN {raw} RLIKE r'{DATE_PATTERN}' THEN {raw}
            WHEN {trimmed} RLIKE r'{DATE_PATTERN}' THEN {trimmed}
        END AS date)""")


def _date_pattern(date_format: str) -> str:
    token_re = re.compile("YYYY|MM|DD")
    if sorted(token_re.findall(date_format)) != ["DD", "MM", "YYYY"]:
        raise ValueError(
            f"The date format {date_format} needs YYYY, MM and DD once each."
        )
    pattern = token_re.sub(
        lambda m: rf"(?<{m[0]}>\d{{{len(m[0])}}})", re.escape(date_format)
    )
    return "^" + pattern.replace("(?<YYYY>", "(?!0000)(?<YYYY>") + r"\z"


def parse_field(field: Field) -> Column:
    """Parse a raw column to its storage type, without applying defaults or normalization."""
    if field.is_number:
        return parse_number(field.name, field.type)
    return parse_date(field.name) if field.type == DATE else null_if_missing(field.name)
