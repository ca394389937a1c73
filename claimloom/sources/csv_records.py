"""Parse CSV files of any size into records and fields, splitting each file across tasks.

Lines end in LF or CRLF. A field is quoted only if its first character is a quote. It then extends to
the closing quote, with embedded quotes escaped by doubling. Empty lines between records are skipped.

Spark splits files only at line breaks, but a line break inside quotes does not end a record. Each
line's quote state transition can be determined from that line alone: it preserves, toggles, sets or
clears the "inside quotes" state. Transitions are composed within each split, then across splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join
from claimloom.operators.key_filter import build_key_splitter
from claimloom.sources.scratch import COMPACT_CODEC, materialize

# A quote that stays open beyond this many bytes is treated as a stray quote.
MAX_RECORD_BYTES = 16 << 20

SURPLUS_FIELDS = "surplus_fields"
UNCLOSED_QUOTE = "unclosed_quote"

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_MID_FIELD_CLOSING_QUOTE_PATTERN = rf'^{_QUOTED_CONTENT_PATTERN}"[^,]'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's raw ``value``, ``text`` without a trailing CR, and sortable ``position``."""
    position = F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    )
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(
        "value", _strip_trailing_cr("value").alias("text"), position.alias("position")
    )


def split_fields() -> Column:
    """Split the record in ``text`` into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat("text", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.when(F.col("text").contains('"'), quoted_fields).otherwise(
        F.split("text", ",")
    )


def unquote_sql(field: str) -> str:
    """Return a SQL expression that strips a field's enclosing quotes and unescapes embedded ones."""
    unquoted = f"""replace(regexp_replace({field}, '^"({_QUOTED_CONTENT_PATTERN})"', '$1'), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def count_fields() -> Column:
    """Return the field count of the record in ``text``, or null if it has an unclosed quote."""
    text = F.col("text")
    n_commas = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return F.when(~text.contains('"'), n_commas + 1).when(
        ~text.rlike(_UNCLOSED_QUOTE_PATTERN), F.size(split_fields())
    )


def problem(n_fields: Column, n_columns: int) -> Column:
    """Check a :func:`count_fields` result against ``n_columns`` and return an error code or null."""
    return F.when(n_fields.isNull(), UNCLOSED_QUOTE).when(
        n_fields > n_columns, SURPLUS_FIELDS
    )


def assemble_records(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Assemble lines into records with ``text``, ``position``, ``n_fields`` and ``is_header``.

    Lines are materialized once, and their quote transitions are composed without the text. Only
    headers and multiline records need to be shuffled and rewritten.

    Lines are not merged if a quote never closes, stays open for more than ``max_bytes``, or closes
    mid-field. Each line then becomes its own record, so a stray quote does not corrupt adjacent
    records.
    """
    staged_lines = materialize(_add_quote_transitions(lines), "lines", COMPACT_CODEC)
    assignments = _assign_lines_to_records(staged_lines).filter(
        "continues OR stays_open OR is_header"
    )
    assignments = materialize(assignments, "fragments", COMPACT_CODEC)
    candidates, single_lines = build_key_splitter(assignments.select("line"))(
        staged_lines
    )
    # Materialize these lines: both steps below read them, and selecting them requires a full scan.
    assigned_lines = candidates.select("value", "file", "split", "line").join(
        assignments, "line", "left"
    )
    fragments = _restore_line_columns(
        materialize(assigned_lines, "picked", COMPACT_CODEC)
    )
    record_keys = ["file", "number"]
    stray_quote_records = (
        fragments.filter("number IS NOT NULL")
        .groupBy(*record_keys)
        .agg(
            F.expr(
                f"""bool_and(stays_open) OR sum(octet_length(value) + 1) > {max_bytes}
                OR bool_or(continues AND text RLIKE r'{_MID_FIELD_CLOSING_QUOTE_PATTERN}')"""
            ).alias("is_stray")
        )
        .filter("is_stray")
    )
    assembled = (
        lookup_join(fragments, stray_quote_records, record_keys)
        .groupBy(*record_keys, F.expr("IF(is_stray OR number IS NULL, position, NULL)"))
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list((position, value))).value, '\n') AS value"
            ),
            F.min("position").alias("position"),
            F.expr("bool_or(is_header IS TRUE) AS is_header"),
        )
        .select(_strip_trailing_cr("value").alias("text"), "position", "is_header")
        .withColumn("n_fields", count_fields())
    )
    # The literal lets Spark prune this side of the union when a query filters for headers.
    single_lines = _restore_line_columns(single_lines).withColumn(
        "is_header", F.lit(False)
    )
    return (
        single_lines.select(*assembled.columns)
        .union(materialize(assembled, "records"))
        .filter("text != ''")
    )


def _strip_trailing_cr(name: str) -> Column:
    return F.expr(
        rf"IF(endswith({name}, '\r'), left({name}, length({name}) - 1), {name})"
    )


def _restore_line_columns(staged_lines: DataFrame) -> DataFrame:
    """Rebuild the ``text`` and ``position`` columns of materialized lines."""
    return staged_lines.withColumns(
        {
            "text": _strip_trailing_cr("value"),
            "position": F.struct("file", "split", "line"),
        }
    )


def _add_quote_transitions(lines: DataFrame) -> DataFrame:
    """Compute the field count, quote state transition and non-empty flag of each line independently."""
    has_quote = F.col("text").contains('"')
    text = F.col("text")
    return lines.select(
        "value",
        "position.*",
        count_fields().alias("n_fields"),
        (~has_quote | F.concat(F.lit('"'), text).rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "if_inside"
        ),
        (text != "").alias("is_filled"),
    ).withColumn("if_outside", F.isnull("n_fields"))


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Map each ``line`` to its record ``number`` and quote state.

    ``continues`` and ``stays_open`` flag lines that start and end inside quotes, respectively. Lines
    that are complete non-header records regardless of their split's initial state may be omitted.
    """
    transitions = lines.drop("value", "n_fields")
    is_nonempty = F.col("is_filled")
    split_window = Window.partitionBy("file", "split").orderBy("line")
    running_window = _cumulative_window(split_window)
    running_counts = _composed(transitions, split_window).withColumns(
        {
            "count_outside": F.count_if(is_nonempty & ~F.col("before_outside")).over(
                running_window
            ),
            "count_inside": F.count_if(is_nonempty & ~F.col("before_inside")).over(
                running_window
            ),
            "ends_split": F.lead("line").over(split_window).isNull(),
        }
    )
    may_be_fragment = F.expr(
        "before_outside OR before_inside OR if_outside OR if_inside"
    )
    may_be_header = is_nonempty & F.expr("count_outside = 1 OR count_inside = 1")
    line_states = materialize(
        running_counts.filter(may_be_fragment | may_be_header | F.col("ends_split")),
        "effects",
        COMPACT_CODEC,
    )
    file_window = Window.partitionBy("file").orderBy("split")
    n_records = F.expr("IF(inside, count_inside, count_outside)")
    split_states = materialize(
        _composed(line_states.filter("ends_split"), file_window)
        .withColumnRenamed("before_outside", "inside")
        .select(
            "file",
            "split",
            "inside",
            (F.sum(n_records).over(file_window) - n_records).alias("earlier"),
        ),
        "splits",
    )
    return (
        line_states.join(split_states, ["file", "split"])
        .select(
            "line",
            "is_filled",
            (F.col("earlier") + n_records).alias("number"),
            F.expr("IF(inside, before_inside, before_outside) AS continues"),
            F.expr("IF(inside, if_inside, if_outside) AS stays_open"),
        )
        .withColumn("is_header", F.expr("number = 1 AND NOT continues AND is_filled"))
    )


def _cumulative_window(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _composed(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Compose quote state transitions cumulatively over ``order``, for both initial states.

    ``if_outside`` and ``if_inside`` indicate whether a row ends inside quotes when it starts outside
    or inside them. They are replaced by the cumulative result through the current row, while
    ``before_outside`` and ``before_inside`` hold the result through the previous row.
    """
    toggle_parity = (
        F.count_if(F.expr("if_outside AND NOT if_inside")).over(
            _cumulative_window(order)
        )
        % 2
        == 1
    )
    reset_state = F.expr("IF(if_outside = if_inside, if_outside != flipped, NULL)")
    return (
        transitions.withColumn("flipped", toggle_parity)
        .withColumn(
            "settled",
            F.last(reset_state, ignorenulls=True).over(_cumulative_window(order)),
        )
        .withColumns(
            {
                "if_outside": F.expr("coalesce(settled, false) != flipped"),
                "if_inside": F.expr("coalesce(settled, true) != flipped"),
            }
        )
        .withColumns(
            {
                "before_outside": F.lag("if_outside", 1, False).over(order),
                "before_inside": F.lag("if_inside", 1, True).over(order),
            }
        )
        .drop("flipped", "settled")
    )
