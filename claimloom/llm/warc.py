"""Reading and writing web archives in the WARC format (ISO 28500).

Each record is a row with ``headers``, an ordered array of ``name``/``value`` structs, and
``block``, the record content as bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.arrays import enable_buffer_reuse
from claimloom.llm.documents import use_small_batches
from claimloom.llm.tasks import OutputSchema

Fields = list[tuple[str, str]]

RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"

_BATCH_BYTES = 2 << 20
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


def get_header(name: str) -> Column:
    """Return the first value of a header, matched case-insensitively, or null if it is absent."""
    matches = F.filter("headers", lambda field: F.lower(field["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def digest(content: bytes) -> str:
    """Return the conventional WARC digest of ``content``: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_fields(raw_headers: bytes) -> Fields:
    """Parse the ``name: value`` lines of a WARC or HTTP header, skipping any other lines."""
    unfolded = _LINE_FOLD_PATTERN.sub(" ", raw_headers.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]


def write_warc(records_df: DataFrame, output_dir: str, compress: bool = True) -> None:
    """Write one WARC file per partition to a new directory, gzip-compressed by default.

    ``Content-Length`` is computed from the block. Null blocks are written as empty, headers with a
    null name or value are dropped, and line breaks in headers become spaces. Spark's built-in
    writer commits the files, so task retries do not produce duplicates.
    """
    fields_sql = """filter(coalesce(headers, array()),
        field -> field.value IS NOT NULL AND lower(field.name) != 'content-length')"""
    line_sql = r"translate(field.name || ': ' || field.value, '\r\n', '  ')"
    header_sql = rf"""concat_ws('\r\n', 'WARC/1.1', transform({fields_sql}, field -> {line_sql}),
        'Content-Length: ' || coalesce(length(block), 0), '\r\n')"""
    # Casting to string preserves the bytes, and the text writer does not validate them.
    serialized_df = records_df.selectExpr(
        f"string(binary({header_sql}) || coalesce(block, X''))"
    )
    serialized_df.write.text(
        output_dir, compression="gzip" if compress else "none", lineSep="\r\n\r\n"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return ``headers``, ``block``, ``file``, ``offset`` and ``damage`` for each record.

    Each task reads whole files, plain or gzip, of up to 2 GB each; the format recommends 1 GB.
    ``offset`` is in uncompressed bytes. Corrupt data is never skipped silently: unparseable byte
    ranges and truncated records produce a row with the error in ``damage``.
    """
    output_schema = OutputSchema(
        f"{RECORD_SCHEMA}, file string, offset long, damage string"
    )

    def iter_records(batches):
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if stream.peek(2).startswith(b"\x1f\x8b"):
                    stream = gzip.GzipFile(fileobj=stream)
                for fields, block, offset, error in _parse_records(stream):
                    yield fields, block, file_path, offset, error

    use_small_batches(spark)
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        lambda batches: to_record_batches(iter_records(batches), output_schema),
        output_schema.schema,
    )


def to_record_batches(
    records: Iterable[tuple], output_schema: OutputSchema
) -> Iterator[pa.RecordBatch]:
    """Group ``(headers, block, ...)`` tuples into Arrow record batches of bounded size."""
    enable_buffer_reuse()
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append(record)
        buffered_bytes += len(record[1]) + 100 * (len(record[0]) + 1)
        if buffered_bytes >= _BATCH_BYTES:
            yield output_schema.batch(*zip(*rows))
            rows, buffered_bytes = [], 0
    if rows:
        yield output_schema.batch(*zip(*rows))


def _parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes, int, str | None]]:
    offset, is_resyncing = 0, False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                fields, block, error = _read_record(stream)
                yield fields, block, offset, error
                is_resyncing = error is not None
            elif line.strip() and not is_resyncing:
                yield [], b"", offset, "not a record"
                is_resyncing = True
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield [], b"", offset, "broken compression"


def _read_record(stream: BinaryIO) -> tuple[Fields, bytes, str | None]:
    header_lines = []
    while (line := stream.readline()).rstrip(b"\r\n"):
        header_lines.append(line)
    fields = parse_fields(b"".join(header_lines))
    length = next(
        (value for name, value in fields if name.lower() == "content-length"), ""
    )
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        return fields, b"", "no content length"
    chunks, remaining_bytes = [], int(length)
    while remaining_bytes and (
        chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return fields, b"".join(chunks), "cut short" if remaining_bytes else None
