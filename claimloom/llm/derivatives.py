"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tasks import OutputSchema
from claimloom.llm.warc import (
    RECORD_SCHEMA,
    Fields,
    digest,
    get_header,
    to_record_batches,
    write_warc,
)
from claimloom.llm.web_pages import Response, extract_page
from claimloom.sources.scratch import Workspace


def derive_records(records: DataFrame) -> DataFrame:
    """Return the derived records, as ``headers`` and ``block``, for each response in ``records``.

    An HTML or plain-text response produces a ``conversion`` record with its text. Every response
    produces a ``metadata`` record, whose JSON contains all source WARC and HTTP headers in order,
    the block and payload digests, and the page title and links. Both reference the response in
    ``WARC-Refers-To``, and the metadata references the conversion in ``WARC-Concurrent-To``. IDs
    are derived from the response ID, so reruns and task retries produce identical records.

    Other record types and rows without headers are skipped. A null block is treated as an empty
    page. A missing response ID is generated from the content; other missing headers are omitted.
    Duplicate input rows produce duplicate records.
    """
    output_schema = OutputSchema(RECORD_SCHEMA)

    def derive_partition(batches):
        for batch in batches:
            for headers, block in zip(batch["headers"].to_pylist(), batch["block"]):
                yield from _derive(json.loads(headers), block.as_py() or b"")

    header_pairs_sql = "filter(transform(headers, h -> array(h.name, h.value)), h -> h[0] || h[1] IS NOT NULL)"
    return (
        records.filter(F.lower(get_header("WARC-Type")) == "response")
        .selectExpr(f"to_json({header_pairs_sql}) AS headers", "block")
        .mapInArrow(
            lambda batches: to_record_batches(derive_partition(batches), output_schema),
            output_schema.schema,
        )
    )


def write_derivatives(
    records: DataFrame, output_dir: str, compress: bool = True
) -> None:
    """Write derived records as WARC files to new ``metadata`` and ``conversion`` subdirectories."""
    with Workspace(records.sparkSession, "derivatives") as workspace:
        derived = workspace.keep(
            derive_records(records).withColumn("kind", get_header("WARC-Type"))
        )
        for warc_type in ("metadata", "conversion"):
            write_warc(
                derived.filter(F.col("kind") == warc_type),
                f"{output_dir}/{warc_type}",
                compress,
            )


def describe_records(derived: DataFrame) -> DataFrame:
    """Flatten derived records into type, identifier, digest, length and content columns."""
    return derived.select(
        get_header("WARC-Type").alias("warc_type"),
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Refers-To").alias("refers_to"),
        get_header("WARC-Concurrent-To").alias("concurrent_to"),
        get_header("WARC-Target-URI").alias("target_uri"),
        get_header("WARC-Block-Digest").alias("block_digest"),
        F.length("block").cast("long").alias("content_length"),
        F.col("block").cast("string").alias("content"),
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _derive(headers: Fields, block: bytes) -> Iterator[tuple[Fields, bytes]]:
    headers_by_name = {name.lower(): value for name, value in reversed(headers)}
    response = Response.parse(block)
    block_digest = digest(block)
    source_id = headers_by_name.get("warc-record-id") or _record_id(
        f"{headers} {block_digest}"
    )

    def build_record(
        warc_type: str, content_type: str, text: str, *extra_headers: tuple[str, str]
    ):
        content = text.encode(errors="replace")
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", _record_id(f"{warc_type} of {source_id}")),
            ("WARC-Refers-To", source_id),
            *extra_headers,
            ("WARC-Target-URI", headers_by_name.get("warc-target-uri")),
            ("WARC-Date", headers_by_name.get("warc-date")),
            ("WARC-Block-Digest", digest(content)),
            ("Content-Type", content_type),
            ("Content-Length", str(len(content))),
        ]
        return [field for field in fields if field[1] is not None], content

    metadata = {
        "warc_headers": headers,
        "http_status": response.status,
        "http_headers": response.headers,
        "block_digest": block_digest,
        "payload_digest": digest(response.payload),
        "payload_length": len(response.payload),
    }
    reference_headers = []
    if page := extract_page(response):
        fields, text = build_record(
            "conversion", "text/plain; charset=utf-8", page.text
        )
        yield fields, text
        metadata |= {"title": page.title, "links": page.links}
        reference_headers.append(("WARC-Concurrent-To", dict(fields)["WARC-Record-ID"]))
    yield build_record(
        "metadata", "application/json", json.dumps(metadata), *reference_headers
    )
