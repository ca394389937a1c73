"""Tests for audit log file compression."""

import pyarrow.parquet as pq

from claimloom.plans.changes import upsert_table
from claimloom.schema import CLAIMS
from claimloom.sources.warehouse import init_warehouse
from tests.support import stored
from tests.volume.support import NOW, claims


def test_claims_and_audit_log_use_zstd_compression(spark, tmp_path):
    warehouse = init_warehouse(spark, str(tmp_path / "warehouse"))
    upsert_table(warehouse, CLAIMS, stored(spark, CLAIMS, claims(range(5))), NOW)
    upsert_table(warehouse, CLAIMS, stored(spark, CLAIMS, claims(range(10))), NOW)
    for table in ("claims", "audit_log"):
        footers = map(
            pq.read_metadata, (tmp_path / "warehouse" / table).rglob("*.parquet")
        )
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}
