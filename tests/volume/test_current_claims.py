"""Tests for large micro-batches in the claim upsert stream."""

from claimloom.schema import CLAIMS
from claimloom.sources.warehouse import read_table
from claimloom.streaming import claims as streams
from claimloom.streaming.jobs import start_job
from tests.support import raw, settings, shown
from tests.volume.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    claims,
    make_populated_warehouse,
)


def test_large_batch_deduplication_skips_most_unaffected_claims(
    spark, tmp_path, monkeypatch
):
    warehouse = make_populated_warehouse(spark, tmp_path, 2000)
    job = streams.CURRENT_CLAIMS
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    incoming_ids = [*range(1900, 2100), 1900]
    raw(spark, CLAIMS, claims(incoming_ids)).write.parquet(feed_dir)
    input_counts = []
    dedup_first = streams.dedup_first

    def count_and_deduplicate(df, *args):
        input_counts.append(df.count())
        return dedup_first(df, *args)

    monkeypatch.setattr(streams, "dedup_first", count_and_deduplicate)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        start_job(spark, job, feed_dir, warehouse.root, output_dir).awaitTermination()
    expected = dict.fromkeys(range(2000)) | {
        n: row_no for row_no, n in enumerate(incoming_ids, 1)
    }
    actual = shown(read_table(spark, output_dir, job), "claim_id", "source_row_no")
    assert sorted(actual) == sorted((f"C{n}", row_no) for n, row_no in expected.items())
    assert 301 <= sum(input_counts) < 500
