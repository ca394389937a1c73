"""Tests that rows unaffected by a large change are not shuffled."""

import pytest

from claimloom.operators import key_filter
from claimloom.sources.store import PARTITION_BYTES_CONF, TableStore
from tests.support import to_multiset, settings, shown
from tests.volume.support import LOW_BROADCAST_THRESHOLD_CONF, spy


@pytest.mark.parametrize(("partition_bytes", "gathers"), [("20000", 0), ("700", 1)])
def test_unaffected_rows_bypass_join_when_many_keys_change(
    spark, tmp_path, monkeypatch, partition_bytes, gathers
):
    store = TableStore(spark, str(tmp_path))
    keys_df = spark.range(0, 10_000, 10)
    store.save("a", spark.range(10_000))
    hint_calls = spy(monkeypatch, type(keys_df), "hint")
    with settings(
        spark, LOW_BROADCAST_THRESHOLD_CONF | {PARTITION_BYTES_CONF: partition_bytes}
    ):
        candidates = store.locate("a", keys_df)
        store.apply(candidates.replaced_by(candidates.rows.join(keys_df, "id", "anti")))
    assert 1000 <= candidates.rows.count() < 1600
    assert len(hint_calls) == gathers == (len(store.snapshots["a"].partitions) > 16)
    assert sorted(shown(store.read("a"))) == [(n,) for n in range(10_000) if n % 10]
    scanned_rows = shown(store.scan(store.snapshots["a"], spark.range(11, 12)))
    assert (11,) in scanned_rows and len(scanned_rows) < 6000


@pytest.mark.parametrize("max_bytes", [1, key_filter.MAX_FILTER_BYTES])
def test_key_splitter_has_no_false_negatives_even_with_saturated_filter(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(key_filter, "MAX_FILTER_BYTES", max_bytes)
    df = spark.range(6000).selectExpr(
        "id", "nullif(string(id % 7), '0') AS a", "id DIV 2 AS b"
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        split = key_filter.build_key_splitter(df.filter("id % 3 = 0").select("a", "b"))
        candidate_rows, unmatched_rows = map(shown, split(df))
    assert to_multiset(candidate_rows + unmatched_rows) == to_multiset(shown(df))
    assert all(row[0] % 3 for row in unmatched_rows)
