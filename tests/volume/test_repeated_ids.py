"""Tests for deduplicating a large file, keeping the first record for each ID."""

import pytest

from claimloom.cleaning.cleaners import deduplicate_records
from claimloom.operators import cleaning
from claimloom.schema import CLAIMS
from tests.support import to_multiset, make_dict_rows, raw, settings, shown
from tests.volume.support import LOW_BROADCAST_THRESHOLD_CONF, claims, spy


@pytest.mark.parametrize(
    ("step", "counts"), [("dedup_first", []), ("dedup_counting", ["copies"])]
)
def test_records_with_unique_ids_are_not_shuffled(spark, monkeypatch, step, counts):
    records = claims([*range(500), 7, 7]) + make_dict_rows(
        "claim_id", ("N/A",), (None,)
    )
    dedup_calls = spy(monkeypatch, cleaning, step)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        deduplicated_df = deduplicate_records(
            raw(spark, CLAIMS, records), CLAIMS, *counts
        )
        actual = shown(deduplicated_df, "row_no", "claim_id", *counts)
    expected = [(n + 1, f"C{n}", 3 if n == 7 else 1) for n in range(500)] + [
        (503, "N/A", 2)
    ]
    assert to_multiset(actual) == to_multiset(
        row[: 2 + len(counts)] for row in expected
    )
    assert 5 <= sum(args[0].count() for args, _ in dedup_calls) < 50
