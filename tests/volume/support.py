"""Helpers for testing the I/O and shuffle volume of jobs. All rows built here are synthetic."""

from datetime import datetime

from pyspark.sql import DataFrameWriter

from claimloom.plans.changes import Stamp
from claimloom.schema import CLAIMS
from claimloom.sources.warehouse import init_warehouse
from tests.support import stored

EARLIER = datetime(2025, 1, 1)
NOW = Stamp(datetime(2025, 7, 1))

# Broadcast joins stay enabled, but every table and key set exceeds the threshold.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def claims(claim_numbers, **overrides):
    return [{"claim_id": f"C{number}", **overrides} for number in claim_numbers]


def make_populated_warehouse(spark, base_dir, num_claims):
    warehouse = init_warehouse(spark, str(base_dir / "warehouse"))
    rows = claims(range(num_claims), created_at=EARLIER, updated_at=EARLIER)
    warehouse.save(CLAIMS.name, stored(spark, CLAIMS, rows))
    return warehouse


def spy(monkeypatch, module, name):
    """Patch a function and return a list that records the ``(args, kwargs)`` of each call."""
    calls, original = [], getattr(module, name)

    def record_call(*args, **kwargs):
        calls.append((args, kwargs))
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, record_call)
    return calls


def make_scan_counter(spark, monkeypatch):
    """Return a function that counts subsequent file scans whose path contains a given substring."""
    scanned_paths, df_class = [], type(spark.range(0))

    def patch_action(cls, name, get_df):
        original_action = getattr(cls, name)

        def record_scans(self, *args, **kwargs):
            leaves = get_df(self)._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scanned_paths.extend(list(leaf.relation().inputFiles())[:1])
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, record_scans)

    for name in ("collect", "count", "isEmpty"):
        patch_action(df_class, name, lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return lambda substring: sum(substring in path for path in scanned_paths)
