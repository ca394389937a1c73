"""Publish output for downstream tools as plain Parquet at a stable path."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.session import run_concurrently
from claimloom.sources.filesystem import Folder

CURRENT_DIR = "current"


def publish(
    spark: SparkSession,
    out_dir: str,
    datasets: Mapping[str, DataFrame],
    partition_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write each dataset to ``<out_dir>/current/<name>`` and return the DataFrames read back.

    All datasets are staged and then renamed into place, so a failed run changes nothing and output
    from two runs is never mixed. The previous output is archived as ``<out_dir>/_until-<time>``.
    """
    folder = Folder(spark, out_dir)
    staging_dir = f"_draft-{uuid.uuid4().hex}"

    def write_dataset(name: str) -> None:
        datasets[name].write.parquet(
            f"{out_dir}/{staging_dir}/{name}", partitionBy=list(partition_by)
        )

    run_concurrently(spark, write_dataset, datasets)
    if folder.holds(CURRENT_DIR):
        folder.rename(CURRENT_DIR, f"_until-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
    folder.rename(staging_dir, CURRENT_DIR)
    return {
        name: spark.read.schema(df.schema).parquet(f"{out_dir}/{CURRENT_DIR}/{name}")
        for name, df in datasets.items()
    }
