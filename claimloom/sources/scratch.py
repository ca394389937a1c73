"""Scratch space on the cluster's shared storage, where results survive executor loss."""

from __future__ import annotations

import itertools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from claimloom.sources.filesystem import TemporaryFolder

# Compression codec for tables and table-sized intermediate results.
COMPACT_CODEC = "zstd"

_WORKSPACE_FOLDER: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    if folder := _WORKSPACE_FOLDER.get():
        return f"{folder}/{prefix}-{uuid.uuid4().hex}"
    return TemporaryFolder(spark, _get_checkpoint_dir(spark), prefix).location


def _materialize_to_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and return the DataFrame read back.

    This evaluates it once, truncates its lineage, freezes non-deterministic columns, and gives
    later steps column pruning and accurate size statistics for join planning.
    """
    return _materialize_to_parquet(
        df, f"{create_scratch_folder(df.sparkSession, prefix)}/rows", compression
    )


def materialize_with_metrics(
    df: DataFrame, prefix: str, *metrics: Column
) -> tuple[DataFrame, Row]:
    """Run :func:`materialize` with ``COMPACT_CODEC`` and compute named aggregates in the same pass.

    The metrics are collected in the write tasks, which Spark counts once even if they are retried.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *metrics), prefix, COMPACT_CODEC
    )
    return materialized_df, Row(**observation.get)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Its DataFrames must not be used afterwards."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), "short-lived")
    token = _WORKSPACE_FOLDER.set(folder.location)
    try:
        yield
    finally:
        _WORKSPACE_FOLDER.reset(token)
        folder.remove()


class Workspace:
    """Scratch space for one job's intermediate results, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), prefix)
        self._steps = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is only read inside the ``with`` block."""
        return _materialize_to_parquet(
            df, f"{self._folder.location}/{next(self._steps)}"
        )
