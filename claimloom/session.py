"""SparkSession setup and session-dependent utilities."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen for a load's
    # validation checks can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession tuned for claimloom jobs. The tuning does not affect results.

    Configure cluster size, shuffle partitions and ``spark.checkpoint.dir`` through
    ``spark-submit`` or ``settings``.
    """
    builder = SparkSession.builder.appName("claimloom").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently and return the results in input order.

    Intended for independent Spark actions, such as writing several tables, that would each leave
    most of the cluster idle.
    """
    items = list(items)
    if len(items) == 1:
        return [job(items[0])]
    with started(spark, job, items) as futures:
        return [future.result() for future in futures]


@contextmanager
def started(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit ``job`` for each item to a thread pool, yield the futures and wait for them on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows.

    Unlike ``createDataFrame``, this starts no Python workers and gives the optimizer a size estimate.
    """
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    values = F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))
