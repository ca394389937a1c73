"""Read a directory as a stream and commit each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.sources.filesystem import Folder
from claimloom.sources.scratch import short_lived_scratch
from claimloom.sources.store import Change, Snapshot, TableStore

BatchHandler = Callable[[DataFrame, TableStore], Mapping[str, Snapshot]]

FILES_PER_BATCH = 1000

_CHECKPOINT_DIR = "_checkpoint"


def read_feed(
    spark: SparkSession, feed_dir: str, ddl: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that appear in ``feed_dir``, with a fixed schema."""
    reader = spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def start_stream(
    stream: DataFrame,
    root: str,
    initial_snapshots: Mapping[str, Snapshot],
    batch_handler: BatchHandler,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that writes each micro-batch as one commit to the store at ``root``.

    Each commit records its batch id, which makes writes idempotent: if the job stops after a commit
    but before Spark checkpoints it, the replayed batch is skipped. The checkpoint is kept inside
    the store so the two cannot be mismatched. A store supports one stream, and other jobs may write
    to it only between batches.

    Args:
        stream: The streaming DataFrame.
        root: The store's directory, on storage shared by the whole cluster.
        initial_snapshots: The table snapshots used to initialize a new store.
        batch_handler: Writes a batch's changes and returns the snapshots to commit.
        trigger_interval: An interval such as ``"5 minutes"``. If unset, the stream processes the
            available data and stops.
        output_mode: ``complete`` for a streaming aggregation.
    """
    store = TableStore(stream.sparkSession, root)
    if not store.version:
        store.commit(initial_snapshots)
    elif not initial_snapshots.keys() <= store.snapshots.keys():
        raise ValueError(
            f"{root} belongs to another job: it holds {sorted(store.snapshots)}"
        )
    elif store.last_batch_id >= 0 and not Folder(store.spark, root).holds(
        _CHECKPOINT_DIR
    ):
        raise ValueError(
            f"{root} has lost its checkpoint, so new batches would be taken for old"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_store = TableStore(store.spark, root)
        if batch_id > current_store.last_batch_id:
            with short_lived_scratch(store.spark):
                current_store.commit(batch_handler(batch_df, current_store), batch_id)
        else:
            # Spark commits aggregation state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/{_CHECKPOINT_DIR}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def start_aggregate_stream(
    aggregated_df: DataFrame,
    root: str,
    table_name: str,
    trigger_interval: str | None = None,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Overwrite a table with a small streaming aggregate on each batch, after ``postprocess``."""

    def overwrite_table(batch_df: DataFrame, store: TableStore) -> dict[str, Snapshot]:
        # Evaluating the batch commits its state; ``postprocess`` might do so twice, or not at all.
        cached_df = batch_df.persist()
        try:
            cached_df.count()
            return store.write(Change(table_name, postprocess(cached_df)))
        finally:
            cached_df.unpersist()

    initial_snapshots = {table_name: Snapshot.like(postprocess(aggregated_df))}
    return start_stream(
        aggregated_df,
        root,
        initial_snapshots,
        overwrite_table,
        trigger_interval,
        "complete",
    )
