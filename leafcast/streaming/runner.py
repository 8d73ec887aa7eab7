"""Write streams to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from leafcast.sources.store import StoredTable, TableStore


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> None:
    """Process all available micro-batches, each in one store transaction, and return.

    With a ``trigger_interval`` such as ``"5 minutes"``, keep polling for new files instead. The
    checkpoint is kept in the store's directory, so a later run resumes where this one stopped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch:
            with store.change(batch_id):
                process_batch(batch_df)
        else:
            # The previous run stopped between the store commit and the checkpoint commit. The
            # replayed batch must still be evaluated so that stateful operators save their state.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{store.folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    updates: DataFrame,
    store: TableStore,
    table: StoredTable,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append a stream of updates to a keyed table and return the table's current rows."""
    run_stream(
        updates, store, lambda batch_df: store.append(table, batch_df), trigger_interval
    )
    return store.read(table)
