"""Exactly-once micro-batch writes to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.store import Transaction, Store

BatchHandler = Callable[[DataFrame, Transaction], object]


def start_stream(
    stream_df: DataFrame, store: Store, apply_batch: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Start an update-mode query that calls ``apply_batch`` in one transaction per micro-batch.

    Each commit records the batch ID, so a batch that Spark replays after a restart is not
    applied twice. The Spark checkpoint is stored alongside the tables.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().properties.get("batch", -1):
            # Already committed, but Spark must still run the batch to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as txn:
            apply_batch(batch_df, txn)
            txn.properties["batch"] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
