"""Run a streaming query over all available data, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.session import scoped_settings
from shoptrail.storage.scratch import scratch_scope
from shoptrail.storage.table import get_listing_settings

BatchHandler = Callable[[DataFrame, str], None]


def drain(
    stream: DataFrame, progress: str, handler: BatchHandler, mode: str = "append"
) -> None:
    """Pass all unprocessed rows to ``handler(batch, load_id)``, checkpointing to ``progress``.

    An interrupted micro-batch is replayed on the next run with the same rows and the same load
    id, which lets the handler apply it exactly once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch, f"{query_id}-{batch_id}")

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
    )
    with scoped_settings(
        stream.sparkSession, get_listing_settings(stream.sparkSession)
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
