"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def run_until_caught_up(stream: DataFrame, name: str, checkpoint: str, apply, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop.

    ``apply(batch_df, batch_id)`` runs once per micro-batch; the batch is cached while it
    runs, since the jobs read it more than once.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
