"""Helpers for running streaming queries with exactly-once table writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.inputs import stream_source
from tickerloom.sources.tables import Table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch; a larger backlog is split across batches.
        poll_seconds: If set, keep running and poll for files at this interval. Otherwise stop when caught up.
    """

    files_per_batch: int = 10_000
    poll_seconds: int | None = None

    def read(self, spark: SparkSession, source: str, table_name: str) -> DataFrame:
        """Read the source table as a streaming DataFrame."""
        return stream_source(spark, source, table_name, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        target: str,
        checkpoint_name: str,
    ) -> None:
        """Pass each micro-batch to `on_batch`, resuming from the named checkpoint in `target`."""
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{target}/progress/{checkpoint_name}"
        )
        query = writer.foreachBatch(on_batch).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW_TRIGGER = TriggerConfig()


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return True if the micro-batch has not yet been committed to the table.

    Spark can replay the last batch after a restart. Writers commit `batch=batch_id` with their rows,
    which makes replays idempotent: only tables that have not committed the batch are written.
    """
    return not table.exists or table.properties["batch"] < batch_id
