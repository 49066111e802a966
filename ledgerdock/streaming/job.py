"""Base class for streaming jobs, providing checkpointing and micro-batch naming."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerdock.sources.table import Table


class StreamJob(ABC):
    """A streaming job that publishes its output to ``table``.

    After a failure, Spark replays the last micro-batch under the same name. The tables store that name as an
    idempotency key, so each write takes effect exactly once.

    Input records must include ``record_no`` and ``batch_date`` unless a job documents otherwise.
    """

    table: Table
    output_mode = "append"

    def transform(self, records: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``apply``."""
        return records

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Process the micro-batch identified by ``batch_name`` and publish the results."""

    def writer(self, records: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a stream writer that resumes from ``checkpoint_dir``, ready for a trigger and ``start()``."""
        return (
            self.transform(records)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, _micro_batch_name(batch_df, batch_id)
                )
            )
        )

    def catch_up(self, records: DataFrame, checkpoint_dir: str) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.writer(records, checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()


def _micro_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    # A new checkpoint resets the batch IDs but also gets a new query ID, so names never collide.
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}/{batch_id}"
