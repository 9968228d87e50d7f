"""Start checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.session import session_settings


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming query with the given checkpoint, trigger and partition settings.

    Attributes:
        progress_folder: Checkpoint location for the query's offsets and state, on shared storage.
            Restarting with the same location resumes from the checkpoint.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the
            query processes all available input and stops, which suits a scheduled job.
        partitions: Number of state partitions, which cannot change after the first start.
            Defaults to the session's number of shuffle partitions.
    """

    progress_folder: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. After a failure, ``write_batch`` may receive the same batch again."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        # A streaming query retains the session configuration it was started with.
        with session_settings(stream.sparkSession, shuffle_conf):
            return (
                stream.writeStream.outputMode(output_mode)
                .foreachBatch(write_batch)
                .option("checkpointLocation", self.progress_folder)
                .trigger(**trigger)
                .start()
            )
