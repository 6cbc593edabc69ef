"""Checkpoint and trigger configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.session import session_settings
from wakeline.sources.storage import NumberedFolders, exists

# Interval between checkpoints, in seconds.
CHECKPOINT_INTERVAL = 60

# State never expires, so store it on disk with RocksDB rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Run:
    """A streaming job's checkpoint location and trigger interval in seconds."""

    checkpoint: str
    interval: int | None = CHECKPOINT_INTERVAL

    @classmethod
    def until_drained(cls, checkpoint: str) -> "Run":
        """Create a run that processes all available data and then stops, suitable for scheduled jobs."""
        return cls(checkpoint, interval=None)

    def must_have_written(self, output_path: str) -> None:
        """Reject a new checkpoint for existing output, since its first batches would be skipped as replays."""
        if not exists(SparkSession.active(), f"{self.checkpoint}/offsets"):
            raise ValueError(
                f"{output_path} was written under another checkpoint than {self.checkpoint}"
            )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this run's checkpoint and trigger."""
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.interval} seconds")

    def each_batch(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        sink: NumberedFolders,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``batch_handler`` must commit each micro-batch to ``sink`` by batch ID."""
        spark = df.sparkSession
        if sink.numbers():
            self.must_have_written(sink.path)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if output_mode != "append" and exists(spark, sink.folder(batch_id)):
                # The output is already committed, but the batch must still be evaluated to update aggregation state.
                batch_df.write.format("noop").mode("append").save()
            else:
                batch_handler(batch_df, batch_id)

        missing_settings = {
            key: value
            for key, value in _STATE_STORE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, missing_settings):
            return (
                self.writer(df)
                .outputMode(output_mode)
                .foreachBatch(process_batch)
                .start()
            )
