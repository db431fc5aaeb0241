"""Base class for streaming jobs, providing a checkpoint in the warehouse, a trigger and a batch handler."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from helprank.defaults import PARQUET_CODEC
from helprank.session import session_settings
from helprank.sources.warehouse import Warehouse

# State grows with the number of pairs or calls and can never expire, so keep it off-heap in RocksDB.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming job that keeps warehouse tables up to date and resumes from its checkpoint on restart."""

    name: str
    default_interval = "1 minute"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.folder = warehouse.root / "streams" / self.name

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming plan."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent for a given `batch_id`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process new data every `interval` until the returned query is stopped."""
        return self._start(stream_df, processingTime=interval or self.default_interval)

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the job's output."""
        self._start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def _start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )
        with session_settings(stream_df.sparkSession, _STATE_STORE_SETTINGS):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", (self.folder / "checkpoint").uri)
                .start()
            )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs the streaming plan exactly once, as stateful operators require, and moves the remaining
        # work to the main session: the streaming session has no adaptive query execution to handle key skew.
        with self.folder.scratch() as temp_dir:
            staging_path = (temp_dir / "batch").uri
            batch_df.write.parquet(staging_path, compression=PARQUET_CODEC)
            self.process(
                self.warehouse.spark.read.schema(batch_df.schema).parquet(staging_path),
                batch_id,
            )
