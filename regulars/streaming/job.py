"""Base classes for streaming jobs: input schemas, checkpointing and a sink that must tolerate batch retries."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from regulars.sources.storage import Scratch, scratch_scope

# State has one entry per user, so use RocksDB to keep it off the heap and checkpoint only the changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder` and resumes from there on restart."""

    inputs: tuple[StructType, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""
        return streams[0]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Apply a micro-batch, numbered from 1, to the output tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, *input_dirs: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query, reading one directory per input.

        `every` is a trigger interval such as "5 minutes". Without it, the query processes all available data and stops.
        """
        options = {"recursiveFileLookup": True} | (
            {"maxFilesPerTrigger": max_files} if max_files else {}
        )
        streams = [
            self.spark.readStream.schema(schema).options(**options).parquet(input_dir)
            for schema, input_dir in zip(self.inputs, input_dirs, strict=True)
        ]
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self._on_batch(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with _use_default_settings(self.spark, _STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self, *input_dirs: str, max_files: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(*input_dirs, max_files=max_files).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_number)


class AggregatingJob(StreamJob):
    """A streaming aggregation job, where each micro-batch holds the new values of the updated keys."""

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        # Evaluating the batch updates the state store, so materialize it exactly once, even if `apply` skips it.
        with scratch_scope(self.spark):
            self.apply(Scratch(self.spark).store(batch_df), batch_number)
