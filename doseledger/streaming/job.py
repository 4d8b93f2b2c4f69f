"""Base class and helpers for streaming jobs: file sources, checkpointing and result access."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doseledger.schemas import TableSchema, to_ddl
from doseledger.streaming.copies import drop_local_duplicates


def read_file_stream(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files recursively from `folder`, using `columns` as the schema."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder, file_format)


def build_update_writer(
    df: DataFrame, write_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Build a writer passing new and updated rows to `write_batch`, which must be idempotent."""
    return df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )


class StreamJob(ABC):
    """A streaming job that stores its output, offsets and state in one shared `folder`.

    By default, arbitrarily late rows are accepted, so state is never evicted; use the RocksDB state
    store for large streams. If the producer guarantees a maximum delay, set `max_lateness` (e.g.
    "14 days") to add a watermark that lets deduplicating jobs evict older IDs.
    """

    source: TableSchema

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._max_lateness = max_lateness

    @abstractmethod
    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's sinks by name, given a stream with canonical column names."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def watch(self, folder: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the files under `folder` using the job's source schema."""
        return read_file_stream(
            self.spark, folder, self.source.columns, files_per_batch
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one query per sink, resuming from its checkpoint.

        Without a `trigger_interval` (e.g. "1 minute"), process all available data and stop.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return [
            sink.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, sink in self.outputs(self.source.conform(stream_df)).items()
        ]

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Start the job and await termination. If any query fails, all are stopped."""
        queries = self.start(stream_df, trigger_interval)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def once(
        self, stream_df: DataFrame, id_columns: Sequence[str], event_time_column: str
    ) -> DataFrame:
        """Deduplicate the stream on `id_columns` and `event_time_column`.

        Duplicates are dropped map-side first, so a heavily repeated row cannot overload one task.
        """
        stream_df = drop_local_duplicates(stream_df, [*id_columns, event_time_column])
        if self._max_lateness:
            stream_df = stream_df.withWatermark(event_time_column, self._max_lateness)
        return stream_df.dropDuplicates([*id_columns, event_time_column])
