"""Shared options, sources, sinks and checkpointing for streaming jobs."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobtrail.functions.times import interval
from jobtrail.sources.keyed_table import KeyedTable
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.schemas import Table
from jobtrail.sources.tables import stream_table
from jobtrail.sources.workspace import IterationCheckpointer

_BYTES_PER_CORE = 128 * 1024 * 1024

# Default to on-disk state (RocksDB) with changelog checkpointing, unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Watermark, trigger, batch size and partitioning options for a streaming job.

    The defaults backfill historical data in any order and then stop. For a live feed, set
    ``interval``, lower ``lateness`` to a few days so that state is evicted, and partition by day.

    Attributes:
        lateness: Watermark delay. Rows this much older than the latest one seen may be dropped.
        interval: Processing-time trigger interval. If unset, the query stops once caught up.
        max_files: Maximum files per micro-batch. The default limit is about 128 MiB per core.
        period: Partition granularity of upserted tables: day, week, month or year.
    """

    lateness: timedelta = timedelta(days=3650)
    interval: timedelta | None = None
    max_files: int | None = None
    period: str = "month"


class StreamJob:
    """A streaming job that reads tables from an input directory and writes to an output directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        input_dir: str,
        output_dir: str | None,
        options: StreamOptions | None,
    ):
        self.spark = spark
        self.name = name
        self.input_dir = input_dir
        self.outputs = Outputs.of(spark, name, input_dir, output_dir)
        self.options = options or StreamOptions()

    def source(self, table: Table) -> DataFrame:
        """Read an input table as a stream with a bounded micro-batch size."""
        if self.options.max_files:
            rate_limit = {"maxFilesPerTrigger": self.options.max_files}
        else:
            num_cores = self.spark.sparkContext.defaultParallelism
            rate_limit = {"maxBytesPerTrigger": num_cores * _BYTES_PER_CORE}
        return stream_table(self.spark, self.input_dir, table, **rate_limit)

    def watermarked(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add an event-time watermark on ``time_col`` using the allowed lateness."""
        return df.withWatermark(time_col, interval(self.options.lateness))

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], time_col: str
    ) -> KeyedTable:
        """Return an output table that micro-batches upsert into."""
        return KeyedTable(
            self.outputs.root / name, schema, keys, time_col, self.options.period
        )

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Write the stream to an append-only Parquet table and return the table's contents."""
        path = (self.outputs.root / name).path
        self._run(df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(df.schema).parquet(path)

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        reduce: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> None:
        """Call ``handler(reduce(batch_df), epoch_id)`` per batch, skipping empty ones after epoch 0.

        Each batch is first materialized in the shared directory. The handler can then reread it
        without recomputing stateful operators, and with adaptive execution, which streaming disables.
        """
        checkpointer = IterationCheckpointer(self.spark, self.name)

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            materialized_df = checkpointer.save(reduce(batch_df))
            if epoch_id == 0 or not materialized_df.isEmpty():
                handler(materialized_df, epoch_id)

        self._run(df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        if self.options.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval(self.options.interval))
        query = self._start(writer)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, setting state store defaults only until it has copied the session config."""
        conf = self.spark.conf
        with _QUERY_START_LOCK:
            unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
            try:
                for key in unset_keys:
                    conf.set(key, _STATE_DEFAULTS[key])
                return writer.start(
                    checkpointLocation=(self.outputs.root / f"_{self.name}").path
                )
            finally:
                for key in unset_keys:
                    conf.unset(key)
