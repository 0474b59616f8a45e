"""Base class for streaming jobs: query startup, backlog processing and step numbering."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import is_local, create_local_df, shuffle_partitions
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import staging_scope
from tallyhouse.sources.tables import AppendTable, KeyedTable

# Unlike Spark's default timestamp encoding, this one supports predicate pushdown.
_TABLE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# Serializes job startup so that session settings do not leak between jobs.
_QUERY_START_LOCK = Lock()


class Flow(NamedTuple):
    """A streaming query definition: a stream and the handler called with each micro-batch and its step."""

    name: str
    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    output_mode: str = "append"


class StreamJob:
    """A job that watches the `inbox` directory and stores its tables and checkpoints under `output`.

    Every table write is a commit identified by a step number. Spark retries an incomplete micro-batch
    with the same rows and batch ID, and commits are idempotent, which gives exactly-once semantics.
    Micro-batches use even step numbers, reserving the odd number after each for `close`.
    """

    # The schema of the job's main table, and the session settings that its queries require.
    schema: str
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        self.spark = spark
        self.inbox = inbox
        self.output = output
        self.batch_bytes: int | None = None
        self.remember_files = timedelta(days=36_500)

    def flows(self) -> list[Flow]:
        """Return the job's streaming query definitions."""
        raise NotImplementedError

    def main_table(self) -> AppendTable | KeyedTable:
        """Return the job's main output table."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""
        stored = self.main_table().read()
        schema = StructType.fromDDL(self.schema)
        return (
            create_local_df(self.spark, [], schema)
            if stored is None
            else stored.select(*schema.names)
        )

    def reader(self) -> DataStreamReader:
        """Return a stream reader for `inbox`. Set `batch_bytes` to split a backlog into batches, oldest files first.

        Spark keeps each file name in memory for `remember_files`, and ignores files that are older than the
        newest file by more than that. Reduce it only if no file can arrive that late.
        """
        reader = self.spark.readStream.option(
            "maxFileAge", f"{self.remember_files.total_seconds():.0f}s"
        )
        return (
            reader.option("maxBytesPerTrigger", self.batch_bytes)
            if self.batch_bytes
            else reader
        )

    def close(self) -> None:
        """Flush buffered state. Call this on a stopped job whose input has ended."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries, triggering every `interval` (e.g. "5 minutes"), or with `availableNow` if omitted."""
        Folder(self.spark, self.inbox).make()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {**_TABLE_SETTINGS, **self._one_machine_settings(), **self.settings}
        with _QUERY_START_LOCK, _session_settings(self.spark, settings):
            return [
                flow.stream.writeStream.outputMode(flow.output_mode)
                .option("checkpointLocation", f"{self.output}/checkpoints/{flow.name}")
                .foreachBatch(_make_batch_handler(flow.handle))
                .trigger(**trigger)
                .start()
                for flow in self.flows()
            ]

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available input, and stop."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def catch_up_at_once(self) -> None:
        """Run `catch_up` in a single micro-batch, which is required when the input files are unordered."""
        previous_batch_bytes, self.batch_bytes = self.batch_bytes, None
        try:
            self.catch_up()
        finally:
            self.batch_bytes = previous_batch_bytes

    def _one_machine_settings(self) -> dict[str, str]:
        """Return local-mode settings that avoid state file overhead that only pays off on a cluster.

        On a local filesystem the default checkpoint file manager spawns processes for every file rename,
        and having more state partitions than cores adds files to every micro-batch but no parallelism.
        """
        if not (
            is_local(self.spark)
            and Folder(self.spark, self.output).uri.startswith("file:")
        ):
            return {}
        num_partitions = min(
            shuffle_partitions(self.spark), self.spark.sparkContext.defaultParallelism
        )
        return {
            "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_MANAGER,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }


def _make_batch_handler(
    handler: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staging_scope(batch.sparkSession):
            handler(batch, 2 * batch_id)

    return process_batch


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries clone the session at startup, so they retain the overrides."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
