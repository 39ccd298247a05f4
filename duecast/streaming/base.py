"""Base class and helpers for checkpointed streaming jobs that apply each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duecast.sources.literals import create_small_df
from duecast.storage.files import Location
from duecast.storage.scratch import scratch_scope
from duecast.storage.tables import CommitMetadata, Table

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class TableStream(ABC):
    """A streaming job that updates stored tables in each micro-batch.

    Spark replays the last batch after an interruption. Each table commits the batch ID atomically
    with its data, so a replay skips the tables that have already applied that batch.
    """

    output_mode = "append"

    def __init__(self, location: Location):
        self.location = location
        self.spark = location.spark

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede :meth:`apply_batch`."""
        return source

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def has_output(self) -> bool:
        """Return whether the output tables exist."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, processing only the available data."""
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _use_rocksdb_state_store(self.spark):
            return (
                writer.option("checkpointLocation", (self.location / "checkpoint").path)
                .trigger(**trigger)
                .start()
            )

    def run(self, source: DataFrame, interval: str | None = None) -> None:
        """Call :meth:`start` and await termination. Creates empty tables if no data has ever arrived."""
        self.start(source, interval).awaitTermination()
        if not self.has_output():
            self._run_batch(
                self.prepare(create_small_df(self.spark, [], source.schema.toDDL())), -1
            )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply_batch(batch, batch_id)


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether the batch still needs to be applied to the table."""
    last_batch_id = table.notes.get("batch_id")
    return last_batch_id is None or last_batch_id < batch_id


def batch_metadata(batch_id: int) -> CommitMetadata:
    """Return the commit metadata that marks a batch as applied."""
    return {"batch_id": batch_id}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured, since unbounded state outgrows the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
