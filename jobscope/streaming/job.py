"""Base classes for the streaming jobs."""

from abc import ABC, abstractmethod
from threading import Lock
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobscope.session import local_settings, set_conf_defaults
from jobscope.storage import KeyedTable

# State never expires, so keep it on disk in RocksDB and upload only each batch's changelog.
# Row count tracking is disabled because it adds a read before every write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = Lock()


class StreamingJob(ABC):
    """A streaming query whose checkpoint and output table are both stored in `folder`."""

    # Input table names, in the order that `start` takes their streams.
    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. `trigger` is passed to `DataStreamWriter.trigger` (default: `availableNow`)."""
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query captures the session config at startup, so these settings can be unset right afterwards.
        with _START_LOCK:
            applied_keys = set_conf_defaults(
                self.spark, _STATE_STORE_SETTINGS | local_settings(self.spark)
            )
            try:
                return writer.trigger(**(trigger or {"availableNow": True})).start()
            finally:
                for key in applied_keys:
                    self.spark.conf.unset(key)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter: ...


class UpsertingJob(StreamingJob):
    """A streaming job that upserts each micro-batch's changed rows by `keys`."""

    keys: ClassVar[tuple[str, ...]]
    _output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.keys)

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _changes(self, *streams: DataFrame) -> DataFrame: ...

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self._changes(*streams)
            .writeStream.outputMode(self._output_mode)
            .foreachBatch(self._store)
        )
