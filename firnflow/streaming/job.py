"""Run a streaming query that writes to a stored table."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firnflow.sinks.append_table import AppendTable
from firnflow.sinks.keyed_table import KeyedTable

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and output table.

    Attributes:
        folder: Location of the job's tables and checkpoint. Start the job with the same folder to resume it.
        knows_its_end: Whether the source supports the ``availableNow`` trigger. Python data sources do not.
    """

    stream: DataFrame
    folder: str
    table: KeyedTable | AppendTable
    handle_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    knows_its_end: bool = True

    @classmethod
    def upserting(
        cls,
        aggregates: DataFrame,
        folder: str,
        name: str,
        key: Sequence[str],
        n_buckets: int = 1,
    ) -> "StreamJob":
        """Create a job that upserts the changed rows of a streaming aggregation into table ``name``."""
        table = KeyedTable(
            aggregates.sparkSession,
            f"{folder}/{name}",
            dict(aggregates.dtypes),
            key[0],
            n_buckets,
        )
        return cls(
            aggregates,
            folder,
            table,
            lambda batch, batch_id: table.upsert(batch, key, batch_id),
            "update",
        )

    def start(self, every: str) -> StreamingQuery:
        """Start the query in the background with the given trigger interval, such as ``"5 minutes"``."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        query = (
            self._start(availableNow=True)
            if self.knows_its_end
            else self.start(every="0 seconds")
        )
        try:
            if self.knows_its_end:
                query.awaitTermination()
            else:
                query.processAllAvailable()
        finally:
            query.stop()
        return self.table.read()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.handle_batch)
            .trigger(**trigger)
        )
        with _stream_defaults(self.stream.sparkSession):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark options while a query starts and copies the session config.

    State partitions are not coalesced at runtime, so their number is based on the cluster's default parallelism.
    """
    defaults = {
        **_ROCKSDB_STATE_CONF,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    with _QUERY_START_LOCK:
        unset_options = [
            name for name in defaults if spark.conf.get(name, None) is None
        ]
        for name in unset_options:
            spark.conf.set(name, defaults[name])
        try:
            yield
        finally:
            for name in unset_options:
                spark.conf.unset(name)
