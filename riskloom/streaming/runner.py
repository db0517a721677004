"""Starting and resuming streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.upserts import UpsertTable
from riskloom.streaming.sinks import AppendSink, UpsertSink

# State never expires, so keep it on disk in RocksDB with changelog checkpointing. Session config takes precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming transformation and its upsert keys. Without keys, output rows are appended.

    Each job owns a directory, with its checkpoint in `checkpoint/` and its output in `table/`. A keyed job may also
    have a `finish` callback; see `UpsertSink`.
    """

    transform: Callable[..., DataFrame]
    keys: Sequence[str] = ()
    finish: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        stream: DataFrame | Sequence[DataFrame],
        folder: str,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query that updates the table in `folder`, resuming from its checkpoint if one exists.

        Args:
            stream: The input stream, or one stream for each argument of `transform`.
            folder: The job's directory.
            trigger_interval: Processing-time interval, such as "1 minute". If omitted, the job processes all
                available data and stops.
            state_partitions: Number of state store partitions; defaults to `spark.sql.shuffle.partitions`. It cannot
                change after the first run, and every partition adds overhead to each micro-batch, even when empty.
        """
        streams = [stream] if isinstance(stream, DataFrame) else stream
        spark = streams[0].sparkSession
        writer = self._sink(spark, folder).writer(self.transform(*streams))
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _session_settings(spark, settings):
            return writer.option("checkpointLocation", f"{folder}/checkpoint").start()

    def seed(self, df: DataFrame, folder: str) -> None:
        """Seed a keyed table before the first run. This is a no-op if the table already has a commit."""
        table = UpsertTable(df.sparkSession, f"{folder}/table", self.keys)
        if table.latest_change() is None:
            table.upsert(df, "seed")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the table in `folder` as of its last completed micro-batch."""
        return self._sink(spark, folder).read()

    def _sink(self, spark: SparkSession, folder: str) -> AppendSink | UpsertSink:
        table_path = f"{folder}/table"
        return (
            UpsertSink(UpsertTable(spark, table_path, self.keys), self.finish)
            if self.keys
            else AppendSink(spark, table_path)
        )


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config so that a streaming query copies it at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
