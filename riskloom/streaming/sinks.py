"""Streaming table sinks with exactly-once semantics across failures and restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.runtime import materialize
from riskloom.sources.upserts import UpsertTable


@dataclass(frozen=True)
class AppendSink:
    """A sink that appends every row of a stream to a Parquet table."""

    spark: SparkSession
    folder: str

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends `df`."""
        return df.writeStream.format("parquet").option("path", self.folder)

    def read(self) -> DataFrame:
        """Return the rows of all completed micro-batches."""
        return self.spark.read.parquet(self.folder)


@dataclass(frozen=True)
class UpsertSink:
    """A sink that upserts changed rows into a table with one row per key.

    `finish` transforms each micro-batch before the write. It receives a static DataFrame, so any batch operation works.
    """

    table: UpsertTable
    finish: Callable[[DataFrame], DataFrame] | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts `df`."""
        return df.writeStream.outputMode("update").foreachBatch(self._write_batch)

    def read(self) -> DataFrame:
        """Return each key's row as of the last completed micro-batch."""
        return self.table.read()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.finish:
            self.table.upsert(self.finish(materialize(batch_df)), f"batch-{batch_id}")
        elif not self.table.upsert(batch_df, f"batch-{batch_id}"):
            # A replayed micro-batch whose rows were already written must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
