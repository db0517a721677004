"""Parquet tables bucketed by person to avoid shuffles in joins and full scans in key lookups."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from riskloom.operators.joins import semi_join_members
from riskloom.operators.profiling import ColumnStatsObserver
from riskloom.schema import KEY
from riskloom.sources.filesystem import (
    exists,
    list_names,
    qualify_path,
    read_json_record,
    write_json_record,
)

# Maximum number of keys for predicate pushdown, which lets the Parquet reader skip pages with no matching keys.
MAX_PUSHED_KEYS = 1000

_LAYOUT = "_layout"
# Spark encodes the bucket ID in the file name suffix.
_BUCKET_FILE = re.compile(r"part-.*_(\d+)\.c\d+\..*parquet")


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table hash-bucketed by key into `n_buckets` buckets, each stored as one file sorted by key.

    Intended for tables with few rows per person. Aggregate event logs first, or hot keys will skew bucket sizes.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    n_buckets: int

    @classmethod
    def write(
        cls,
        table: DataFrame,
        folder: str,
        n_buckets: int,
        observer: ColumnStatsObserver | None = None,
    ) -> "BucketedTable":
        """Write `table` to a new directory, optionally collecting column statistics with `observer`."""
        spark = table.sparkSession
        if exists(spark, folder):
            raise FileExistsError(f"{folder} already exists.")
        partitioned_df = table.repartition(n_buckets, KEY)
        observer_context = (
            observer.watching(partitioned_df)
            if observer
            else nullcontext(partitioned_df)
        )
        with observer_context as df, _temp_catalog_table(df.sparkSession) as table_name:
            df.write.bucketBy(n_buckets, KEY).sortBy(KEY).saveAsTable(
                table_name, "parquet", path=qualify_path(spark, folder)
            )
        bucketed = cls(spark, folder, table.schema.toNullable(), n_buckets)
        write_json_record(
            spark,
            f"{folder}/{_LAYOUT}",
            {"schema": bucketed.schema.jsonValue(), "n_buckets": n_buckets},
        )
        return bucketed

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "BucketedTable":
        """Open an existing bucketed table written by any session."""
        layout = read_json_record(spark, f"{folder}/{_LAYOUT}")
        return cls(
            spark, folder, StructType.fromJson(layout["schema"]), layout["n_buckets"]
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The full table, with bucketing metadata so Spark treats it as already partitioned by key."""
        with _temp_catalog_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {self.n_buckets} BUCKETS LOCATION :folder",
                args={"folder": qualify_path(self.spark, self.folder)},
            )
            return self.spark.table(table_name).to(self.schema)

    def rows_of(self, persons: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in `persons`, reading only the buckets those keys hash to."""
        keys_df = (
            persons.select(col(KEY).try_cast(self.schema[KEY].dataType))
            .dropna()
            .distinct()
        )
        key_buckets_df = keys_df.withColumn(
            "bucket", pmod(F.hash(KEY), lit(self.n_buckets))
        )
        key_rows = key_buckets_df.take(MAX_PUSHED_KEYS + 1)
        if len(key_rows) <= MAX_PUSHED_KEYS:
            return self._buckets({row.bucket for row in key_rows}).filter(
                col(KEY).isin([row[KEY] for row in key_rows])
            )
        return semi_join_members(
            self._buckets(
                {
                    row.bucket
                    for row in key_buckets_df.select("bucket").distinct().collect()
                }
            ),
            keys_df,
        )

    def _buckets(self, numbers: set[int]) -> DataFrame:
        paths = [
            f"{self.folder}/{match[0]}"
            for match in self._files
            if int(match[1]) in numbers
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    @cached_property
    def _files(self) -> list[re.Match]:
        return list(
            filter(
                None, map(_BUCKET_FILE.fullmatch, list_names(self.spark, self.folder))
            )
        )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary catalog table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps its files.
    """
    table_name = f"riskloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
