"""Input tables and Parquet I/O helpers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import quote
from riskloom.operators.cohorts import of_cohorts
from riskloom.operators.missing import nan_to_null
from riskloom.runtime import in_isolated_session, run_concurrently, new_scratch_path

PROFILES = "person_profiles"
TRANSACTIONS = "shop_transactions"
INQUIRIES = "credit_inquiries"
TARGETS = "person_targets"
FOLD_MEMBERS = "fold_members"

# A write task buffers one row group per open file. Beyond the open file limit, it falls back to sorting the remaining rows.
MAX_OPEN_FILES = 16
ROW_GROUP_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class Tables:
    """The job inputs: one profile per person, two event logs, and one label per labelled person.

    Missing numeric values must be null. For DataFrames not loaded by this package's readers, use `.map(nan_to_null)`.
    """

    profiles: DataFrame
    transactions: DataFrame
    inquiries: DataFrame
    targets: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.profiles.sparkSession

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Tables":
        """Apply `transform` to all four tables concurrently."""
        tables = (self.profiles, self.transactions, self.inquiries, self.targets)
        return Tables(
            *run_concurrently(
                self.spark, [partial(transform, table) for table in tables]
            )
        )

    def of_cohorts(self, *cohorts: str) -> "Tables":
        """Filter profiles and event logs to `cohorts` by each row's own cohort. Labels are not filtered."""
        return replace(
            self,
            profiles=of_cohorts(self.profiles, *cohorts),
            transactions=of_cohorts(self.transactions, *cohorts),
            inquiries=of_cohorts(self.inquiries, *cohorts),
        )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, converting NaN to null."""
    return nan_to_null(spark.read.parquet(path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `{folder}/{name}.parquet`."""
    return read_parquet(spark, f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the four input tables from a directory of Parquet tables."""
    names = (PROFILES, TRANSACTIONS, INQUIRIES, TARGETS)
    return Tables(
        *run_concurrently(
            spark, [partial(read_table, spark, folder, name) for name in names]
        )
    )


def write_partitioned(
    df: DataFrame,
    folder: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    **options: str | bool,
) -> None:
    """Write `df` partitioned by low-cardinality columns, avoiding the sort that Spark would otherwise run first."""
    with in_isolated_session(df) as isolated_df:
        isolated_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
        )
        writer = isolated_df.write.option(
            "parquet.block.size", ROW_GROUP_BYTES
        ).options(**options)
        writer.save(folder, file_format, partitionBy=list(partition_cols))


def materialize_as_parquet(df: DataFrame, partition_by: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory to enable column pruning and predicate pushdown."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "input")
    write_partitioned(df, folder, [partition_by])
    return (
        spark.read.schema(df.schema).parquet(folder).selectExpr(*map(quote, df.columns))
    )
