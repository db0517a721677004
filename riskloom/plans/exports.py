"""Wide-table exports of unpruned category counts from both logs, for teams that do their own feature selection."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from riskloom.functions.sql import literal, quote
from riskloom.operators.categories import CategoryCounts, categories_from_schema
from riskloom.operators.cohorts import union_all
from riskloom.operators.reshape import COLUMN_NAME, stack
from riskloom.plans import inquiries, transactions
from riskloom.runtime import run_concurrently
from riskloom.schema import KEY
from riskloom.sources.publishing import PublishedFolder
from riskloom.sources.tables import INQUIRIES, TRANSACTIONS, Tables

DICTIONARY = "dictionary"

_DICTIONARY_SCHEMA = pa.schema(
    dict.fromkeys(["source", COLUMN_NAME, "category", "stored_name"], pa.string())
)


def export_category_counts(tables: Tables, folder: str) -> None:
    """Publish three Parquet tables in `folder`, overwriting any previous export.

    `shop_transactions` has one zero-filled row of deduplicated counts per buyer, and `credit_inquiries` has one row
    per profile. `dictionary` maps each `source` and `stored_name` to its `column_name` and raw `category` value.
    """
    spark = tables.spark

    def export_source(
        source: str, count_fn: Callable[[], CategoryCounts]
    ) -> list[tuple[str, str, str, str]]:
        wide_df = count_fn().wide()
        _output_folder(spark, folder, source).publish(wide_df.write.parquet)
        return [
            (source, *category, category.name)
            for category in categories_from_schema(wide_df.schema)
        ]

    count_fns = {
        TRANSACTIONS: partial(transactions.all_category_counts, tables.transactions),
        INQUIRIES: partial(
            inquiries.all_category_counts, tables.inquiries, tables.profiles
        ),
    }
    exported = run_concurrently(
        spark, [partial(export_source, *args) for args in count_fns.items()]
    )
    entries = [
        dict(zip(_DICTIONARY_SCHEMA.names, entry, strict=True))
        for source_entries in exported
        for entry in source_entries
    ]
    dictionary_df = spark.createDataFrame(
        pa.Table.from_pylist(entries, _DICTIONARY_SCHEMA)
    )
    _output_folder(spark, folder, DICTIONARY).publish(
        dictionary_df.coalesce(1).write.parquet
    )


def summarize_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export and return its data dictionary with summary statistics for each column.

    The statistics are `n_persons` in the table, `n_nonzero` (persons with a non-zero count), `total_count`,
    `max_count` and `top_person_id` (the smallest key with the maximum count, or null if that count is 0).
    """

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(*_output_folder(spark, folder, name).files())

    def unpivot_counts(source: str) -> DataFrame:
        wide_df = read_table(source).withColumn("source", lit(source))
        names = [name for name in wide_df.columns if name not in (KEY, "source")]
        stack_columns = {
            "stored_name": ("STRING", list(map(literal, names))),
            "n": ("BIGINT", list(map(quote, names))),
        }
        return stack(wide_df, [KEY, "source"], stack_columns)

    group_keys = ["source", "stored_name"]
    # Pre-aggregate by count value: this leaves few rows per column, so the top person is cheap to find.
    histogram = union_all(map(unpivot_counts, (TRANSACTIONS, INQUIRIES))).groupBy(
        *group_keys, "n"
    )
    histogram = histogram.agg(count("*").alias("n_persons"), F.min(KEY).alias(KEY))
    is_nonzero = col("n") > 0
    stats = histogram.groupBy(*group_keys).agg(
        F.sum("n_persons").alias("n_persons"),
        F.sum(when(is_nonzero, col("n_persons"))).alias("n_nonzero"),
        F.sum(col("n") * col("n_persons")).alias("total_count"),
        F.max("n").alias("max_count"),
        max_by(when(is_nonzero, col(KEY)), "n").alias("top_person_id"),
    )
    summary = (
        read_table(DICTIONARY)
        .join(stats, group_keys, "left")
        .select(*_DICTIONARY_SCHEMA.names, *stats.columns[2:])
    )
    return summary.fillna(0, ["n_persons", "n_nonzero", "total_count", "max_count"])


def _output_folder(spark: SparkSession, folder: str, name: str) -> PublishedFolder:
    return PublishedFolder(spark, folder, name, ".parquet")
