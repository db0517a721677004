"""Prune low-information feature columns.

A rule is a predicate on a row of `column_stats`, so any number of rules share one scan. If the table is being
written anyway, its statistics can be collected during the write with no extra scan.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from riskloom.operators.profiling import (
    MEASURES,
    YEAR_FLOOR,
    ColumnStatsObserver,
    column_stats,
    observed_stats_to_df,
)
from riskloom.operators.reshape import COLUMN_NAME
from riskloom.runtime import materialize, new_scratch_path

# The metrics required by `is_mostly_zero`.
ZERO_MEASURES = ("n_nonzero",)


class PruningResult(NamedTuple):
    """The pruned table, and a report of every feature's statistics with a `dropped` flag."""

    table: DataFrame
    report: DataFrame


def prune_columns(
    df: DataFrame, rule: Column, year_floor: float = YEAR_FLOOR
) -> PruningResult:
    """Drop the feature columns that match `rule`. Combine rules with `|`."""
    return prune_by_stats(df, materialize(column_stats(df, above=year_floor)), rule)


def materialize_pruned(
    df: DataFrame, rule: Column, metrics: Collection[str] = MEASURES
) -> PruningResult:
    """Materialize and prune `df` in one pass, collecting the `metrics` that `rule` uses during the write."""
    spark = df.sparkSession
    observer = ColumnStatsObserver(metrics)
    path = new_scratch_path(spark, "block")
    with observer.watching(df) as observed_df:
        observed_df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return prune_by_stats(
        materialized_df, observed_stats_to_df(spark, observer.findings, metrics), rule
    )


def prune_by_stats(df: DataFrame, stats_df: DataFrame, rule: Column) -> PruningResult:
    """Drop the feature columns of `df` whose precomputed statistics in `stats_df` match `rule`."""
    report_df = stats_df.withColumn("dropped", rule)
    dropped_columns = [
        row[COLUMN_NAME]
        for row in report_df.filter("dropped").select(COLUMN_NAME).collect()
    ]
    return PruningResult(df.drop(*dropped_columns), report_df)


def non_null_fraction() -> Column:
    """Return the fraction of rows in which a column is non-null."""
    return col("n_filled") / col("n_rows")


def nonzero_fraction() -> Column:
    """Return the fraction of rows in which a column is anything but numeric 0."""
    return col("n_nonzero") / col("n_rows")


def is_constant() -> Column:
    """Match columns that are all null, or have one distinct value and no nulls."""
    return (col("n_filled") == 0) | (~col("varies") & (col("n_null") == 0))


def is_single_value_with_nulls(strings_only: bool = False) -> Column:
    """Match columns that contain nulls and exactly one distinct non-null value."""
    rule = ~col("varies") & (col("n_filled") > 0) & (col("n_null") > 0)
    return rule & (col("kind") == "string") if strings_only else rule


def is_sparse(min_share: float = 0.2) -> Column:
    """Match columns whose non-null fraction is below `min_share`."""
    return non_null_fraction() < min_share


def is_year_like(max_share: float = 0.9) -> Column:
    """Match columns where more than `max_share` of non-null values exceed the year floor. Large amounts also match."""
    return col("n_above") / greatest("n_filled", lit(1)) > max_share


def is_mostly_zero(min_share: float = 0.2) -> Column:
    """Match columns whose non-zero fraction is below `min_share`. Nulls and strings count as non-zero."""
    return nonzero_fraction() < min_share


def is_uninformative() -> Column:
    """Match columns that are constant, sparse, single-valued with nulls, or year-like."""
    return is_constant() | is_sparse() | is_single_value_with_nulls() | is_year_like()


def has_name_in(*columns: str) -> Column:
    """Match the given columns by name. Add `& ~has_name_in(...)` to a rule to exempt them."""
    return col(COLUMN_NAME).isin(*columns)
