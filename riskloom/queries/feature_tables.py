"""Queries for long-format model feature tables, feature backtests and the category count export."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.reshape import TEXT_VALUE, features_to_long
from riskloom.operators.trailing import month_starts
from riskloom.plans import exports, feature_tables, rfm
from riskloom.plans.settings import ANCHOR_DATE
from riskloom.runtime import new_scratch_path
from riskloom.schema import COHORT, KEY, OUTCOME
from riskloom.sources.tables import read_tables

_PERSON_COLUMNS = (KEY, COHORT, OUTCOME)


def base_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned profile, transaction and inquiry features of the scoring pool, with labels."""
    return features_to_long(
        feature_tables.build_base_feature_table(read_tables(spark, data_dir)),
        _PERSON_COLUMNS,
    )


def rfm_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scene A's recency, frequency and monetary (RFM) features from the profiles and both logs."""
    return features_to_long(
        rfm.rfm_feature_table(read_tables(spark, data_dir)), _PERSON_COLUMNS
    ).drop(TEXT_VALUE)


def rfm_transfer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM features shared by scenes A and B."""
    table = rfm.rfm_transfer_feature_table(read_tables(spark, data_dir))
    return features_to_long(table, _PERSON_COLUMNS).drop(TEXT_VALUE)


def rfm_feature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scene A's wide point-in-time RFM features at four quarterly anchor dates, excluding later events."""
    return rfm.rfm_backtest(
        read_tables(spark, data_dir), month_starts(ANCHOR_DATE, 10)[::3]
    )


def export_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both logs' unpruned category counts as wide tables and return a per-column summary."""
    output_dir = new_scratch_path(spark, "category-counts")
    exports.export_category_counts(read_tables(spark, data_dir), output_dir)
    return exports.summarize_export(spark, output_dir)
