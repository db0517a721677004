"""Column profiling, pruning and imputation for the wide profile table."""

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.functions import columns
from riskloom.operators import missing, pruning
from riskloom.operators.profiling import approx_cardinality, column_roles
from riskloom.operators.reshape import COLUMN_NAME, features_to_long, pack_columns
from riskloom.plans.feature_tables import build_profile_block
from riskloom.schema import (
    COHORT,
    KEY,
    PROFILE_CATEGORIES,
    PROFILE_MEASURES,
    PROFILE_TAIL,
    TAIL_VALUES,
)
from riskloom.sources.tables import PROFILES, read_table


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles in long format, excluding constant, sparse, single-valued and year-like columns."""
    return features_to_long(build_profile_block(read_table(spark, data_dir, PROFILES)))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which profile columns are constant or entirely null."""
    return _pruning_report(spark, data_dir, pruning.is_constant(), "n_rows", "n_filled")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which profile columns are non-null in less than 20% of rows."""
    non_null_fraction = pruning.non_null_fraction().alias("filled_share")
    return _pruning_report(
        spark, data_dir, pruning.is_sparse(), "n_filled", non_null_fraction
    )


def drop_value_or_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which profile columns contain nulls and exactly one distinct non-null value."""
    return _pruning_report(
        spark, data_dir, pruning.is_single_value_with_nulls(), "n_null", "n_filled"
    )


def drop_year_like_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which numeric profile columns have more than 90% of their non-null values above 2000."""
    return _pruning_report(
        spark, data_dir, pruning.is_year_like(), "n_filled", "n_above"
    )


def drop_mostly_zero_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which profile columns are zero in more than 80% of rows."""
    nonzero_fraction = pruning.nonzero_fraction().alias("nonzero_share")
    return _pruning_report(
        spark, data_dir, pruning.is_mostly_zero(), "n_nonzero", nonzero_fraction
    )


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which profile columns the encoders and the transfer model treat as categorical."""
    return column_roles(read_table(spark, data_dir, PROFILES))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each profile column, per cohort and overall."""
    return approx_cardinality(read_table(spark, data_dir, PROFILES), scope=COHORT)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select profile features in a stable order: named measures, categorical columns, then the rest."""
    profiles_df = read_table(spark, data_dir, PROFILES)
    column_groups = (
        PROFILE_MEASURES,
        PROFILE_CATEGORIES,
        columns.feature_columns(profiles_df),
    )
    return columns.select_features(profiles_df, *column_groups)


def fill_column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's numeric `PROFILE_TAIL` columns as an array, filling missing values with 0."""
    profiles_df = read_table(spark, data_dir, PROFILES)
    filled_df = missing.fill_column_range(profiles_df, PROFILE_TAIL)
    return pack_columns(
        filled_df, profiles_df.columns[PROFILE_TAIL], TAIL_VALUES
    ).select(KEY, TAIL_VALUES)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing profile values with -1 or '-1' and pack the numeric `PROFILE_TAIL` columns into an array."""
    profiles_df = read_table(spark, data_dir, PROFILES)
    return pack_columns(
        missing.fill_missing(profiles_df),
        profiles_df.columns[PROFILE_TAIL],
        TAIL_VALUES,
    ).drop(COHORT)


def _pruning_report(
    spark: SparkSession, data_dir: str, drop_condition: Column, *stats: Column | str
) -> DataFrame:
    report_df = pruning.prune_columns(
        read_table(spark, data_dir, PROFILES), drop_condition
    ).report
    return report_df.select(COLUMN_NAME, *stats, "dropped")
