"""Union and split cohorts. A row's cohort is identified by a column, never by row position."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from riskloom.schema import COHORT, COHORTS, KEY, TRAIN_B, WEIGHT

AUXILIARY_WEIGHT = 0.5


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_cohorts(cohort_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union one DataFrame per cohort, tagging each row with its source cohort."""
    return union_all(
        df.withColumn(COHORT, lit(cohort)) for cohort, df in cohort_dfs.items()
    )


def of_cohorts(df: DataFrame, *cohorts: str) -> DataFrame:
    """Filter rows to the given cohorts."""
    return df.filter(col(COHORT).isin(*cohorts))


def split_cohorts(
    df: DataFrame, cohorts: Iterable[str] = COHORTS
) -> dict[str, DataFrame]:
    """Return one DataFrame per cohort, all with the same schema."""
    return {cohort: of_cohorts(df, cohort) for cohort in cohorts}


def with_cohort_weight(
    df: DataFrame, weight: float = AUXILIARY_WEIGHT, auxiliary_cohort: str = TRAIN_B
) -> DataFrame:
    """Add a training weight: `weight` for the auxiliary cohort and 1 for all other rows."""
    return df.withColumn(
        WEIGHT, when(col(COHORT) == auxiliary_cohort, float(weight)).otherwise(1.0)
    )


def with_masked_key(df: DataFrame, auxiliary_cohort: str = TRAIN_B) -> DataFrame:
    """Add `masked_id`: 0 for the auxiliary cohort, otherwise the key. The original key is preserved for joins."""
    return df.withColumn(
        "masked_id", when(col(COHORT) == auxiliary_cohort, 0).otherwise(col(KEY))
    )
