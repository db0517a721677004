"""Candidate models. Each is trained with the test split of predefined fold 1 held out, then scores every profile.

All queries return `person_id`, `held_out`, `outcome` and `prob`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.learners import logistic_regression
from riskloom.plans import comparison
from riskloom.plans.settings import DEFAULTS, Settings
from riskloom.sources.tables import FOLD_MEMBERS, Tables, read_table, read_tables


def boosted_classifier(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score profiles with the main boosted classifier, using profile, transaction and inquiry features."""
    return _run_holdout_scoring(
        spark, data_dir, partial(comparison.score_main_classifier, settings=settings)
    )


def shallow_boosted_classifier(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score profiles with the shallow boosted classifier, using recency, frequency and amount features."""
    return _run_holdout_scoring(
        spark, data_dir, partial(comparison.score_shallow_classifier, settings=settings)
    )


def weighted_boosted_classifier(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score profiles with the main boosted classifier, also trained on scene B pseudo-labels at half weight."""
    return _run_holdout_scoring(
        spark,
        data_dir,
        partial(comparison.score_weighted_classifier, settings=settings),
    )


def categorical_boosted_regressor(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score profiles with a squared-loss boosted regressor that treats category codes as unordered."""
    return _run_holdout_scoring(
        spark,
        data_dir,
        partial(comparison.score_categorical_regressor, settings=settings),
    )


def least_squares_boosting(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score profiles with a standard squared-loss boosted regressor on encoded features."""
    return _run_holdout_scoring(
        spark,
        data_dir,
        partial(comparison.score_least_squares_regressor, settings=settings),
    )


def scaled_estimator_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score profiles with logistic regression on encoded, imputed and scaled features."""
    return _run_holdout_scoring(
        spark,
        data_dir,
        partial(comparison.score_scaled_learner, learner=logistic_regression()),
    )


def factorization_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score profiles with a factorization machine, which captures pairwise interactions in sparse vectors."""
    return _run_holdout_scoring(spark, data_dir, comparison.score_factorization_machine)


def _run_holdout_scoring(
    spark: SparkSession, data_dir: str, score_fn: Callable[[Tables], DataFrame]
) -> DataFrame:
    tables = read_tables(spark, data_dir)
    holdout_df = comparison.get_holdout_persons(
        tables, read_table(spark, data_dir, FOLD_MEMBERS)
    )
    return comparison.score_with_holdout(tables, holdout_df, score_fn)
