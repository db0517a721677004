"""Queries for ranking metrics, drift, data quality audits, fold assignment and model validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.evaluation import auc
from riskloom.evaluation.blend_weights import rank_blend_weights
from riskloom.evaluation.folds import with_contiguous_folds, with_random_folds
from riskloom.evaluation.monitoring import column_drift, gains_table
from riskloom.functions.columns import NUMERIC, feature_columns
from riskloom.models.learners import factorization_machine, logistic_regression
from riskloom.models.preparation import (
    label_encoding_stages,
    min_max_scaling_stages,
    sparse_one_hot_stages,
)
from riskloom.operators.cohorts import union_all
from riskloom.operators.joins import join_labels
from riskloom.operators.reshape import COLUMN_NAME
from riskloom.plans import audit, experiments, selection, validation
from riskloom.plans.settings import DEFAULTS, Settings
from riskloom.runtime import new_scratch_path
from riskloom.schema import COHORT, FOLD, KEY, OUTCOME, PROB, SCENE_A, SIDE
from riskloom.sources.tables import (
    FOLD_MEMBERS,
    PROFILES,
    TARGETS,
    read_table,
    read_tables,
)

# Profile ratios that increase with risk, used as the baseline a model must outperform.
RISK_RATIOS = ("var7", "var8", "var9")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each profile risk ratio."""
    auc_by_column = auc.roc_auc_by_column(
        _profiles_with_outcome(spark, data_dir), RISK_RATIOS
    )
    return auc_by_column.withColumnRenamed(COLUMN_NAME, "score_column")


def roc_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the ratio `var9` on each predefined fold's test split, and the mean across folds."""
    fold_members = read_table(spark, data_dir, FOLD_MEMBERS)
    scores = _profiles_with_outcome(spark, data_dir).select(
        KEY, OUTCOME, col("var9").alias(PROB)
    )
    test_scores = fold_members.filter(col(SIDE) == "test").join(scores, KEY)
    # Add an unscored placeholder row per fold so folds with no scored, labelled test rows are still reported.
    return auc.roc_auc_by_fold(
        union_all([test_scores, fold_members.select(FOLD).distinct()])
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate AUC of every numeric profile column for feature screening."""
    profiles = _profiles_with_outcome(spark, data_dir)
    return auc.approx_roc_auc_by_column(profiles, feature_columns(profiles, *NUMERIC))


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table of bad outcomes per decile of the ratio `var9`."""
    return gains_table(
        _profiles_with_outcome(spark, data_dir).withColumnRenamed("var9", PROB)
    )


def scene_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each profile column's distribution drift from scene A (the training domain) to scene B."""
    return column_drift(
        read_table(spark, data_dir, PROFILES), is_new=~col(COHORT).isin(*SCENE_A)
    )


def audit_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and write out the rows of each table that feature generation would skip, duplicate or misattribute."""
    return audit.audit_delivery(
        read_tables(spark, data_dir), new_scratch_path(spark, "audit")
    )


def tune_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search blend weights in steps of 0.1 and rank by AUC, using the three risk ratios as proxy model scores."""
    score_columns = dict(zip(DEFAULTS.blend_weights, RISK_RATIOS, strict=True))
    return rank_blend_weights(_profiles_with_outcome(spark, data_dir), score_columns)


def select_best_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return out-of-fold scores for four learners on the same folds, and the best learner's scene A test scores."""
    return selection.select_best_model(read_tables(spark, data_dir), settings=settings)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign persons with a label row to five contiguous folds in key order."""
    return with_contiguous_folds(read_table(spark, data_dir, TARGETS).select(KEY))


def kfold_assign_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign persons with a label row to five reproducible random folds."""
    return with_random_folds(read_table(spark, data_dir, TARGETS).select(KEY))


def cross_validate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return out-of-fold scores and AUC for least-squares boosting on contiguous folds."""
    tables = read_tables(spark, data_dir)
    learner = settings.least_squares.learner()
    return experiments.cross_validate_contiguous(
        tables, learner, label_encoding_stages(), settings.n_folds
    )


def cross_validate_logistic_boosting(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return out-of-fold scores and AUC for the `long_logistic` boosting configuration on scaled features."""
    tables = read_tables(spark, data_dir)
    learner = settings.long_logistic.learner()
    return experiments.cross_validate_contiguous(
        tables, learner, min_max_scaling_stages(), settings.n_folds
    )


def cross_validate_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores and AUC for logistic regression on scaled features."""
    return experiments.cross_validate_contiguous(
        read_tables(spark, data_dir), logistic_regression(), min_max_scaling_stages()
    )


def cross_validate_factorization_machine(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return out-of-fold scores and AUC for a factorization machine on sparse vectors."""
    tables = read_tables(spark, data_dir)
    return experiments.cross_validate_contiguous(
        tables, factorization_machine(), sparse_one_hot_stages()
    )


def cross_validate_with_auxiliary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return out-of-fold scores and AUC on scene A, adding pseudo-labelled scene B to every training fold."""
    return experiments.cross_validate_with_auxiliary(
        read_tables(spark, data_dir), settings
    )


def holdout_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores for logistic regression on scaled features, and the AUC on a reproducible 35% holdout set."""
    return experiments.holdout_validate(
        read_tables(spark, data_dir), logistic_regression()
    )


def boosting_auc_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cross-validated AUC after each boosting iteration, with and without pseudo-labelled scene B."""
    return experiments.auc_curves(read_tables(spark, data_dir), settings)


def transfer_experiment(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pruned block's feature count and the cross-validated AUC with scene B as auxiliary data."""
    return experiments.transfer_experiment(read_tables(spark, data_dir), settings)


def validate_predefined_folds_baseline(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return test scores and AUC on each predefined fold for the baseline model, trained without scene B."""
    fold_members = read_table(spark, data_dir, FOLD_MEMBERS)
    folds = validation.folds_from_members(read_tables(spark, data_dir), fold_members)
    return validation.validate_baseline(
        folds, new_scratch_path(spark, "predictions"), settings
    )


def _profiles_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_labels(
        read_table(spark, data_dir, PROFILES), read_table(spark, data_dir, TARGETS)
    )
