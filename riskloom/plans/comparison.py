"""Candidate models for comparison on a shared hold-out set.

Each scoring function takes the input tables and returns a `prob` for every profile. `score_with_holdout` masks the
held-out labels before calling it, so that the results of different candidates are comparable.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import Predictor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from riskloom.models.learners import factorization_machine
from riskloom.models.preparation import (
    PreprocessingStages,
    label_encoding_stages,
    missing_indicator_stages,
    min_max_scaling_stages,
    sparse_one_hot_stages,
)
from riskloom.models.training import fit_model, filter_labelled, with_true_labels
from riskloom.operators.cohorts import union_all
from riskloom.operators.joins import join_feature_blocks, join_labels, with_merge_hint
from riskloom.plans.augmentation import SELF_TRAINING_POOL, fit_augmented_model
from riskloom.plans.feature_tables import (
    build_features_for_schema,
    full_features,
    get_outcomes,
    build_shared_features,
)
from riskloom.plans.inquiries import inquiry_columns
from riskloom.plans.rfm import learn_frequencies, rfm_features_of_everyone
from riskloom.plans.scoring import fit_transfer_model
from riskloom.plans.settings import DEFAULTS, Settings
from riskloom.runtime import materialize
from riskloom.schema import COHORT, FOLD, HELD_OUT, KEY, OUTCOME, PROB, SIDE
from riskloom.sources.tables import Tables


def get_holdout_persons(
    tables: Tables, fold_assignments: DataFrame, fold: int = 1
) -> DataFrame:
    """Return the keys of the labelled persons in the test split of a predefined fold."""
    persons = filter_labelled(
        with_true_labels(
            join_labels(tables.profiles, with_merge_hint(get_outcomes(tables)), "inner")
        )
    )
    test_split = fold_assignments.filter((col(FOLD) == fold) & (col(SIDE) == "test"))
    return materialize(
        persons.join(with_merge_hint(test_split), KEY, "left_semi").select(KEY)
    )


def score_with_holdout(
    tables: Tables, holdout_keys: DataFrame, score_fn: Callable[[Tables], DataFrame]
) -> DataFrame:
    """Run `score_fn` with the outcomes of `holdout_keys` masked, and prepend `held_out` and `outcome` columns.

    Held-out label rows are kept with a null outcome, because some features depend on whether a label row exists.
    """
    flags = with_merge_hint(holdout_keys.withColumn(HELD_OUT, lit(True)))
    labels = with_merge_hint(get_outcomes(tables))
    masked_outcome = when(col(HELD_OUT).isNull(), col(OUTCOME)).alias(OUTCOME)
    scores = score_fn(
        replace(
            tables,
            targets=join_feature_blocks(get_outcomes(tables), flags).select(
                KEY, masked_outcome
            ),
        )
    )
    flagged = join_labels(join_feature_blocks(scores, flags), labels).fillna(
        False, [HELD_OUT]
    )
    return flagged.select(KEY, HELD_OUT, OUTCOME, *scores.drop(KEY).columns)


def score_main_classifier(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Score with boosted trees on profile, transaction and inquiry features."""
    return _fit_and_score(
        full_features(tables, settings.as_of),
        settings.main.learner(),
        label_encoding_stages(),
    )


def score_shallow_classifier(
    tables: Tables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score with shallow boosted trees on recency, frequency and amount features, plus missing-value indicators."""
    features_df = materialize(
        rfm_features_of_everyone(tables, learn_frequencies(tables), settings.as_of)
    )
    return _fit_and_score(
        features_df, settings.shallow.learner(), missing_indicator_stages()
    )


def score_weighted_classifier(
    tables: Tables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score with the main classifier, fitted on full-weight true labels and down-weighted scene B pseudo-labels."""
    model, augmented = fit_augmented_model(tables, settings)
    is_out_of_pool = ~col(COHORT).isin(*SELF_TRAINING_POOL)
    out_of_pool_tables = replace(
        tables,
        profiles=tables.profiles.filter(is_out_of_pool),
        transactions=tables.transactions.filter(is_out_of_pool),
    )
    without_inquiries = augmented.table.drop(*inquiry_columns(augmented.table.schema))
    features_df = union_all(
        [
            augmented.table,
            build_features_for_schema(out_of_pool_tables, without_inquiries.schema),
        ]
    )
    return model.transform(features_df).select(KEY, PROB)


def score_categorical_regressor(
    tables: Tables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score with squared-loss boosted trees that treat codes as unordered categorical features."""
    features_df = with_true_labels(build_shared_features(tables))
    return (
        fit_transfer_model(features_df, tables.profiles.columns, settings)
        .transform(features_df)
        .select(KEY, PROB)
    )


def score_least_squares_regressor(
    tables: Tables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score with squared-loss boosted trees on label-encoded profile and transaction features."""
    return _fit_and_score(
        build_shared_features(tables),
        settings.least_squares.learner(),
        label_encoding_stages(),
    )


def score_scaled_learner(tables: Tables, learner: Predictor) -> DataFrame:
    """Score with any `pyspark.ml` predictor on encoded, imputed and scaled profile and transaction features."""
    return _fit_and_score(
        build_shared_features(tables), learner, min_max_scaling_stages()
    )


def score_factorization_machine(tables: Tables) -> DataFrame:
    """Score with a factorization machine on sparse profile and transaction vectors."""
    return _fit_and_score(
        build_shared_features(tables), factorization_machine(), sparse_one_hot_stages()
    )


def _fit_and_score(
    table: DataFrame, learner: Predictor, preprocessing: PreprocessingStages
) -> DataFrame:
    return (
        fit_model(with_true_labels(table), learner, preprocessing)
        .transform(table)
        .select(KEY, PROB)
    )
