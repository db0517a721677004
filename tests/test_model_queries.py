"""Tests for model-fitting queries, run with few trees: scoring coverage, model quality and label leakage."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, when

from riskloom.functions.columns import feature_columns
from riskloom.models.learners import logistic_regression
from riskloom.plans import comparison
from riskloom.plans.feature_tables import build_features_for_schema, full_features
from riskloom.plans.inquiries import inquiry_columns
from riskloom.queries import evaluation, models
from riskloom.sources.tables import FOLD_MEMBERS, read_table, read_tables
from tests.support import assert_matches_sql, collect_by_key, pairwise_auc

LABELLED_PERSONS_QUERY = """(
    SELECT person_id, outcome FROM person_profiles JOIN person_targets USING (person_id)
    WHERE cohort = 'train_A' AND outcome IN (0, 1))"""
ALL_PERSONS_QUERY = f"""
    SELECT person_id, person_id IN (
        SELECT person_id FROM {LABELLED_PERSONS_QUERY} JOIN fold_members USING (person_id) WHERE fold = 1 AND side = 'test'
    ) AS held_out, outcome
    FROM person_profiles LEFT JOIN person_targets USING (person_id)"""


def _compute_auc(scored_pdf):
    return pairwise_auc(scored_pdf[["prob", "outcome"]].values.tolist())


def _assert_fold_aucs(scored_df):
    scored_pdf = scored_df.toPandas()
    aucs = {
        fold: _compute_auc(fold_pdf) for fold, fold_pdf in scored_pdf.groupby("fold")
    }
    assert sorted(aucs) == [1, 2, 3, 4, 5]
    assert scored_pdf.fold_auc.tolist() == pytest.approx(
        scored_pdf.fold.map(aucs).tolist()
    )
    assert scored_pdf.mean_auc.unique() == pytest.approx([sum(aucs.values()) / 5])
    assert scored_pdf.mean_auc[0] >= 0.65


@pytest.mark.parametrize(
    ("query", "is_boosted", "is_probability"),
    [
        (models.boosted_classifier, True, True),
        (models.shallow_boosted_classifier, True, True),
        (models.weighted_boosted_classifier, True, True),
        (models.categorical_boosted_regressor, True, False),
        (models.least_squares_boosting, True, False),
        (models.scaled_estimator_fit, False, True),
        (models.factorization_machine, False, False),
    ],
)
def test_candidate_models_score_all_persons_and_meet_min_holdout_auc(
    spark, planted_dir, quick, query, is_boosted, is_probability
):
    scored_df = (
        query(spark, planted_dir, settings=quick)
        if is_boosted
        else query(spark, planted_dir)
    )
    assert_matches_sql(scored_df.drop("prob"), ALL_PERSONS_QUERY, planted_dir)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.prob.between(*((0, 1) if is_probability else (-10, 10))).all()
    assert _compute_auc(scored_pdf[scored_pdf.held_out]) >= 0.65


def test_main_model_meets_min_holdout_auc_on_sample_tables(spark, medium_dir, quick):
    scored_pdf = models.boosted_classifier(spark, medium_dir, settings=quick).toPandas()
    assert _compute_auc(scored_pdf[scored_pdf.held_out]) >= 0.65


@pytest.mark.parametrize(
    "candidate",
    [
        comparison.score_main_classifier,
        comparison.score_shallow_classifier,
        comparison.score_weighted_classifier,
        comparison.score_categorical_regressor,
        comparison.score_least_squares_regressor,
        lambda tables, settings: comparison.score_scaled_learner(
            tables, logistic_regression()
        ),
        lambda tables, settings: comparison.score_factorization_machine(tables),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, planted_dir, tables, quick, candidate
):
    holdout_df = comparison.get_holdout_persons(
        tables, read_table(spark, planted_dir, FOLD_MEMBERS)
    )
    is_holdout = col("person_id").isin([row.person_id for row in holdout_df.collect()])
    flipped_outcome = when(is_holdout, 1 - col("outcome")).otherwise(col("outcome"))
    score_fn = partial(candidate, settings=quick)
    before, after = (
        collect_by_key(
            comparison.score_with_holdout(inputs, holdout_df, score_fn), "prob"
        )
        for inputs in (
            tables,
            replace(
                tables, targets=tables.targets.withColumn("outcome", flipped_outcome)
            ),
        )
    )
    assert before == pytest.approx(after, abs=1e-9)


def test_features_can_be_rebuilt_for_subset_without_refitting(spark, small_dir):
    inputs = read_tables(spark, small_dir)
    features_df = full_features(inputs)
    rebuilt_df = build_features_for_schema(
        inputs.map(lambda df: df.where("person_id % 20 = 0")), features_df.schema
    )
    feature_names = feature_columns(features_df)
    assert feature_columns(rebuilt_df) == feature_names
    expected = collect_by_key(features_df.where("person_id % 20 = 0"), *feature_names)
    assert collect_by_key(rebuilt_df, *feature_names) == {
        key: pytest.approx(values) for key, values in expected.items()
    }


@pytest.mark.parametrize(
    "query", [evaluation.cross_validate, evaluation.cross_validate_logistic_boosting]
)
def test_cross_validation_over_contiguous_folds(spark, planted_dir, quick, query):
    scored_df = query(spark, planted_dir, settings=quick)
    folds_sql = f"SELECT person_id, ntile(5) OVER (ORDER BY person_id)::INT AS fold, outcome FROM {LABELLED_PERSONS_QUERY}"
    assert_matches_sql(
        scored_df.select("person_id", "fold", "outcome"), folds_sql, planted_dir
    )
    _assert_fold_aucs(scored_df)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.cross_validate_logistic_regression,
        evaluation.cross_validate_factorization_machine,
    ],
)
def test_cross_validation_of_non_tree_models(spark, planted_dir, query):
    _assert_fold_aucs(query(spark, planted_dir))


def test_validation_excludes_auxiliary_rows_and_matches_final_curve_auc(
    spark, planted_dir, quick
):
    scored_df = evaluation.cross_validate_with_auxiliary(
        spark, planted_dir, settings=quick
    )
    assert_matches_sql(
        scored_df.select("person_id", "outcome"),
        f"FROM {LABELLED_PERSONS_QUERY}",
        planted_dir,
    )
    _assert_fold_aucs(scored_df)

    curves_pdf = evaluation.boosting_auc_curve(
        spark, planted_dir, settings=quick
    ).toPandas()
    aucs = curves_pdf.set_index(["variant", "boost_round"]).mean_auc
    assert sorted(aucs.index) == [
        (variant, n) for variant in ("with_B", "without_B") for n in range(1, 6)
    ]
    assert aucs["with_B", 5] == pytest.approx(scored_df.first().mean_auc)
    assert aucs["without_B", 5] > aucs["without_B", 1]
    assert curves_pdf.curve_mean.tolist() == pytest.approx(
        curves_pdf.groupby("variant").mean_auc.transform("mean").tolist()
    )


def test_transfer_experiment_counts_join_key_in_each_block(
    spark, planted_dir, tables, quick
):
    (report,) = evaluation.transfer_experiment(
        spark, planted_dir, settings=quick
    ).collect()
    n_features = len(feature_columns(full_features(tables.of_cohorts("train_A"))))
    assert (
        report.profile_columns + report.transaction_columns + report.inquiry_columns
        == n_features + 3
    )
    assert report.cv_auc >= 0.65


def test_holdout_auc_uses_only_holdout_rows(spark, planted_dir):
    scored_pdf = evaluation.holdout_validate(spark, planted_dir).toPandas()
    assert scored_pdf.held_out.sum() == pytest.approx(
        0.35 * len(scored_pdf), abs=2 * len(scored_pdf) ** 0.5
    )
    assert scored_pdf.auc.unique() == pytest.approx(
        [_compute_auc(scored_pdf[scored_pdf.held_out])]
    )
    assert scored_pdf.auc[0] >= 0.65


def test_baseline_on_predefined_folds(spark, planted_dir, quick):
    scored_df = evaluation.validate_predefined_folds_baseline(
        spark, planted_dir, settings=quick
    )
    test_rows_sql = f"SELECT fold, person_id, outcome FROM fold_members JOIN {LABELLED_PERSONS_QUERY} USING (person_id) WHERE side = 'test'"
    assert_matches_sql(
        scored_df.select("fold", "person_id", "outcome"), test_rows_sql, planted_dir
    )
    _assert_fold_aucs(scored_df)
