"""Tests for ROC AUC, checked against its pairwise definition, and for fold assignment."""

import math
import random
from collections import Counter

import pytest

from riskloom.evaluation.auc import approx_roc_auc_by_column, roc_auc, with_fold_auc
from riskloom.queries.evaluation import approx_roc_auc, kfold_assign_shuffled
from tests.support import collect_by_key, pairwise_auc, run_sql


def test_auc_gives_ties_half_credit(spark):
    scored_df = spark.createDataFrame(
        [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "prob double, outcome int"
    )
    assert tuple(roc_auc(scored_df).first()) == (2, 2, 0.875)


@pytest.mark.usefixtures("as_if_large")
def test_range_partitioned_auc_matches_pairwise_auc(spark):
    rng = random.Random(1)
    edge_case_scores = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, 0.5, 0.5]
    rows = [
        (
            rng.choice("aaaabc"),
            rng.choice([rng.random(), rng.choice(edge_case_scores)]),
            rng.choice([0, 1, None, 2]),
        )
        for _ in range(3000)
    ]
    scored_df = spark.createDataFrame(rows, "model string, prob double, outcome int")
    expected = {
        name: pairwise_auc([row[1:] for row in rows if row[0] == name])
        for name in "abc"
    }
    assert collect_by_key(
        roc_auc(scored_df, by=["model"]), "auc", key="model"
    ) == pytest.approx(expected, abs=1e-12)


def test_mean_auc_skips_single_class_fold(spark):
    rows = [
        (1, 1, 0.2, 0),
        (2, 1, 0.9, 1),
        (3, 2, 0.5, 0),
        (4, 2, 0.5, 1),
        (5, 3, 0.7, 1),
    ]
    scored_df = spark.createDataFrame(
        rows, "person_id long, fold int, prob double, outcome int"
    )
    aucs = collect_by_key(with_fold_auc(scored_df), "fold_auc", "mean_auc")
    assert [aucs[key] for key in (1, 3, 5)] == [(1, 0.75), (0.5, 0.75), (None, 0.75)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_auc_is_close_to_pairwise_auc(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles_pdf = run_sql(
        "FROM person_profiles JOIN person_targets USING (person_id)", data_dir
    ).to_pandas()
    results = approx_roc_auc(spark, data_dir).collect()
    assert len(results) == 108
    for name, n_positive, n_negative, auc in results:
        scored_pdf = profiles_pdf[[name, "outcome"]].dropna()
        assert (n_positive, n_negative) == (
            sum(scored_pdf.outcome == 1),
            sum(scored_pdf.outcome == 0),
        )
        assert auc == pytest.approx(pairwise_auc(scored_pdf.values.tolist()), abs=0.004)


def test_approx_auc_meets_error_bound_on_large_tied_and_skewed_columns(spark):
    base_df = spark.range(400_000).selectExpr(
        "int(rand(1) < 0.02) AS outcome", "randn(2) + outcome AS smooth"
    )
    df = base_df.selectExpr(
        "*", "exp(20 * smooth) AS skewed", "greatest(smooth, 1) AS tied"
    )
    columns = ["smooth", "skewed", "tied"]
    exact_aucs = {name: roc_auc(df, name).first().auc for name in columns}
    approx_aucs = collect_by_key(
        approx_roc_auc_by_column(df, columns), "approx_auc", key="column_name"
    )
    assert approx_aucs == pytest.approx(exact_aucs, abs=0.004)


def test_random_folds_are_balanced_in_both_halves_of_key_range(spark, medium_dir):
    folds = [
        fold
        for _, fold in sorted(
            collect_by_key(kfold_assign_shuffled(spark, medium_dir), "fold").items()
        )
    ]
    for subset in (folds, folds[: len(folds) // 2], folds[len(folds) // 2 :]):
        sizes = Counter(subset)
        assert sorted(sizes) == [1, 2, 3, 4, 5]
        assert all(
            abs(size - len(subset) / 5) <= 2 * math.sqrt(len(subset))
            for size in sizes.values()
        )
