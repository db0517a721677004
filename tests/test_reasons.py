"""Tests for score explanations against brute-force Shapley values."""

import math
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest

from riskloom.models.explanation import TreeExplainer
from riskloom.models.trees import Forest
from riskloom.plans import reasons
from riskloom.runtime import materialize
from riskloom.sources.tables import read_tables


def _expected_margin(
    explainer: TreeExplainer, row: np.ndarray, known_groups: tuple[int, ...]
) -> float:
    """Return the expected margin given the row's values for the known feature groups.

    Splits on known groups follow the row. All other splits weight both branches by their training row counts.
    """
    forest = explainer.forest

    def evaluate_subtree(tree: int, node: int, leaves: np.ndarray) -> float:
        if len(leaves) == 1:
            return forest.values[tree, leaves[0]]
        feature = forest.features[tree, node]
        child_leaves = np.split(leaves, 2)
        row_counts = explainer.leaf_rows[tree, child_leaves].sum(axis=1)
        weights = row_counts / max(row_counts.sum(), 1)
        if explainer.groups[feature] in known_groups:
            weights = [
                row[feature] <= forest.limits[tree, node],
                row[feature] > forest.limits[tree, node],
            ]
        return sum(
            weight * evaluate_subtree(tree, 2 * node + 1 + i, child_leaves[i])
            for i, weight in enumerate(weights)
        )

    return explainer.base + sum(
        evaluate_subtree(tree, 0, np.arange(2**forest.depth))
        for tree in range(len(forest.values))
    )


@pytest.mark.parametrize("depth", [1, 3, 4])
def test_contributions_match_brute_force_shapley_values(depth):
    rng = np.random.default_rng(depth)
    groups = np.array([0, 1, 1, 2, 3])
    split_shape = (3, 2**depth - 1)
    x_train = rng.random((200, 5))
    thresholds = np.where(
        rng.random(split_shape) < 0.2, np.inf, rng.random(split_shape)
    )
    forest = Forest(
        rng.integers(0, 5, split_shape),
        thresholds,
        np.ones(split_shape),
        rng.normal(size=(3, 2**depth)),
    )
    leaf_counts = np.stack(
        [
            np.bincount(leaves, minlength=2**depth)
            for leaves in forest.descend(x_train, np.arange(3), depth)
        ]
    )
    explainer = TreeExplainer(-1.0, forest, leaf_counts, groups)

    assert explainer.baseline == pytest.approx(
        -1 + forest.steps(x_train).sum(axis=0).mean()
    )
    for row, contributions in zip(
        x_train[:3], explainer.contributions(x_train[:3]), strict=True
    ):
        expected = np.zeros(4)
        for order in permutations(range(4)):
            expected[list(order)] += np.diff(
                [_expected_margin(explainer, row, order[:size]) for size in range(5)]
            )
        assert contributions == pytest.approx(expected / math.factorial(4))


def test_feature_driving_risk_ranks_first(spark, medium_dir, quick):
    inputs = read_tables(spark, medium_dir)
    targets_df = inputs.profiles.selectExpr(
        "person_id", "int(greatest(var7, var8, 0) > 0.5) AS outcome"
    )
    reasons_df = reasons.explain_rfm_scores(replace(inputs, targets=targets_df), quick)
    unambiguous_df = inputs.profiles.filter(
        "greatest(var7, var8) > 0.6 AND least(var7, var8) < 0.4"
    )
    top_reasons_df = reasons_df.filter("reason_rank = 1").join(
        unambiguous_df, "person_id"
    )
    assert (
        top_reasons_df.selectExpr(
            "avg(int(feature = IF(var7 > var8, 'var7', 'var8')))"
        ).first()[0]
        >= 0.9
    )
