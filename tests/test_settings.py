"""Tests for the production defaults, which other tests override for speed."""

from datetime import date

import pytest

from riskloom.models.learners import factorization_machine
from riskloom.plans.settings import DEFAULTS

pytestmark = pytest.mark.usefixtures("spark")


def test_boosting_default_hyperparameters():
    expected = {
        "main": (150, 5, 0.05, 0.8, "logistic"),
        "shallow": (100, 3, 0.05, 1.0, "logistic"),
        "transfer": (150, 3, 0.1, 1.0, "squared"),
        "least_squares": (100, 3, 0.1, 1.0, "squared"),
        "long_logistic": (500, 5, 0.05, 0.7, "logistic"),
    }
    models = {name: getattr(DEFAULTS, name) for name in expected}
    assert {
        name: (m.n_trees, m.depth, m.rate, m.sample, m.loss)
        for name, m in models.items()
    } == expected
    assert (DEFAULTS.main.learner().n_trees, DEFAULTS.transfer.learner().n_trees) == (
        150,
        150,
    )


def test_factorization_machine_default_hyperparameters():
    learner = factorization_machine()
    assert (learner.n_factors, learner.n_iterations, learner.rate) == (10, 100, 0.001)


def test_pseudo_labelling_blending_and_validation_defaults():
    assert (DEFAULTS.confidence.low, DEFAULTS.confidence.high, DEFAULTS.max_passes) == (
        0.1,
        0.7,
        10,
    )
    assert (DEFAULTS.auxiliary_weight, DEFAULTS.run_folder) == (0.5, None)
    assert DEFAULTS.blend_weights == {"base": 0.2, "augmented": 0.3, "rfm": 0.5}
    assert (DEFAULTS.as_of, DEFAULTS.n_folds, DEFAULTS.holdout_share) == (
        date(2017, 6, 1),
        5,
        0.35,
    )
