"""Tests for the pipelined booster: agreement with reference calculations and Spark job count."""

import math

import numpy as np
import pytest

from riskloom.evaluation.auc import roc_auc
from riskloom.models import boosting
from riskloom.models.binning import N_BINS, Binning
from riskloom.models.learners import Boosting
from riskloom.models.passes import Blocks, deserialize_payloads
from riskloom.models.preparation import label_encoding_stages, vectorize
from riskloom.models.training import fit_model, get_learner_model
from riskloom.models.trees import L2_PENALTY, compute_leaf_values, compute_split_gains
from riskloom.runtime import materialize
from riskloom.schema import VECTOR
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def vectors(spark):
    """Return vectorized data with an interaction: risk is high only when both x1 and x20 are high."""
    df = spark.range(6000).selectExpr(
        "id AS person_id",
        *(f"rand({seed}) AS x{seed}" for seed in (1, 20, 300, 4000)),
        "int(rand(50000) < IF(x1 > 0.5 AND x20 > 0.5, 0.9, 0.05)) AS outcome",
        "IF(id < 4000, double(outcome), NULL) AS train_label",
    )
    return materialize(vectorize(materialize(df), label_encoding_stages()))


def test_single_stump_takes_newton_step_on_weighted_soft_labels(spark):
    df = spark.range(100).selectExpr(
        "id AS person_id",
        "double(id >= 40) AS x",
        "IF(id < 40, 0.1D, 0.8D) AS train_label",
        "IF(id < 40, 1D, 0.5D) AS weight",
    )
    scores = collect_by_key(
        fit_model(
            df, Boosting(1, 1, 0.5, trees_per_pass=1).learner(), label_encoding_stages()
        ).transform(df),
        "prob",
    )
    prior = (4 + 24 + 0.5) / (70 + 1)
    for person_id, weight, label in ((0, 40, 0.1), (99, 30, 0.8)):
        step = (
            0.5 * weight * (label - prior) / (weight * prior * (1 - prior) + L2_PENALTY)
        )
        assert scores[person_id] == pytest.approx(
            1 / (1 + (1 - prior) / prior * math.exp(-step)), abs=1e-4
        )


def test_split_gains_match_formula_and_respect_min_leaf_size():
    gradients = [3, -1, -4, 1, -3]
    hessians = [1, 1, 2, 2, 2]
    row_counts = [1, 2, 3, 4, 2]
    gains, sizes = compute_split_gains(
        np.array([[gradients], [hessians], [row_counts]], float), np.array([0, 3, 5]), 2
    )
    assert gains[0] == pytest.approx(
        [0, 4 / 3 + 16 / 3 - 4 / 5, 0, 1 / 3 + 9 / 3 - 4 / 5, 0]
    )
    assert sizes[0, 3].tolist() == [4, 2]


def test_leaf_values_account_for_earlier_trees_in_group():
    rng = np.random.default_rng(0)
    gradients = rng.normal(size=200)
    hessians = rng.random(200)
    leaf_masks = np.eye(4)[rng.integers(0, 4, (3, 200))]
    leaf_gradients = np.einsum("tra,r->ta", leaf_masks, gradients)
    pair_hessians = np.einsum("tra,urb,r->taub", leaf_masks, leaf_masks, hessians)
    for leaf_mask, leaf_values in zip(
        leaf_masks, compute_leaf_values(leaf_gradients, pair_hessians, 0.7)
    ):
        assert leaf_values == pytest.approx(
            -0.7 * (gradients @ leaf_mask) / (hessians @ leaf_mask + L2_PENALTY)
        )
        gradients = gradients + hessians * (leaf_mask @ leaf_values)


def test_150_deep_trees_learn_interaction_in_few_jobs(spark, vectors):
    spark.sparkContext.setJobGroup("pipelined fit", "")
    model = fit_model(vectors, Boosting(150, 5, 0.05, 0.8, trees_per_pass=8).learner())
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("pipelined fit")) < 40
    )

    forest = get_learner_model(model).forest
    assert forest.values.shape == (150, 32) and forest.gains[:, 0].all()
    assert len({tuple(thresholds) for thresholds in forest.limits}) > 140
    assert (
        roc_auc(model.transform(vectors.where("train_label IS NULL"))).first().auc
        > 0.88
    )


def test_single_class_with_constant_features_gives_constant_score(spark):
    df = spark.range(3).selectExpr("id AS person_id", "1D AS x", "0D AS train_label")
    scores = collect_by_key(
        fit_model(
            df, Boosting(3, 2, 0.1, trees_per_pass=2).learner(), label_encoding_stages()
        ).transform(df),
        "prob",
    )
    assert len(set(scores.values())) == 1 and 0 < scores[0] < 0.125


def test_bin_edges_are_exact_quantiles_on_large_table(spark, as_if_large):
    n_rows = 50_000
    features = [
        "sqrt(id)",
        "id % 3",
        "7",
        *(f"double(id = {row_id})" for row_id in range(4)),
    ]
    df = spark.range(n_rows).selectExpr(
        f"array({', '.join(features)}) AS {VECTOR}", "xxhash64(id) AS draw"
    )
    continuous, tied, constant, *rare = (
        edges.tolist() for edges in Binning.of(df, n_rows).borders
    )
    assert rare == [[0]] * 4 and tied == [0, 1] and constant == []
    assert continuous == pytest.approx(
        np.quantile(np.sqrt(np.arange(n_rows)), np.arange(N_BINS) / N_BINS), rel=1e-12
    )


@pytest.mark.parametrize("n_rows", [4000, 40_000])
def test_split_separates_rare_third_level_from_second(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id AS person_id",
        "greatest(id % 100 - 97, 0) AS x",
        "double(id % 100 = 99) AS train_label",
    )
    model = fit_model(
        df,
        Boosting(1, 1, 1.0, loss="squared", trees_per_pass=1).learner(),
        label_encoding_stages(),
    )
    scores = collect_by_key(
        model.transform(df.where("person_id BETWEEN 97 AND 99")), "prob"
    )
    assert scores == pytest.approx({97: 0, 98: 0, 99: 1}, abs=0.03)


def _sequential_margins(
    features: np.ndarray, labels: np.ndarray, config: Boosting
) -> np.ndarray:
    """Return reference margins from sequential Newton boosting, with no sampling and gradients recomputed per tree."""
    is_labelled = ~np.isnan(labels)
    thresholds = np.quantile(features[is_labelled], np.arange(N_BINS) / N_BINS, axis=0)
    goes_left = (features[:, None, :] <= thresholds).reshape(len(features), -1)

    def compute_updates(
        node_mask: np.ndarray, row_stats: np.ndarray, depth: int
    ) -> np.ndarray:
        total = row_stats[:, node_mask].sum(axis=1, keepdims=True)
        left = row_stats[:, node_mask] @ goes_left[node_mask]
        parent_score, *child_scores = (
            sums[0] ** 2 / (sums[1] + L2_PENALTY)
            for sums in (total, left, total - left)
        )
        gains = (sum(child_scores) - parent_score) * (
            np.minimum(left[2], total[2] - left[2]) >= config.min_leaf_rows
        )
        if depth == 0 or gains.max() <= 0:
            return node_mask * -config.rate * total[0] / (total[1] + L2_PENALTY)
        return sum(
            compute_updates(
                node_mask & (goes_left[:, gains.argmax()] == is_left),
                row_stats,
                depth - 1,
            )
            for is_left in (True, False)
        )

    mean = np.nanmean(labels)
    is_logistic = config.loss == "logistic"
    margins = np.full(len(labels), math.log(mean / (1 - mean)) if is_logistic else mean)
    for _ in range(config.n_trees):
        scores = 1 / (1 + np.exp(-margins)) if is_logistic else margins
        row_stats = np.stack(
            [
                np.nan_to_num(scores - labels),
                scores * (1 - scores) if is_logistic else is_labelled,
                is_labelled,
            ]
        )
        margins = margins + compute_updates(
            np.ones(len(labels), bool), row_stats * is_labelled, config.depth
        )
    return margins


@pytest.mark.parametrize(
    "trees",
    [
        Boosting(150, 5, 0.05, 0.8, trees_per_pass=8),
        Boosting(30, 3, 0.1, loss="squared", trees_per_pass=1),
    ],
    ids=["deep logistic", "shallow squared"],
)
def test_holdout_loss_is_close_to_sequential_boosting(vectors, trees):
    scored_pdf = fit_model(vectors, trees.learner()).transform(vectors).toPandas()
    features = np.stack([vector.toArray() for vector in scored_pdf.features])
    is_holdout = scored_pdf.train_label.isna()
    margins = _sequential_margins(features, scored_pdf.train_label.to_numpy(), trees)
    sequential_scores = (
        1 / (1 + np.exp(-margins)) if trees.loss == "logistic" else margins
    )

    def compute_loss(scores: np.ndarray) -> float:
        errors = np.abs(scores - scored_pdf.outcome)[is_holdout]
        return np.mean(-np.log1p(-errors) if trees.loss == "logistic" else errors**2)

    assert compute_loss(scored_pdf.prob) <= 1.03 * compute_loss(sequential_scores)


def test_margin_checkpoints_limit_tree_traversal_without_changing_model(
    vectors, monkeypatch
):
    learner = Boosting(12, 2, 0.1, 0.8, trees_per_pass=2).learner()
    original_total = Blocks.total
    checkpointed_tree_counts = []
    baseline_model = get_learner_model(fit_model(vectors, learner))

    def spy_total(blocks, aggregate_fn):
        checkpointed_tree_counts.append(
            next(deserialize_payloads([blocks.table.toArrow()])).n_trees
        )
        return original_total(blocks, aggregate_fn)

    monkeypatch.setattr(boosting, "CARRY_EVERY", 4)
    monkeypatch.setattr(Blocks, "total", spy_total)
    assert (
        get_learner_model(fit_model(vectors, learner)).arrays == baseline_model.arrays
    )
    assert checkpointed_tree_counts == [0, 0, 0, 0, 4, 4, 8, 8]


def test_multistage_aggregation_sums_across_many_partitions(spark):
    blocks = Blocks.of(
        spark.range(0, 50_000, numPartitions=11).where("id < 40000"),
        lambda batch: batch[0].to_numpy(),
    )
    (sums_by_parity,) = blocks.total(lambda keys: (np.bincount(keys % 2, keys),))
    assert sums_by_parity.tolist() == [
        sum(range(0, 40_000, 2)),
        sum(range(1, 40_000, 2)),
    ]
