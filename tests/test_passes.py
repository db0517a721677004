"""Tests for the data stored, shuffled and collected during a boosting pass."""

import time
from pathlib import Path

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod

from riskloom.models import boosting, passes
from riskloom.models.learners import Boosting
from riskloom.models.passes import Blocks, task_count, deserialize_payloads
from riskloom.models.training import fit_model, get_learner_model
from riskloom.runtime import materialize, run_concurrently, run_with_core_budget
from riskloom.sources.filesystem import list_names


def _make_training_examples(spark, n_rows):
    features = [
        pmod(F.hash("id", lit(seed)), lit(32)).cast("double") for seed in range(12)
    ]
    label = (pmod(F.hash("id"), lit(64)) < features[0] + features[1]).cast("double")
    df = spark.range(n_rows).select("id", array_to_vector(array(*features)), label)
    return df.toDF("person_id", "features", "train_label")


def test_task_count_equals_core_count_up_to_row_limit(spark):
    n_cores = spark.sparkContext.defaultParallelism
    counts = [
        task_count(spark, n_cores * rows_per_core)
        for rows_per_core in (20_000, 1_000_000, 1_000_001)
    ]
    assert counts == [n_cores, n_cores, 2 * n_cores]


def test_blocks_are_full_and_compressed_and_preserve_all_rows(spark):
    blocks = Blocks.of(
        spark.range(0, 70_000, numPartitions=1), lambda batch: batch[0].to_numpy()
    )
    arrow_table = blocks.table.toArrow()
    keys = list(deserialize_payloads([arrow_table]))
    assert list(map(len, keys)) == [
        passes.BLOCK_ROWS,
        passes.BLOCK_ROWS,
        70_000 - 2 * passes.BLOCK_ROWS,
    ]
    assert (
        np.array_equal(np.concatenate(keys), np.arange(70_000))
        and arrow_table.nbytes < 70_000 * 4
    )


def test_fit_collects_only_splits_and_is_independent_of_task_count(spark, monkeypatch):
    train_df = _make_training_examples(spark, 6000)
    learner = Boosting(4, 3, 0.1, 0.8, trees_per_pass=4).learner()
    sizes = []
    single_task_model = get_learner_model(fit_model(train_df, learner))
    original_to_arrow = type(train_df).toArrow

    def spy_to_arrow(df):
        arrow_table = original_to_arrow(df)
        sizes.append(arrow_table.nbytes)
        return arrow_table

    monkeypatch.setattr(type(train_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(passes, "MIN_TASK_ROWS", 1000)
    assert (
        get_learner_model(fit_model(train_df, learner)).arrays
        == single_task_model.arrays
    )
    assert len(sizes) == 4 and max(sizes) < 3000


def test_fit_retains_one_block_version_and_cleans_up_checkpoints(spark, monkeypatch):
    train_df = materialize(_make_training_examples(spark, 500))
    original_total = Blocks.total
    checkpoint_counts = []
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    initial_checkpoints = set(list_names(spark, checkpoint_dir))

    def spy_total(blocks, aggregate_fn):
        checkpoint_counts.append(
            len(set(list_names(spark, checkpoint_dir)) - initial_checkpoints)
        )
        return original_total(blocks, aggregate_fn)

    monkeypatch.setattr(boosting, "CARRY_EVERY", 1)
    monkeypatch.setattr(Blocks, "total", spy_total)
    model = fit_model(train_df, Boosting(4, 1, 0.1, trees_per_pass=1).learner())
    assert (
        checkpoint_counts == [2] * 5
        and set(list_names(spark, checkpoint_dir)) == initial_checkpoints
    )
    assert model.transform(train_df).filter("prob > 0").count() == 500


def test_fit_merges_blocks_without_changing_trees(spark, monkeypatch):
    train_df = _make_training_examples(spark, 70_000)
    learner = Boosting(2, 2, 0.1, 0.8, trees_per_pass=2).learner()
    original_close, block_counts = Blocks.close, []
    monkeypatch.setattr(
        Blocks,
        "close",
        lambda blocks: block_counts.append(blocks.table.count())
        or original_close(blocks),
    )
    monkeypatch.setattr("riskloom.models.training.task_count", lambda *_: 3)
    multi_task_model = get_learner_model(fit_model(train_df, learner))
    assert block_counts[-1] == 3

    monkeypatch.setattr("riskloom.models.training.task_count", lambda *_: 1)
    assert (
        get_learner_model(fit_model(train_df, learner)).arrays
        == multi_task_model.arrays
    )
    assert block_counts[-1] == 1


def test_core_budget_reduces_task_count_for_concurrent_fits(spark):
    n_cores = spark.sparkContext.defaultParallelism

    def get_task_count():
        return run_concurrently(spark, [lambda: task_count(spark, n_cores * 20_000)])[0]

    assert run_with_core_budget(spark, [get_task_count] * 2) == [(n_cores + 1) // 2] * 2
    assert get_task_count() == n_cores
