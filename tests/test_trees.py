"""Tests for vectorized tree traversal against a row-by-row reference implementation."""

import tracemalloc

import numpy as np
import pytest

from riskloom.models.trees import Forest


def _forest(n_trees: int) -> Forest:
    rng = np.random.default_rng(0)
    split_shape = (n_trees, 15)
    thresholds = np.where(
        rng.random(split_shape) < 0.2, np.inf, rng.integers(0, 8, split_shape)
    )
    return Forest(
        rng.integers(0, 3, split_shape),
        thresholds,
        np.zeros(split_shape),
        rng.random((n_trees, 16)),
    )


@pytest.mark.parametrize("n_rows", [0, 1, 203])
@pytest.mark.parametrize("value_type", [np.uint8, float])
def test_leaf_values_match_row_by_row_traversal(n_rows, value_type):
    forest = _forest(5)
    rows = np.random.default_rng(1).integers(0, 9, (n_rows, 3)).astype(value_type)

    def get_leaf_value(tree, row):
        node = 0
        while node < 15:
            node = (
                2 * node
                + 1
                + (row[forest.features[tree, node]] > forest.limits[tree, node])
            )
        return forest.values[tree, node - 15]

    assert forest.steps(rows).tolist() == [
        [get_leaf_value(tree, row) for row in rows] for tree in range(5)
    ]


def test_traversal_peak_memory_is_close_to_output_size():
    forest, rows = _forest(100), np.zeros((10_000, 3))
    tracemalloc.start()
    output_bytes = forest.steps(rows).nbytes
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * output_bytes
