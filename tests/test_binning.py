"""Tests for candidate pruning in quantile binning."""

import math

import numpy as np
import pytest

from riskloom.models import binning
from riskloom.models.binning import N_BINS, Binning, _is_near_quantile
from riskloom.runtime import materialize


@pytest.mark.parametrize("n_rows", [20_001, 33_333])
def test_candidate_filter_is_selective_and_keeps_all_quantile_ranks(spark, n_rows):
    value_counts_df = spark.range(n_rows).selectExpr(
        "id AS rank", "id + 1 AS end", "1L AS count"
    )
    candidate_ranks = {
        row.rank for row in value_counts_df.filter(_is_near_quantile(n_rows)).collect()
    }
    quantile_positions = [step / N_BINS * (n_rows - 1) for step in range(N_BINS + 1)]
    assert candidate_ranks >= {
        round_fn(pos)
        for pos in quantile_positions
        for round_fn in (math.floor, math.ceil)
    }
    assert len(candidate_ranks) <= 4 * len(quantile_positions)


def test_binning_ranks_few_values_and_matches_full_ranking(spark, monkeypatch):
    n_rows, materialized_dfs = 40_003, []
    feature_exprs = [
        "sqrt(id)",
        "hash(id)",
        "id % 32",
        "id % 33",
        "IF(id % 999 = 0, -id, 0)",
        "IF(id % 2 = 0, 0D, -0D)",
    ]
    input_df = spark.range(0, 50_000, numPartitions=7).filter(f"id < {n_rows}")
    input_df = input_df.selectExpr(f"array({', '.join(feature_exprs)}) AS features")
    monkeypatch.setattr(
        binning,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    actual = Binning.of(input_df, n_rows)
    assert materialized_dfs[0].count() < n_rows / 4

    monkeypatch.setattr(binning, "ONE_TASK_ROWS", n_rows)
    expected = Binning.of(input_df, n_rows)
    assert list(map(list, actual.borders)) == list(map(list, expected.borders))
    assert np.array_equal(actual.usual, expected.usual)
