"""Tests that deserialized blocks are summed with built-in NumPy dtypes, which NumPy's fast paths require."""

import pickle
from unittest.mock import Mock

import numpy as np

from riskloom.models import boosting
from riskloom.models.binning import Binning


def test_leaf_sums_use_builtin_dtypes(monkeypatch):
    binning = Binning([np.arange(3)], np.zeros(1, np.uint8))
    bins = np.arange(200, dtype=np.uint8)[:, None] % 4
    block = boosting._Block(
        bins, bins[:, 0] / 3, np.arange(200, dtype=np.uint64), *np.ones((2, 1, 200))
    )
    state = boosting._BoostingState(boosting.PipelinedBooster(2, 1, 0.1), binning)
    state.advance(
        [
            state.choose(*indexed_sums)
            for indexed_sums in enumerate(state.sums(block, 0))
        ]
    )
    expected = state.sums(block, 0)

    monkeypatch.setattr(np, "add", Mock(wraps=np.add))
    state, block = pickle.loads(pickle.dumps((state, block), pickle.HIGHEST_PROTOCOL))
    assert np.array_equal(state.sums(block, 0), expected)
    assert {
        arg.dtype.isbuiltin for call in np.add.at.call_args_list for arg in call.args
    } == {1}
