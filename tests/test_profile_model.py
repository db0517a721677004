"""Tests for the training data of the streaming profile model."""

from riskloom.plans import serving
from tests.support import get_physical_plan


def test_labels_are_joined_to_profiles_without_broadcast(tables, monkeypatch):
    monkeypatch.setattr(serving, "materialize", lambda df: df)
    monkeypatch.setattr(
        serving, "fit_model", lambda train_df, *_: get_physical_plan(train_df)
    )
    plan = serving.fit_profile_model(tables)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
