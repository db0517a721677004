"""Tests that feature table joins avoid broadcasts.

Feature blocks and labels scale with the number of persons, so they must not be
collected to the driver, regardless of their compressed size.
"""

from riskloom.plans import feature_tables
from tests.support import get_physical_plan


def test_feature_blocks_are_not_broadcast(tables, monkeypatch):
    monkeypatch.setattr(feature_tables, "materialize", lambda df: df)
    plan = get_physical_plan(feature_tables.full_features(tables))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_bucketed_blocks_are_not_broadcast_or_shuffled(tables):
    plan = get_physical_plan(feature_tables.build_base_feature_table(tables))
    assert "SortMergeJoin" in plan and "Exchange" not in plan
