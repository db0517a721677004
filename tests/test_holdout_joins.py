"""Labels and the holdout set scale with the number of persons, so they must not be broadcast via the driver."""

from riskloom.plans import comparison
from tests.support import get_physical_plan


def test_labels_and_holdout_set_are_not_broadcast(tables, monkeypatch):
    monkeypatch.setattr(comparison, "materialize", lambda df: df)
    fold_members_df = tables.targets.selectExpr(
        "person_id", "1 AS fold", "IF(person_id % 5 = 0, 'test', 'train') AS side"
    )
    holdout_df = comparison.get_holdout_persons(tables, fold_members_df)
    scored_df = comparison.score_with_holdout(
        tables, holdout_df, lambda inputs: inputs.targets.toDF("person_id", "prob")
    )
    plan = get_physical_plan(scored_df)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
