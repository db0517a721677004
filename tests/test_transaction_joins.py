"""Tests that transaction totals are not broadcast through the driver, since they grow with the number of persons."""

from riskloom.plans.transactions import build_transaction_block_for_categories
from tests.support import get_physical_plan


def test_transaction_totals_use_sort_merge_join(tables):
    plan = get_physical_plan(
        build_transaction_block_for_categories(tables.transactions, [])
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
