"""Inquiry totals scale with the number of persons, so they must not be broadcast via the driver."""

from riskloom.plans.inquiries import build_candidate_block
from tests.support import get_physical_plan


def test_inquiry_totals_use_sort_merge_join(tables):
    plan = get_physical_plan(build_candidate_block(tables.inquiries, tables.profiles))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
