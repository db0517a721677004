"""Tests for physical plans: scan and shuffle counts, pushdown and disallowed operators."""

import re

import pytest

from riskloom.queries import (
    encodings,
    evaluation,
    feature_tables,
    inquiries,
    profiles,
    transactions,
)
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def _count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "n_scans", "n_shuffles"),
    [
        (transactions.parse_event_time, 1, 0),
        (transactions.payment_range, 1, 1),
        (transactions.cost_totals, 1, 2),
        (transactions.trailing_spend_features, 2, 2),
        (transactions.numeric_stats, 2, 2),
        (transactions.trailing_spend_backtest, 2, 3),
        (inquiries.inquiry_category_counts, 1, 5),
        (inquiries.inquiry_mean_frequency, 2, 2),
        (profiles.infer_column_roles, 1, 1),
    ],
)
def test_scan_and_shuffle_counts_do_not_grow_with_feature_count(
    spark, small_dir, query, n_scans, n_shuffles
):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        _count_operators("Scan parquet", plan),
        _count_operators("Exchange", plan),
    ) == (n_scans, n_shuffles)


@pytest.mark.parametrize(
    "query",
    [transactions.trailing_spend_features, transactions.trailing_spend_backtest],
)
def test_trailing_spend_reads_three_columns_and_parses_timestamps_once(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert "ReadSchema: struct<person_id:bigint,v_6:double,v_7:string>" in plan
    assert plan.count("RLIKE") == 1


def test_cohort_filters_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(
        feature_tables.rfm_transfer_feature_table(spark, small_dir)
    )
    assert plan.count("In(cohort, [test_A,test_B,train_A])") == 2


@pytest.mark.parametrize(
    "query",
    [
        encodings.label_encode,
        encodings.sparse_vectorize,
        evaluation.kfold_assign,
        evaluation.roc_auc,
        feature_tables.rfm_feature_table,
        transactions.transaction_category_counts,
    ],
)
def test_plan_avoids_non_scalable_operators(spark, small_dir, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Broadcast",
        get_physical_plan(query(spark, small_dir)),
    )
