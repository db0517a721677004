"""Tests for queries on a synthetic four-person dataset against hand-computed values."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riskloom.evaluation.auc import filter_labelled_rows
from riskloom.evaluation.blend_weights import rank_blend_weights
from riskloom.evaluation.monitoring import column_drift, gains_table
from riskloom.functions.columns import feature_columns, select_features
from riskloom.operators.cohorts import split_cohorts, union_cohorts
from riskloom.operators.joins import join_labels
from riskloom.operators.missing import fill_column_range
from riskloom.plans import feature_tables
from riskloom.plans import transactions as transaction_plans
from riskloom.plans.audit import audit_delivery
from riskloom.queries import cohorts, inquiries, transactions
from riskloom.sources.tables import read_table, read_tables
from tests.planted import NARROW_PROFILE
from tests.support import collect_by_key, get_physical_plan, write_tables


def rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


PROFILES = rows(
    "person_id cohort var1 var3 var10 var20",
    (1, "train_A", 30.0, "x", 2015, None),
    (2, "train_A", 40.0, "y", 2016, 2.0),
    (3, "test_A", None, "x", 2017, 3.0),
    (4, "train_B", 50.0, "z", 2014, 4.0),
)
TRANSACTIONS = rows(
    "person_id cohort v_1 v_2 v_3 v_5 v_6 v_7 v_11 v_12 v_13",
    (1, "train_A", "W", "C60", "a4", 10.0, 10.0, "2017-05-22", "first", 5.0, 2.0),
    (1, "train_A", "W", "C60", "a4", 10.0, 10.0, "2017-05-22", "again", 5.0, 2.0),
    (1, "train_A", None, "C31", "A4", -4.0, 7.0, "2017/1/1 9:05", None, 7.0, 1.0),
    (4, "train_B", "S", "C60", "R0", None, 1.0, "junk", None, 1.0, 1.0),
)
INQUIRIES = rows(
    "person_id cohort var_01 var_02 var_06",
    (2, "train_A", "C2", "T1", "2017-05-31"),
    (2, "train_A", "C3", "T1", "2017-03-03"),
    (3, "train_A", None, "T2", "2017-06-11"),
    (9, "test_A", "C2", None, None),
)
TARGETS = rows("person_id outcome", (1, 1), (2, None), (8, 0))
FOLD_MEMBERS = rows("person_id fold side", (1, 1, "train"), (2, 1, "test"))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    write_tables(
        data_dir,
        NARROW_PROFILE,
        PROFILES,
        TRANSACTIONS,
        INQUIRIES,
        TARGETS,
        FOLD_MEMBERS,
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return read_tables(spark, folder)


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (cohorts.mask_cohort_ids, "masked_id", {1: 1, 2: 2, 3: 3, 4: 0}),
        (cohorts.join_inner, "var1 outcome", {1: (30, 1), 2: (40, None)}),
        (cohorts.join_features_left, "n_transactions", {1: 3, 2: None, 3: None, 4: 1}),
        (cohorts.join_features_left, "query_times", {1: None, 2: 2, 3: 1, 4: None}),
        (
            cohorts.join_labels_outer,
            "has_profile",
            {1: True, 2: True, 3: True, 4: True, 8: False},
        ),
        (
            cohorts.join_labels_outer,
            "has_label",
            {1: True, 2: True, 3: False, 4: False, 8: True},
        ),
        (cohorts.distinct_entities, "person_id", {1: 1, 2: 2, 3: 3, 4: 4, 9: 9}),
        (
            transactions.payment_range,
            "max_pay min_pay difference",
            {1: (10, -4, 14), 4: (None, None, None)},
        ),
        (
            transactions.transaction_conditional_counts,
            "trade_var2_c60_count trade_var3_a4_count trade_var3_r0_count",
            {1: (2, 2, 0), 2: (0, 0, 0), 3: (0, 0, 0), 4: (1, 0, 1)},
        ),
        (
            transactions.transaction_mean_frequency,
            "trade_v_1_float_mean",
            {1: (0.5 + 0.5) / 3, 2: 0, 3: 0, 4: 0.25},
        ),
        (
            inquiries.inquiry_conditional_counts,
            "query_var1_c2_count query_var2_t1_count",
            {1: (0, 0), 2: (1, 2), 3: (0, 0), 4: (0, 0)},
        ),
        (
            inquiries.inquiry_mean_frequency,
            "query_var_02_float_mean",
            {1: 0, 2: 0.5, 3: 0.25, 4: 0},
        ),
        (
            inquiries.inquiry_recency_stats,
            "query_mean_day_from_now query_std_month_from_now",
            {
                1: (9999, 9999),
                2: ((1 + 90) / 2, math.sqrt(2)),
                3: (-10, 9999),
                4: (9999, 9999),
            },
        ),
        (
            inquiries.trailing_inquiry_velocity,
            "total_query_times_last_3_month mean_query_times_last_1divide_3_month",
            {1: (0, 0), 2: (2, 1 / (0.001 + 2 / 3)), 3: (0, 0), 4: (0, 0)},
        ),
    ],
)
def test_query_matches_hand_computed_values(spark, folder, query, columns, expected):
    actual = collect_by_key(query(spark, folder), *columns.split())
    assert actual == {key: pytest.approx(values) for key, values in expected.items()}


def test_columns_are_selected_once_and_filled_by_position(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, "c")],
        "person_id long, a int, b int, c int, cohort string",
    )
    assert select_features(df, ["c", "a"], ["a", "b"]).columns == [
        "person_id",
        "c",
        "a",
        "b",
    ]
    assert select_features(df).columns == ["person_id", "a", "b", "c"]
    assert fill_column_range(df, slice(2, -1)).first() == (1, None, 0, 0, "c")


def test_cohorts_round_trip_through_union_by_name_and_split(spark):
    train_df = spark.sql("SELECT 1 AS person_id, 5 AS a")
    test_df = spark.sql("SELECT 6 AS b, 2 AS person_id")
    cohort_dfs = split_cohorts(union_cohorts({"train_A": train_df, "test_B": test_df}))
    actual = {cohort: collect_by_key(df, "a", "b") for cohort, df in cohort_dfs.items()}
    assert actual == {
        "train_A": {1: (5, None)},
        "test_A": {},
        "train_B": {},
        "test_B": {2: (None, 6)},
    }


def test_base_feature_table_prunes_profile_columns_and_deduplicates_transactions(
    inputs,
):
    features_df = feature_tables.build_base_feature_table(inputs)
    assert feature_columns(features_df)[:4] == ["var1", "var3", "var20", "cost"]
    assert collect_by_key(
        features_df,
        "outcome",
        "cost",
        "cost_each_time",
        "v_2__C60",
        "query_times",
        "month5",
    ) == {
        1: (1, 17, 8.5, 1, 0, None),
        2: (None, None, None, None, 2, 1),
        3: (None, None, None, None, 1, 1),
        8: (0, None, None, None, None, None),
    }


def test_audit_writes_each_invalid_row_with_all_failed_checks(spark, inputs, tmp_path):
    report_df = audit_delivery(inputs, str(tmp_path))
    quarantined = read_tables(spark, str(tmp_path))
    assert collect_by_key(quarantined.transactions, "faults") == {
        1: ["repeat"],
        4: ["undated"],
    }
    assert collect_by_key(quarantined.inquiries, "faults") == {
        3: ["wrong_cohort", "future"],
        9: ["no_profile", "undated"],
    }
    assert collect_by_key(quarantined.targets, "faults") == {
        2: ["bad_outcome"],
        8: ["no_profile"],
    }
    assert quarantined.profiles.isEmpty() and quarantined.inquiries.columns == [
        *inputs.inquiries.columns,
        "faults",
    ]
    assert report_df.agg(count("*"), F.sum("n_faulty")).first() == (14, 8)


def test_gains_table_with_two_bands(spark):
    data = [
        (1, 0.9, 1),
        (2, 0.8, 1),
        (3, 0.7, 0),
        (4, 0.2, 1),
        (5, 0.1, 0),
        (6, None, 1),
        (7, 0.5, None),
    ]
    gains_df = gains_table(
        spark.createDataFrame(data, "person_id long, prob double, outcome int"),
        n_bands=2,
    )
    assert sorted(gains_df.collect()) == [
        (1, 0.7, 0.9, 3, 2, 2 / 3, 2 / 3, 0.5),
        (2, 0.1, 0.2, 2, 1, 0.5, 1, 1),
    ]


def test_drift_for_numeric_and_string_columns(spark):
    data = [(1, 1.0, "a"), (2, 3.0, "b"), (3, 2.0, "a"), (4, 4.0, None)]
    drift_df = column_drift(
        spark.createDataFrame(data, "person_id long, x double, t string"),
        col("person_id") > 2,
    )
    assert sorted(drift_df.collect()) == [("t", 1, 0.5, 0.5), ("x", 1, 1, 0.5)]


def test_rank_blend_weights_handles_exact_ties_and_empty_input(spark):
    scores_df = spark.createDataFrame(
        [(0.1, 0.2, 1), (0.3, 0.0, 0), (1.5, 0.0, 1)], "a double, b double, outcome int"
    )
    models = {"a": "a", "b": "b"}
    ranked = collect_by_key(
        rank_blend_weights(scores_df, models), "auc", "auc_rank", key="tenths_a"
    )
    assert [ranked[tenths] for tenths in range(11)] == [(1, 1)] * 5 + [(0.5, 6)] + [
        (0, 7)
    ] * 5
    empty_input_result = (
        rank_blend_weights(scores_df.limit(0), models)
        .select("n_positive", "auc", "auc_rank")
        .collect()
    )
    assert empty_input_result == [(0, None, None)] * 11


def test_transaction_block_scans_transactions_twice(inputs, monkeypatch):
    plans = []
    original_materialize = transaction_plans.materialize
    monkeypatch.setattr(
        transaction_plans,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    plans.append(
        get_physical_plan(
            transaction_plans.build_transaction_block(inputs.transactions)
        )
    )
    assert sum(plan.count("ReadSchema") for plan in plans) == 2


def test_label_filter_is_pushed_down(inputs):
    assert "In(outcome, [0,1])" in get_physical_plan(
        filter_labelled_rows(join_labels(inputs.profiles, inputs.targets))
    )
