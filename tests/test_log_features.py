"""Tests for per-person transaction and inquiry features against hand-calculated values."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from riskloom.operators.aggregation import aggregate_features
from riskloom.operators.categories import (
    Category,
    CategoryCounts,
    categories_from_schema,
    category_counts,
    find_categories,
)
from riskloom.operators.trailing import Horizons, backtest_totals, sliding_month_counts
from riskloom.plans import inquiries, transactions
from riskloom.schema import INQUIRY_SCHEMA, TRANSACTION_SCHEMA
from tests.awkward import TEXTS
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def persons(spark):
    return spark.range(101, 105).toDF("person_id")


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        (101, "A", 100.0, "2017/5/3 9:05", "2017-05-03 09:06:00", 50.0, 2.0),
        (101, "A", 100.0, "2017/5/3 9:05", "0000-00-00 00:00:00", 50.0, 2.0),
        (101, "B", 30.0, "2017/5/3 18:00", None, 10.0, 3.0),
        (101, None, 60.0, "2017-03-31 23:59:59", "2017-04-01 00:01:00", 20.0, 3.0),
        (102, "A", 40.0, "2017-06-01 00:00:00", None, 40.0, 1.0),
        (103, "B", None, "2014-05-31 12:00:00", "2014-05-31 12:01:00", None, 1.0),
    ]
    columns = ["person_id", "v_1", "v_6", "v_7", "v_11", "v_12", "v_13"]
    return spark.createDataFrame(rows, columns).to(TRANSACTION_SCHEMA).cache()


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        (101, "C2", "T1", "2017/1/15"),
        (101, "C3", "T1", "2017-02-28"),
        (101, None, "T2", "2017-05-31"),
        (102, "C2", "T2", "2017-06-01"),
    ]
    return (
        spark.createDataFrame(rows, ["person_id", "var_01", "var_02", "var_06"])
        .to(INQUIRY_SCHEMA)
        .cache()
    )


def test_counts_invalid_recording_times(purchases):
    counts_df = transactions.count_invalid_recording_times(purchases)
    assert collect_by_key(counts_df, "v_11_bad_count", "v_11_zero_count") == {
        101: (2, 1),
        102: (1, 0),
    }


def test_transaction_block_deduplicates_redelivered_rows(purchases):
    block_df = transactions.build_transaction_block(purchases)
    assert block_df.columns == [
        "person_id",
        "cost",
        "cost_times",
        "cost_each_time",
        "v_1__A",
        "v_1__B",
    ]
    assert collect_by_key(block_df, *block_df.columns[1:]) == {
        101: (190, 2, pytest.approx(190 / 3), 1, 1),
        102: (40, 1, 40, 1, 0),
        103: (0, 1, 0, 0, 1),
    }


def test_category_pruning_counts_distinct_persons_not_rows(spark):
    channel_expr = "CASE WHEN id >= 10 THEN 'HEAVY' WHEN id < 2 THEN 'FIFTH' ELSE string(id) END AS v_1"
    events_df = spark.range(500).selectExpr(
        "IF(id < 10, id, 0) AS person_id", channel_expr, "double(id) AS v_4"
    )
    block_df = transactions.build_transaction_block(
        events_df.withColumn("v_7", lit("2017-01-01")).to(TRANSACTION_SCHEMA)
    )
    assert block_df.columns == ["person_id", "cost_times", "v_1__FIFTH"]


def test_cost_per_occasion_can_group_by_date(purchases):
    costs_df = transactions.cost_per_occasion(purchases, occasion="event_date")
    assert collect_by_key(costs_df, "n_occasions", "cost_each_time")[101] == (2, 95)


def test_undefined_recency_defaults_to_9999(purchases, persons):
    features_df = aggregate_features(
        transactions.with_transaction_ages(purchases), transactions.RECENCY, persons
    )
    recency_days = collect_by_key(
        features_df,
        *(f"trade_{stat}_day_from_now" for stat in ("mean", "std", "min", "max")),
    )
    assert recency_days[101] == pytest.approx((37.25, 16.5, 29, 62))
    assert recency_days[102] == (0, 9999, 0, 0)
    assert recency_days[104] == (9999, 9999, 9999, 9999)


def test_stddev_of_identical_values_is_exactly_zero(spark):
    events_df = spark.range(0, 1001, numPartitions=7).selectExpr(
        "1L AS person_id", "0.1D AS v_6"
    )
    assert (
        aggregate_features(events_df.to(TRANSACTION_SCHEMA), transactions.MEASURE_STATS)
        .first()
        .cons_std_v_6
        == 0
    )


def test_trailing_spend(purchases, persons):
    features_df = aggregate_features(
        transactions.with_transaction_ages(purchases),
        transactions.trailing_spend(),
        persons,
    )
    names = [
        "total_pay_last_1",
        "total_pay_last_3",
        "total_pay_times_last_3",
        "mean_pay_last_1divide_3",
    ]
    assert collect_by_key(
        features_df, *(f"{name}_month" for name in [*names, "min_pay_last_1"])
    ) == {
        101: (230, 290, 4, pytest.approx(2.379286), 30),
        102: (40, 40, 1, pytest.approx(2.999775), 40),
        103: (0, 0, 0, 0, 0),
        104: (0, 0, 0, 0, 0),
    }


def test_horizons_can_exclude_future_events(purchases, persons):
    sums = Horizons(months=[2], exclude_future=True).sums("pay", "v_6")
    features_df = aggregate_features(
        transactions.with_transaction_ages(purchases, date(2017, 5, 1)), sums, persons
    )
    assert collect_by_key(features_df, "total_pay_last_2_month") == {
        101: 60,
        102: 0,
        103: 0,
        104: 0,
    }


def test_momentum_ratios_use_only_configured_horizons(purchases):
    features_df = aggregate_features(
        transactions.with_transaction_ages(purchases),
        transactions.trailing_spend(Horizons(months=[1, 6])),
    )
    ratio_columns = [name for name in features_df.columns if "divide" in name]
    assert ratio_columns == [
        "mean_pay_times_last_1divide_6_month",
        "mean_pay_last_1divide_6_month",
    ]


def test_backtest_uses_only_events_before_each_as_of_date(purchases, persons):
    as_of_dates = [date(2017, 3, 1), date(2017, 4, 1), date(2017, 6, 1)]
    backtest_df = backtest_totals(
        transactions.with_transaction_ages(purchases),
        persons,
        as_of_dates,
        "pay",
        "v_6",
    )
    totals = collect_by_key(
        backtest_df.filter("person_id = 101"), "total_pay_last_3_month", key="as_of"
    )
    assert totals == dict(zip(as_of_dates, [0, 60, 290], strict=True))
    assert (
        backtest_df.filter(
            "person_id != 101 AND total_pay_times_last_36_month = 0"
        ).count()
        == 9
    )


def test_inquiry_block_distinguishes_no_history_from_empty_window(requests, persons):
    block_df = inquiries.build_inquiry_block(requests, persons)
    assert collect_by_key(
        block_df, "query_times", "var_02__T1", *(f"month{k}" for k in range(1, 6))
    ) == {
        101: (3, 2, 2, 1, 0, 1, 1),
        102: (1, 0, 0, 0, 0, 0, 1),
        103: (0, 0, None, None, None, None, None),
        104: (0, 0, None, None, None, None, None),
    }


def test_sliding_counts_are_never_pruned(requests, persons):
    assert (
        "month3"
        in inquiries.build_inquiry_block(
            requests, persons.filter("person_id < 103")
        ).columns
    )
    assert inquiries.build_inquiry_block(requests.limit(0), persons).columns[1:] == [
        f"month{k}" for k in range(1, 6)
    ]


def test_sliding_counts_support_single_month_windows(requests):
    counts_df = aggregate_features(
        inquiries.with_inquiry_ages(requests), sliding_month_counts(width=1)
    )
    assert collect_by_key(counts_df, *counts_df.columns[1:]) == {
        101: (1, 1, 0, 0, 1),
        102: (0, 0, 0, 0, 0),
    }


def test_categories_get_unique_columns_and_are_recoverable_from_schema(spark, tmp_path):
    events_df = spark.createDataFrame(
        [(1, text) for text in TEXTS], "person_id long, code string"
    )
    categories = find_categories(events_df, ["code"])
    aggregate_features(events_df, category_counts(categories)).write.parquet(
        str(tmp_path / "counts")
    )
    stored_df = spark.read.parquet(str(tmp_path / "counts"))
    assert len({name.lower() for name in stored_df.columns}) == len(TEXTS)
    assert set(stored_df.first()) == {1}
    assert categories_from_schema(stored_df.schema) == [
        Category("code", text) for text in sorted(set(TEXTS) - {None})
    ]


def test_counts_are_complete_for_high_cardinality_column(spark, as_if_large):
    events_df = spark.range(20_002).selectExpr(
        "id % 3 AS person_id", "string(id % 10001) AS code"
    )
    counts = (
        CategoryCounts.of(events_df, ["code"], spark.range(4).toDF("person_id"))
        .long()
        .collect()
    )
    expected = Counter((row_id % 3, str(row_id % 10_001)) for row_id in range(20_002))
    assert (
        len({(row.person_id, row.category) for row in counts})
        == len(counts)
        == 4 * 10_001
    )
    assert all(row.n_rows == expected[row.person_id, row.category] for row in counts)


def test_wide_and_long_counts_agree(spark):
    events_df = spark.createDataFrame(
        [*((1, text) for text in TEXTS), (2, None)], "person_id long, code string"
    )
    counts = CategoryCounts.of(events_df, ["code"])
    wide_df = counts.wide()
    unpivoted_rows = {
        (row[0], *category, n)
        for row in wide_df.collect()
        for category, n in zip(categories_from_schema(wide_df.schema), row[1:])
    }
    assert len({name.lower() for name in wide_df.columns}) == len(TEXTS)
    assert unpivoted_rows == set(map(tuple, counts.long().collect()))
