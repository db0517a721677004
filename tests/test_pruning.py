"""Tests for column statistics and pruning rules."""

import pytest
from pyspark.sql.functions import expr

from riskloom.operators import pruning
from riskloom.operators.profiling import (
    approx_cardinality,
    column_roles,
    describe_columns,
)
from riskloom.queries.profiles import approx_column_cardinality
from riskloom.queries.sql_parts import PROFILE_CELLS
from tests.support import collect_by_key, run_sql

COLUMN_EXPRESSIONS = {
    "person_id": "id + 5000",
    "cohort": "'train_A'",
    "all_sevens": "7",
    "all_null": "CAST(NULL AS DOUBLE)",
    "seven_or_null": "IF(id < 5, 7, NULL)",
    "empty_or_null": "IF(id < 5, '', NULL)",
    "two_cases": "IF(id < 5, 'a', 'A')",
    "fifth_filled": "IF(id < 2, id + 1, NULL)",
    "tenth_filled": "IF(id < 1, 1, NULL)",
    "nine_years": "IF(id < 9, 2001 + id, 5)",
    "ten_years": "2001 + id",
    "at_the_floor": "IF(id = 0, 1999, 2000)",
    "years_as_text": "string(2001 + id)",
    "zeros_and_nulls": "IF(id < 8, 0, NULL)",
    "one_nonzero": "IF(id < 9, 0, 1)",
    "neighbouring_longs": "9223372036854775807 - id % 2",
    "odd.`name": "id",
}


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(10).select(
        *(expr(sql).alias(name) for name, sql in COLUMN_EXPRESSIONS.items())
    )


@pytest.mark.parametrize(
    ("rule", "dropped"),
    [
        (pruning.is_constant, {"all_sevens", "all_null"}),
        (pruning.is_sparse, {"all_null", "tenth_filled"}),
        (
            pruning.is_single_value_with_nulls,
            {"seven_or_null", "empty_or_null", "tenth_filled", "zeros_and_nulls"},
        ),
        (
            lambda: pruning.is_single_value_with_nulls(strings_only=True),
            {"empty_or_null"},
        ),
        (pruning.is_year_like, {"ten_years", "neighbouring_longs"}),
        (pruning.is_mostly_zero, {"one_nonzero"}),
        (
            lambda: pruning.is_constant() & ~pruning.has_name_in("all_null"),
            {"all_sevens"},
        ),
    ],
)
def test_rules_drop_only_columns_past_their_thresholds(table, rule, dropped):
    pruned = pruning.prune_columns(table, rule())
    assert pruned.table.columns == [
        name for name in COLUMN_EXPRESSIONS if name not in dropped
    ]
    assert {
        row.column_name for row in pruned.report.where("dropped").collect()
    } == dropped


def test_year_floor_is_configurable(table):
    assert (
        "ten_years"
        in pruning.prune_columns(
            table, pruning.is_year_like(), year_floor=3000
        ).table.columns
    )


def test_pruning_empty_table_keeps_all_columns(table):
    assert pruning.prune_columns(
        table.limit(0), pruning.is_uninformative()
    ).table.columns == list(COLUMN_EXPRESSIONS)


def test_integer_columns_are_categorical_only_without_nulls(table):
    roles = collect_by_key(
        column_roles(table), "kind", "encoded", "categorical", key="column_name"
    )
    assert roles["ten_years"] == ("integer", False, True)
    assert roles["seven_or_null"] == ("integer", False, False)
    assert roles["empty_or_null"] == ("string", True, True)
    assert roles["all_null"] == ("float", False, False)


def test_describe_columns_is_exact_for_large_longs_and_includes_empty_groups(table):
    stats_df = describe_columns(table, "cohort", ["train_A", "test_B"]).where(
        "column_name = 'neighbouring_longs'"
    )
    assert collect_by_key(stats_df, "n_rows", "n_distinct", key="cohort") == {
        "train_A": (10, 2),
        "test_B": (0, 0),
    }


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_cardinality_is_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts_sql = f"""
        SELECT column_name, coalesce(cohort, 'pooled') AS scope, count(num_value) + count(text_value) AS n,
               count(DISTINCT num_value) + count(DISTINCT text_value) AS d
        FROM {PROFILE_CELLS} GROUP BY column_name, ROLLUP (cohort)"""
    exact_pdf = run_sql(exact_counts_sql, data_dir).to_pandas()
    merged_pdf = (
        approx_column_cardinality(spark, data_dir)
        .toPandas()
        .merge(exact_pdf, "outer", validate="one_to_one")
    )
    assert (merged_pdf.n_filled == merged_pdf.n).all()
    assert (
        (merged_pdf.approx_distinct - merged_pdf.d).abs() <= 0.05 * merged_pdf.d
    ).all()


def test_large_cardinalities_are_estimated_within_five_percent(spark):
    estimate = approx_cardinality(spark.range(500_000)).first()
    assert estimate.approx_distinct == pytest.approx(500_000, rel=0.05)
