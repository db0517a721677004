"""Tests for duplicate detection and for limiting the rows an audit materializes and shuffles."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, greatest, lit

from riskloom.operators import dedup
from riskloom.operators.dedup import flag_possible_duplicates, flag_duplicates
from riskloom.plans import audit
from riskloom.plans.audit import audit_delivery
from riskloom.queries.evaluation_sql import AUDIT_DELIVERY_SQL
from riskloom.sources.tables import TRANSACTIONS, read_tables
from tests.support import assert_matches_sql, collect_by_key, get_physical_plan

SCHEMA = "`a.b` string, c string, amount double, noted int"


def test_prefilter_flags_all_duplicates_and_exact_check_removes_false_positives(spark):
    duplicates = [
        ("x", "y", 0.0, 1),
        ("x", "y", -0.0, 2),
        (None, None, None, 3),
        (None, None, None, 4),
    ]
    # The hash function skips nulls, so these two rows collide.
    hash_collisions = [("z", None, 1.0, 5), (None, "z", 1.0, 6)]
    df = spark.createDataFrame(
        [*duplicates, *hash_collisions, ("X", "y", 0.0, 7), ("x", "y ", 0.0, 8)], SCHEMA
    )
    flagged_df = flag_possible_duplicates(df, "hint", ["noted"])
    assert collect_by_key(flagged_df, "hint", key="noted") == {
        row_id: row_id <= 6 for row_id in range(1, 9)
    }
    duplicates_df = flag_duplicates(
        flagged_df.filter("hint"), "repeat", ["noted"]
    ).filter("repeat")
    assert Counter(row[:3] for row in duplicates_df.collect()) == {
        ("x", "y", 0.0): 1,
        (None, None, None): 1,
    }


def test_empty_input_has_no_duplicates(spark):
    assert (
        flag_possible_duplicates(spark.createDataFrame([], SCHEMA), "hint").collect()
        == []
    )


def test_audit_with_shuffle_joins_matches_sql(
    spark, awkward_dir, as_if_large, tmp_path
):
    assert_matches_sql(
        audit_delivery(read_tables(spark, awkward_dir), str(tmp_path)),
        AUDIT_DELIVERY_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize("n_copies", [10, 10_000])
def test_valid_rows_are_not_materialized(
    spark, tables, n_copies, tmp_path, monkeypatch
):
    person = tables.profiles.first()
    transactions_df = spark.range(30_000).select(
        lit(person.person_id).cast("long").alias("person_id"),
        greatest("id", lit(n_copies - 1)).alias("v_6"),
        lit("2017-01-01").alias("v_7"),
        col("id").cast("string").alias("v_11"),
        lit(person.cohort).alias("cohort"),
    )
    row_counts, materialize = [], dedup.materialize
    monkeypatch.setattr(
        dedup,
        "materialize",
        lambda df: row_counts.append(df.count()) or materialize(df),
    )
    report_df = audit_delivery(
        replace(
            tables, transactions=transactions_df, inquiries=tables.inquiries.limit(0)
        ),
        str(tmp_path),
    )
    fault_counts = collect_by_key(
        report_df.filter((col("source") == TRANSACTIONS) & (col("n_faulty") > 0)),
        "n_faulty",
        key="fault",
    )
    assert fault_counts == {"repeat": n_copies - 1} and max(row_counts) == n_copies


def test_valid_rows_are_not_shuffled_when_lookups_cannot_be_broadcast(
    spark, tables, as_if_large, tmp_path, monkeypatch
):
    profiles_df = spark.range(1000).selectExpr("id AS person_id", "'train_A' AS cohort")
    transactions_df = spark.range(20_000).selectExpr(
        "CASE WHEN id < 3 THEN 5 WHEN id = 10 THEN -1 WHEN id != 11 THEN id % 1000 END AS person_id",
        "greatest(id, 2) AS v_6",
        "IF(id = 12, 'never', '2017-01-01') AS v_7",
        "string(id) AS v_11",
        "IF(id = 13, 'test_A', 'train_A') AS cohort",
    )
    join_inputs, join_lookups = [], audit.join_lookups
    monkeypatch.setattr(
        audit,
        "join_lookups",
        lambda df, lookups: join_inputs.append(df) or join_lookups(df, lookups),
    )
    input_tables = replace(
        tables,
        profiles=profiles_df,
        transactions=transactions_df,
        inquiries=tables.inquiries.limit(0),
    )
    report_df = audit_delivery(input_tables, str(tmp_path)).filter(
        col("source") == TRANSACTIONS
    )
    fault_counts = collect_by_key(report_df, "n_faulty", key="fault")
    assert fault_counts == {
        "no_profile": 2,
        "wrong_cohort": 1,
        "undated": 1,
        "future": 0,
        "repeat": 2,
    }
    (candidates_df,) = (df for df in join_inputs if "v_7" in df.columns)
    assert (
        "hashpartitioning" not in get_physical_plan(candidates_df)
        and candidates_df.count() < 200
    )
