"""Tests for bucketed tables, shared feature blocks, write-time statistics and resuming interrupted runs."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from riskloom.functions.columns import checksum, feature_columns
from riskloom.models.boosting import PipelinedBooster
from riskloom.models.learners import logistic_regression
from riskloom.models.preparation import label_encoding_stages
from riskloom.models.training import fit_model
from riskloom.operators import pruning
from riskloom.plans.feature_tables import full_features
from riskloom.queries import cohorts, feature_tables
from riskloom.sources import buckets
from riskloom.sources.buckets import BucketedTable
from riskloom.sources.manifest import Manifest
from riskloom.sources.store import FEW_BUCKETS, FEW_PERSONS, PersonStore
from riskloom.sources.tables import read_tables
from tests.support import collect_by_key, with_row_counter, get_physical_plan


def _count_exchanges(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.fixture(scope="module")
def squares(spark, tmp_path_factory):
    table_dir = str(tmp_path_factory.mktemp("it's $odd") / "squares")
    df = spark.range(-500, 500).selectExpr("id AS person_id", "id * id AS `a.b`")
    df = df.select("person_id", col("`a.b`").alias("a.b", metadata={"k": 1}))
    BucketedTable.write(df, table_dir, 16)
    return BucketedTable.open(spark, table_dir)


@pytest.mark.usefixtures("as_if_large")
def test_reopened_table_preserves_bucketing_and_metadata_without_catalog_entry(
    spark, squares
):
    assert (
        squares.rows.schema["a.b"].metadata == {"k": 1}
        and spark.catalog.listTables() == []
    )
    assert (
        _count_exchanges(squares.rows.groupBy("person_id").count()) == 0
        and squares.rows.count() == 1000
    )
    with pytest.raises(FileExistsError):
        BucketedTable.write(squares.rows, squares.folder, 4)


@pytest.mark.parametrize("max_pushed_keys", [1000, 1])
@pytest.mark.parametrize("keys", [[], [3, 3, -7, None, 9999]])
def test_lookup_prunes_buckets_by_key(
    spark, squares, monkeypatch, keys, max_pushed_keys
):
    monkeypatch.setattr(buckets, "MAX_PUSHED_KEYS", max_pushed_keys)
    matched_df = squares.rows_of(
        spark.createDataFrame([(key,) for key in keys], "person_id int")
    )
    assert collect_by_key(matched_df, "`a.b`") == ({3: 9, -7: 49} if keys else {})
    assert len(matched_df.inputFiles()) <= min(3, len(keys))
    assert ("In(person_id" in get_physical_plan(matched_df)) == (
        len(keys) > 0 and max_pushed_keys > 1
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "n_stored", "n_logs"),
    [
        (feature_tables.base_feature_table, 4, 0),
        (cohorts.join_features_left, 1, 2),
        (feature_tables.rfm_feature_table, 1, 2),
    ],
)
def test_spine_joins_shuffle_only_partial_aggregates(
    spark, configure, small_dir, query, n_stored, n_logs
):
    configure("spark.riskloom.broadcastLimitBytes", "1000000")
    plan_tree, plan_details = get_physical_plan(query(spark, small_dir)).split(
        "\n\n", 1
    )
    assert plan_details.count("Bucketed: true") == n_stored
    assert (
        re.findall(r" Exchange .*\n\W*(\w+)", plan_tree) == ["HashAggregate"] * n_logs
    )


@pytest.mark.parametrize(
    ("n_persons", "n_buckets"), [(FEW_PERSONS, FEW_BUCKETS), (FEW_PERSONS + 1, 500)]
)
def test_bucket_count_matches_shuffle_partitions_except_for_small_stores(
    spark, configure, n_persons, n_buckets
):
    configure("spark.sql.shuffle.partitions", "500")
    assert PersonStore.sized_for(spark.range(n_persons)).n_buckets == n_buckets


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_stats_observed_during_write_match_scanned_stats(spark, request, folder):
    profiles_df = read_tables(spark, request.getfixturevalue(folder)).profiles
    counted_df, rows_read = with_row_counter(profiles_df)
    observed = pruning.materialize_pruned(
        counted_df, pruning.is_uninformative() | pruning.is_mostly_zero()
    )
    scanned = pruning.prune_columns(
        profiles_df, pruning.is_uninformative() | pruning.is_mostly_zero()
    )
    assert sorted(observed.report.collect()) == sorted(
        scanned.report.select(observed.report.columns).collect()
    )
    assert (
        observed.table.columns == scanned.table.columns
        and rows_read.value == profiles_df.count()
    )
    assert "Scan" not in get_physical_plan(observed.report)


def test_observed_write_uses_session_config_and_does_not_break_model_fitting(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(50).selectExpr(
        "id AS person_id", "sin(id) AS x", "double(id % 2) AS train_label"
    )
    stored_df = pruning.materialize_pruned(
        df.repartition("person_id"), pruning.is_constant()
    ).table
    assert len(stored_df.inputFiles()) == 3 and stored_df.sparkSession is spark
    assert SparkSession.getActiveSession()._jsparkSession.equals(spark._jsparkSession)
    assert (
        len(
            collect_by_key(
                fit_model(
                    stored_df, logistic_regression(), label_encoding_stages()
                ).transform(stored_df),
                "prob",
            )
        )
        == 50
    )


def test_empty_table_is_stored_without_pruning_columns(spark, small_dir):
    empty_df = (
        read_tables(spark, small_dir)
        .profiles.select("person_id", "var1", "var3")
        .filter("person_id IS NULL")
    )
    stored_df = PersonStore(spark, 4).pruned_table(
        "nobody", lambda: empty_df, pruning.is_uninformative()
    )
    assert (feature_columns(stored_df), stored_df.collect()) == (["var1", "var3"], [])
    assert (
        pruning.materialize_pruned(
            empty_df.limit(0), pruning.is_uninformative()
        ).table.columns
        == empty_df.columns
    )


def test_checksum_detects_moved_nulls_and_duplicates_but_ignores_row_order(spark):
    variants = [
        "(1, NULL), (2, 2)",
        "(2, 2), (1, NULL)",
        "(NULL, 1), (2, 2)",
        "(1, NULL), (2, 2), (2, 2), (2, 2)",
    ]
    checksums = [
        df.select(checksum(df)).first()
        for df in (spark.sql(f"VALUES {variant}") for variant in variants)
    ]
    assert checksums[0] == checksums[1] and len(set(checksums)) == 3


def test_manifest_records_only_completed_steps(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError):
        manifest.once("step", lambda path: 1 / 0)
    assert manifest.finished_steps() == []
    completed_step = manifest.once("step", lambda path: ["written to", path])
    assert completed_step.notes == ["written to", completed_step.path]
    assert (
        Manifest(spark, str(tmp_path)).once("step", lambda path: 1 / 0)
        == completed_step
    )
