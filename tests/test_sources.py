"""Tests for CSV deliveries and upsert tables."""

import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import LongType, StringType, StructType

from riskloom.plans.deliveries import read_amount_statistics, merge_delivery
from riskloom.sources import upserts
from riskloom.sources.upserts import UpsertTable
from tests.support import collect_by_key, get_physical_plan

NOTES_SCHEMA = StructType().add("person_id", LongType()).add("note", StringType())
SPARK_JOB_EXCEPTIONS = (Py4JJavaError, PySparkException)


def _write_csv(path, rows, line_terminator="\n"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return str(path)


def test_upserts_keep_latest_record_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), compact_every=2)
    expected = {}
    change_ids = [f"2017/06/0{day}.csv" for day in range(5)]
    for day, change_id in enumerate(change_ids):
        assert table.upsert(
            spark.range(day, day + 2).selectExpr("id AS person_id", f"{day} AS day"),
            change_id,
        )
        expected |= {day: day, day + 1: day}
        assert collect_by_key(table.read(), "day") == expected
    assert not table.upsert(
        spark.range(9).selectExpr("id AS person_id", "9 AS day"), change_ids[0]
    )
    assert (
        all(map(table.has_change, change_ids))
        and table.latest_change() == change_ids[-1]
    )
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) <= 2


def test_upsert_lists_only_latest_epoch(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), compact_every=2)
    df = spark.range(1, numPartitions=1).toDF("person_id")
    original_list_names = upserts.list_names
    listings = []
    monkeypatch.setattr(
        upserts,
        "list_names",
        lambda *args: listings.append(original_list_names(*args)) or listings[-1],
    )
    for i in range(11):
        assert table.upsert(df, f"change {i}")
    assert max(map(len, listings)) == 3
    # Simulate a crash mid-commit, which leaves an empty epoch directory.
    (tmp_path / "commits" / "6").mkdir()
    assert table.latest_change() == "change 10"


def test_read_filters_keys_before_deduplicating_versions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path))
    for day in (1, 2):
        table.upsert(
            spark.range(50).selectExpr("id AS person_id", f"{day} AS day"), str(day)
        )
    filtered_df = table.read(among=spark.range(48, 52).toDF("person_id"))
    assert get_physical_plan(filtered_df).index("Exchange") < get_physical_plan(
        filtered_df
    ).index("LeftSemi")
    assert collect_by_key(filtered_df, "day") == {48: 2, 49: 2}


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path))
    persons_df = spark.range(4).toDF("person_id")
    table.upsert(persons_df.selectExpr("*", "1 AS day"), "first")
    with pytest.raises(SPARK_JOB_EXCEPTIONS):
        table.upsert(
            persons_df.selectExpr(
                "*", "IF(person_id = 3, raise_error('lost'), 2) AS day"
            ),
            "second",
        )
    assert set(collect_by_key(table.read(), "day").values()) == {1}
    assert table.upsert(persons_df.selectExpr("*", "2 AS day"), "second")
    assert set(collect_by_key(table.read(), "day").values()) == {2}


def test_merge_delivery_accumulates_statistics_idempotently(spark, tmp_path):
    deliveries = {
        "april": [(1, 1e9 + 1), (2, None), (3, 7.0)],
        "may": [(1, 1e9 + 2), (2, 4.0), (3, None)],
        "june": [(1, 1e9 + 3), (2, 4.0), (4, None)],
    }
    table = UpsertTable(spark, str(tmp_path))
    merge_results = [
        merge_delivery(
            table,
            spark.createDataFrame(deliveries[name], "person_id long, v_6 double"),
            name,
        )
        for name in ("april", "may", "june", "may")
    ]
    stats_df = read_amount_statistics(table)
    assert merge_results == [True, True, True, False]
    assert collect_by_key(stats_df, *stats_df.columns[1:]) == {
        1: (3, 1e9 + 2, 1, 1e9 + 1, 1e9 + 3, "updated"),
        2: (2, 4, 0, 4, 4, "updated"),
        3: (1, 7, None, 7, 7, "kept"),
        4: (0, None, None, None, None, "inserted"),
    }
