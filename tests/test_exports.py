"""Tests for exporting unpruned category counts."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from riskloom.plans import exports, inquiries
from riskloom.queries.feature_tables import export_category_counts
from riskloom.queries.feature_tables_sql import CATEGORY_COUNT_SUMMARY_SQL
from riskloom.sources.tables import read_tables
from tests.support import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_each_category_gets_unique_column(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    summary_df = export_category_counts(spark, data_dir)
    assert_matches_sql(
        summary_df.drop("stored_name"), CATEGORY_COUNT_SUMMARY_SQL, data_dir
    )
    names = [
        (row.source, row.stored_name.lower())
        for row in summary_df.select("source", "stored_name").collect()
    ]
    assert len(set(names)) == len(names)


def test_rerun_on_empty_tables_overwrites_export_and_preserves_column_names(
    spark, small_dir, tmp_path
):
    tables = read_tables(spark, small_dir)
    dictionaries = []
    emptied_tables = replace(
        tables,
        profiles=tables.profiles.limit(0),
        transactions=tables.transactions.limit(0),
    )
    for inputs in (tables, emptied_tables):
        exports.export_category_counts(inputs, str(tmp_path))
        dictionaries.append(pq.read_table(tmp_path / "dictionary").to_pylist())
    assert dictionaries[1] == [
        entry for entry in dictionaries[0] if entry["source"] == "credit_inquiries"
    ]
    exported_table = pq.read_table(tmp_path / "credit_inquiries")
    assert exported_table.column_names == [
        "person_id",
        *(entry["stored_name"] for entry in dictionaries[1]),
    ]
    summary_rows = exports.summarize_export(spark, str(tmp_path)).collect()
    assert [row[4:] for row in summary_rows] == [(0, 0, 0, 0, None)] * len(
        dictionaries[1]
    )


def test_exceeding_max_columns_raises_instead_of_truncating(spark, small_dir):
    tables = read_tables(spark, small_dir)
    with pytest.raises(ValueError, match="too many"):
        inquiries.all_category_counts(tables.inquiries, tables.profiles).wide(
            max_columns=3
        )
