"""Tests for detecting feature columns that contain nulls."""

from riskloom.encoders import columns


def test_detects_columns_with_nulls_without_full_profiling(spark, monkeypatch):
    monkeypatch.delattr(columns, "column_stats")
    rows = [(1, None, None, 1.0, "", None), (2, 0, 2, float("nan"), None, None)]
    df = spark.createDataFrame(
        rows,
        "person_id long, outcome int, `a.b` int, full double, text string, void double",
    )
    assert columns.MissingFlagger().fit(df).columns == ["a.b", "text", "void"]
    assert columns.MissingFlagger().fit(df.limit(0)).columns == []
