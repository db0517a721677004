"""Tests for column statistics observed during a write."""

from riskloom.operators.profiling import (
    ColumnStatsObserver,
    column_stats,
    observed_stats_to_df,
)


def test_observer_computes_each_count_once(spark):
    df = spark.range(9).selectExpr(
        "id AS person_id", *(f"nullif(id * {n}, 2000) AS x{n}" for n in (0, 1, 1000))
    )
    observer = ColumnStatsObserver()
    with observer.watching(df) as observed_df:
        observed_df.write.format("noop").mode("append").save()
        plan = observed_df._jdf.queryExecution().analyzed().toString()
    assert plan.count("count(") == 1 + 3 * 3
    stats_df = observed_stats_to_df(spark, observer.findings)
    assert sorted(stats_df.collect()) == sorted(
        column_stats(df).select(stats_df.columns).collect()
    )
