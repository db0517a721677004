"""Tests for the deduplication state of the streaming cost features job."""

import re

from riskloom.schema import TRANSACTION_SCHEMA
from riskloom.streaming import jobs
from riskloom.streaming.sources import read_stream
from tests.support import collect_by_key


def test_state_keys_start_with_event_time_and_only_transactions_are_hashed(
    spark, tmp_path
):
    costs_df = jobs.cost_features_job().transform(
        read_stream(spark, str(tmp_path), TRANSACTION_SCHEMA)
    )
    plan = re.sub(r"#\d+L?", "", costs_df._jdf.queryExecution().analyzed().toString())
    assert re.findall(r"Deduplicate \[(.*?)\]", plan) == [
        "v_7, _digest",
        "new_occasion",
    ]
    assert plan.count("sha2(") == 1


def test_shared_timestamp_is_counted_separately_per_person(spark, tmp_path):
    events = [
        (1, "2017-05-03"),
        (11, "2017-05-03"),
        (1, "2017-05-03 0:0:1"),
        (None, "2017/5/3"),
        (2, "never"),
    ]
    input_df = spark.createDataFrame(events, "person_id long, v_7 string").selectExpr(
        "*", "6D AS v_12", "1D AS v_13"
    )
    input_df.to(TRANSACTION_SCHEMA).write.parquet(str(tmp_path / "inbox"))
    job = jobs.cost_features_job()
    stream_df = read_stream(spark, str(tmp_path / "inbox"), TRANSACTION_SCHEMA)
    job.start(
        stream_df, str(tmp_path / "output"), state_partitions=2
    ).awaitTermination()
    result_df = job.read(spark, str(tmp_path / "output"))
    assert collect_by_key(result_df, "cost", "cost_each_time") == {
        1: (12, 6),
        11: (6, 6),
        None: (6, 6),
        2: (6, None),
    }
