"""Tests for streaming jobs with late data, duplicates, restarts and replayed batches."""

import math
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, spark_partition_id

from riskloom.encoders.frequency import FrequencyEncoder
from riskloom.plans.rescoring import RfmModel, build_rescoring_job
from riskloom.plans.serving import fit_profile_model
from riskloom.schema import INQUIRY_SCHEMA, TRANSACTION_SCHEMA
from riskloom.sources.upserts import UpsertTable
from riskloom.streaming import jobs
from riskloom.streaming.runner import STATE_DEFAULTS, StreamingJob
from riskloom.streaming.sources import read_stream
from tests.support import collect_by_key


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source directory, runs a job to completion and reads its output."""

    def run_job(job, df):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = read_stream(
            spark, str(tmp_path / "inbox"), df.schema, files_per_batch=1
        )
        job.start(
            stream_df, str(tmp_path / "output"), state_partitions=2
        ).awaitTermination()
        return job.read(spark, str(tmp_path / "output"))

    return run_job


@pytest.fixture
def purchases(spark):
    def make_transactions(*rows):
        df = spark.createDataFrame(
            list(rows), "person_id long, v_7 string, v_12 double, v_11 string"
        )
        return df.selectExpr("*", "v_12 AS v_6", "1D AS v_13", "'W1' AS v_1").to(
            TRANSACTION_SCHEMA
        )

    return make_transactions


def test_drops_duplicates_regardless_of_lateness(spark, deliver, purchases):
    job = jobs.distinct_transactions_job()
    deliver(
        job,
        purchases(
            (1, "2014-01-01", 0.0, "a"),
            (2, None, None, "a"),
            (3, "2017-05-03", 1.0, "a"),
        ),
    )
    result_df = deliver(
        job,
        purchases(
            (1, "2014-01-01", -0.0, "b"),
            (2, None, math.nan, "b"),
            (3, "2017/5/3", 1.0, "a"),
        ),
    )
    assert collect_by_key(result_df.groupBy("person_id").count(), "count") == {
        1: 1,
        2: 1,
        3: 2,
    }
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cost_features_deduplicate_transactions_and_timestamps_across_batches(
    deliver, purchases
):
    job = jobs.cost_features_job()
    deliver(job, purchases((1, "2017-05-03", 10.0, "a"), (2, None, 5.0, "a")))
    duplicate_row = (1, "2017-05-03", 10.0, "b")
    same_timestamp_row = (1, "2017/5/3 0:00", 2.0, "a")
    result_df = deliver(
        job,
        purchases(
            duplicate_row, duplicate_row, same_timestamp_row, (1, "2014-1-1", 6.0, "a")
        ),
    )
    assert collect_by_key(result_df, "cost", "cost_times", "cost_each_time") == {
        1: (18, 3, 9),
        2: (5, 1, None),
    }


def test_batch_replay_after_crash_is_idempotent(deliver, purchases, monkeypatch):
    job = jobs.trailing_spend_job()
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, df, change_id):
        original_upsert(table, df, change_id)
        raise RuntimeError("crashed before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        deliver(
            job, purchases((1, "2017-05-03", 10.0, "a"), (2, "2017-05-03", 3.0, "a"))
        )
    result_df = deliver(
        job, purchases((1, "2017-05-03", 10.0, "a"), (1, "2016-09-01", -4.0, "a"))
    )
    assert collect_by_key(
        result_df, "total_pay_last_1_month", "total_pay_last_12_month"
    ) == {1: (20, 16), 2: (3, 3)}


def test_late_inquiry_updates_both_overlapping_windows(spark, deliver):
    job = jobs.inquiry_window_counts_job()
    for dates in (["2017-02-28", None], ["2017/1/1"]):
        inquiries_df = spark.createDataFrame(
            [(1, day) for day in dates], "person_id long, var_06 string"
        )
        result_df = deliver(job, inquiries_df.to(INQUIRY_SCHEMA))
    expected = {date(2016, 12, 1): 1, date(2017, 1, 1): 2, date(2017, 2, 1): 1}
    assert collect_by_key(result_df, "n_inquiries", key="span_start") == expected


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_saved_model_streaming_scores_match_batch_scores(
    tables, quick, configure, deliver, tmp_path, broadcast_limit
):
    model = fit_profile_model(tables, quick)
    model.save(str(tmp_path / "model"))
    expected = collect_by_key(model.transform(tables.profiles), "prob")

    configure("spark.riskloom.broadcastLimitBytes", broadcast_limit)
    job = jobs.profile_scoring_job(str(tmp_path / "model"))
    deliver(job, tables.profiles.filter("cohort LIKE '%A'"))
    assert (
        collect_by_key(deliver(job, tables.profiles.filter("cohort LIKE '%B'")), "prob")
        == expected
    )


@pytest.mark.parametrize("per_batch", [False, True])
def test_null_categories_in_stream_do_not_skew_partitions(
    spark, as_if_large, tmp_path, per_batch
):
    df = spark.range(8000, numPartitions=8).selectExpr(
        "id AS person_id", "IF(id % 2 = 0, NULL, string(id)) AS shop"
    )
    df.write.parquet(str(tmp_path / "inbox"))
    encoder_model = FrequencyEncoder(["shop"]).fit(df)

    def encode(input_df):
        return encoder_model.transform(input_df).withColumn(
            "task", spark_partition_id()
        )

    job = (
        StreamingJob(lambda stream_df: stream_df, ["person_id"], encode)
        if per_batch
        else StreamingJob(encode)
    )
    job.start(
        read_stream(spark, str(tmp_path / "inbox"), df.schema), str(tmp_path)
    ).awaitTermination()
    null_counts = collect_by_key(
        job.read(spark, str(tmp_path)).filter("shop IS NULL").groupBy("task").count(),
        "count",
        key="task",
    )
    assert sum(null_counts.values()) == 4000 and max(null_counts.values()) <= 2000


def test_rescoring_from_both_streams_matches_batch_scores(
    spark, tables, quick, tmp_path
):
    model = RfmModel.fit(tables, quick)
    output_dir = str(tmp_path / "output")
    model.save(str(tmp_path / "model"))
    sources = {
        str(tmp_path / "purchases"): tables.transactions,
        str(tmp_path / "requests"): tables.inquiries,
    }

    for bucket in (0, 1):
        job = build_rescoring_job(
            RfmModel.load(str(tmp_path / "model")), tables.profiles, output_dir
        )
        for source_dir, events_df in sources.items():
            events_df.filter(pmod(F.hash("*"), 2) == bucket).coalesce(1).write.mode(
                "append"
            ).parquet(source_dir)
        streams = [
            read_stream(spark, source_dir, events_df.schema)
            for source_dir, events_df in sources.items()
        ]
        job.start(streams, output_dir, state_partitions=2).awaitTermination()

    result_df = job.read(spark, output_dir)
    assert collect_by_key(result_df, "prob") == collect_by_key(
        model.score(tables), "prob"
    )
    totals = result_df.agg(F.sum("n_transactions"), F.sum("n_inquiries")).first()
    assert totals == (
        tables.transactions.filter("person_id != 0").count(),
        tables.inquiries.count(),
    )
