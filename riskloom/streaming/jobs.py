"""Streaming jobs. They reuse the batch definitions, so a stream and a backfill produce the same table.

No job sets a watermark: duplicates and late data can arrive months later and must still be counted correctly.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit

from riskloom.operators.aggregation import Aggregate, aggregate_features
from riskloom.operators.cohorts import union_all
from riskloom.operators.dedup import dedup_stream_by, dedup_stream_ignoring
from riskloom.operators.event_time import EVENT_TIME, with_event_time
from riskloom.operators.trailing import count_by_month_span
from riskloom.plans import transactions
from riskloom.plans.settings import ANCHOR_DATE
from riskloom.schema import INQUIRY_DATE, KEY, PROB, RECORDING_TIME, TRANSACTION_TIME
from riskloom.streaming.runner import StreamingJob


def distinct_transactions_job() -> StreamingJob:
    """Append deduplicated transactions, ignoring recording time when comparing rows."""
    return StreamingJob(_deduplicate_transactions)


def cost_features_job() -> StreamingJob:
    """Maintain each person's `cost`, `cost_times` and `cost_each_time` over their distinct transactions."""
    return StreamingJob(_cost_features, keys=[KEY])


def trailing_spend_job(as_of: date = ANCHOR_DATE) -> StreamingJob:
    """Maintain each person's trailing-window spend aggregates (sum, count, min/max) at `as_of`."""
    aggregates = [
        feature
        for feature in transactions.trailing_spend()
        if isinstance(feature, Aggregate)
    ]
    return StreamingJob(
        lambda rows: aggregate_features(
            transactions.with_transaction_ages(rows, as_of), aggregates
        ),
        keys=[KEY],
    )


def inquiry_window_counts_job() -> StreamingJob:
    """Maintain each person's inquiry count for every window of two calendar months."""
    return StreamingJob(
        lambda rows: count_by_month_span(
            with_event_time(rows, INQUIRY_DATE), "n_inquiries"
        ),
        keys=[KEY, "span_start"],
    )


def profile_scoring_job(model_path: str) -> StreamingJob:
    """Score each incoming profile with a saved model and upsert its `prob`.

    Each micro-batch is scored as a static DataFrame, so that its skewed categories can be detected and salted.
    """
    model = PipelineModel.load(model_path)
    return StreamingJob(
        lambda rows: rows,
        [KEY],
        finish=lambda batch_df: model.transform(batch_df).select(KEY, PROB),
    )


def _deduplicate_transactions(rows: DataFrame) -> DataFrame:
    return dedup_stream_ignoring(rows, [RECORDING_TIME], filed_by=[TRANSACTION_TIME])


def _cost_features(rows: DataFrame) -> DataFrame:
    """Aggregate cost features. Streaming has no distinct count, so union in one marker row per person and event time."""
    purchases = with_event_time(_deduplicate_transactions(rows), TRANSACTION_TIME)
    # Prefix the deduplication key with the timestamp, as for purchases. A null timestamp gives a null, uncounted marker.
    marker = concat(
        col(EVENT_TIME).cast("string"), concat_ws("", lit("/"), col(KEY).cast("string"))
    )
    markers_df = with_event_time(rows, TRANSACTION_TIME).select(
        KEY, marker.alias("new_occasion")
    )
    occasion_count = Aggregate(transactions.OCCASIONS.name, "count(new_occasion)")
    features = [
        *transactions.COST_TOTALS,
        transactions.COST_PER_OCCASION,
        transactions.DATED_COST,
        occasion_count,
    ]
    totals = aggregate_features(
        union_all([purchases, dedup_stream_by(markers_df, "new_occasion")]), features
    )
    return totals.drop(transactions.DATED_COST.name, occasion_count.name)
