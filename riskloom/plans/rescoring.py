"""Streaming rescoring from transactions and inquiries, using an RFM model saved with its frequency encoders."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from riskloom.functions.columns import checksum
from riskloom.models.preparation import missing_indicator_stages
from riskloom.models.training import fit_model, filter_labelled, with_true_labels
from riskloom.operators.aggregation import (
    Aggregate,
    Feature,
    finalize_features,
    compute_raw_aggregates,
)
from riskloom.operators.cohorts import union_all
from riskloom.operators.event_time import DAY_AGE, MONTH_AGE
from riskloom.plans import inquiries, rfm, transactions
from riskloom.plans.settings import ANCHOR_DATE, DEFAULTS, Settings
from riskloom.runtime import stable_digest, materialize
from riskloom.schema import INQUIRY_SCHEMA, KEY, PROB, TRANSACTION_SCHEMA
from riskloom.sources.store import PersonStore
from riskloom.sources.tables import Tables
from riskloom.streaming.runner import StreamingJob

# A streaming query allows only one aggregation, so both logs share it. Inquiry ages get separate columns.
_INQUIRY_AGE_COLUMNS = {age: f"inquiry_{age}" for age in (DAY_AGE, MONTH_AGE)}
_ROW_COUNTS = (
    Aggregate("n_transactions", "count(is_transaction)", default=0),
    Aggregate("n_inquiries", "count(is_inquiry)", default=0),
)


@dataclass(frozen=True)
class RfmModel:
    """The shallow RFM classifier and the frequency encoders used to build its features."""

    frequencies: rfm.Frequencies
    scorer: PipelineModel

    @classmethod
    def fit(cls, tables: Tables, settings: Settings = DEFAULTS) -> "RfmModel":
        """Fit the frequency encoders, then fit the classifier on scene A's labelled persons."""
        frequencies = rfm.learn_frequencies(tables)
        features_df = with_true_labels(
            rfm.rfm_features_of_everyone(tables, frequencies, settings.as_of)
        )
        return cls(
            frequencies,
            fit_model(
                materialize(filter_labelled(features_df)),
                settings.shallow.learner(),
                missing_indicator_stages(),
            ),
        )

    @classmethod
    def load(cls, folder: str) -> "RfmModel":
        """Load a model written by `save`."""
        *encoders, scorer = PipelineModel.load(folder).stages
        return cls(rfm.Frequencies(*encoders), scorer)

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        PipelineModel([*self.frequencies, self.scorer]).save(folder)

    def score(self, tables: Tables, as_of: date = ANCHOR_DATE) -> DataFrame:
        """Batch-score every profile from the full logs."""
        return self.scorer.transform(
            rfm.rfm_features_of_everyone(tables, self.frequencies, as_of)
        ).select(KEY, PROB)


def build_rescoring_job(
    model: RfmModel, profiles: DataFrame, folder: str, as_of: date = ANCHOR_DATE
) -> StreamingJob:
    """Build a job that consumes transaction and inquiry streams and rescores each person with new events.

    A new `folder` is seeded with every profile's score for empty logs. The output table holds `n_transactions`,
    `n_inquiries` and `prob`, and converges to the result of `RfmModel.score` regardless of arrival order. The state is
    one row of running aggregates per person.

    Profiles are encoded once and stored bucketed by person, so a micro-batch reads only the buckets for its keys.
    A restart reuses the stored copy unless the profiles have changed.
    """
    encoded = rfm.profile_features(profiles, model.frequencies.profiles)
    version = stable_digest(encoded.select(checksum(encoded)).first())
    stored_profiles = PersonStore.sized_for(profiles, f"{folder}/profiles").table(
        f"encoded-{version}", lambda: encoded
    )
    features = [
        *rfm.SHOPPING,
        *map(_use_inquiry_age_columns, rfm.CREDIT_SEEKING),
        *_ROW_COUNTS,
    ]

    def aggregate_events(
        transactions_df: DataFrame, inquiries_df: DataFrame
    ) -> DataFrame:
        transactions_df = transactions.with_transaction_ages(
            model.frequencies.transactions.transform(transactions_df), as_of
        )
        inquiries_df = inquiries.with_inquiry_ages(
            model.frequencies.inquiries.transform(inquiries_df), as_of
        )
        events = [
            transactions_df.withColumn("is_transaction", lit(True)),
            inquiries_df.withColumnsRenamed(_INQUIRY_AGE_COLUMNS).withColumn(
                "is_inquiry", lit(True)
            ),
        ]
        return compute_raw_aggregates(union_all(events), features)

    def score_persons(persons: DataFrame, aggregates: DataFrame) -> DataFrame:
        features_df = finalize_features(aggregates, features, persons)
        return model.scorer.transform(features_df).select(
            KEY, *(count.name for count in _ROW_COUNTS), PROB
        )

    def create_empty_df(schema: StructType) -> DataFrame:
        return profiles.select(KEY).filter(lit(False)).to(schema)

    job = StreamingJob(
        aggregate_events,
        [KEY],
        finish=lambda updates: score_persons(stored_profiles.rows_of(updates), updates),
    )
    job.seed(
        score_persons(
            stored_profiles.rows,
            aggregate_events(
                create_empty_df(TRANSACTION_SCHEMA), create_empty_df(INQUIRY_SCHEMA)
            ),
        ),
        folder,
    )
    return job


def _use_inquiry_age_columns(feature: Feature) -> Feature:
    expression = feature.expression
    for age_column, inquiry_age_column in _INQUIRY_AGE_COLUMNS.items():
        expression = expression.replace(age_column, inquiry_age_column)
    return replace(feature, expression=expression)
