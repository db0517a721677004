"""Queries that aggregate the credit inquiry log per person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.encoders.frequency import add_frequency_columns
from riskloom.operators.aggregation import Feature, aggregate_features
from riskloom.operators.event_time import (
    DAY_AGE,
    EVENT_DATE,
    MONTH_AGE,
    with_calendar_fields,
)
from riskloom.operators.reshape import NUM_VALUE, features_to_long
from riskloom.plans import inquiries
from riskloom.schema import INQUIRY_DATE, KEY
from riskloom.sources.tables import INQUIRIES, PROFILES, read_table


def parse_inquiry_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each inquiry's date and add its year, month and age columns relative to the anchor date."""
    df = with_calendar_fields(
        inquiries.with_inquiry_ages(_read_inquiries(spark, data_dir))
    )
    return df.select(
        KEY, INQUIRY_DATE, EVENT_DATE, "event_year", "event_month", MONTH_AGE, DAY_AGE
    )


def inquiry_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inquiries per profile."""
    return _aggregate_per_profile(spark, data_dir, [inquiries.INQUIRY_COUNT])


def inquiry_conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inquiries per profile in three selected categories."""
    return _aggregate_per_profile(spark, data_dir, inquiries.NAMED_COUNTS)


def inquiry_recency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inquiry recency statistics per profile, in days and months before the anchor date."""
    return _aggregate_per_profile(spark, data_dir, inquiries.RECENCY)


def trailing_inquiry_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inquiry frequency and momentum per profile over six trailing windows."""
    return _aggregate_per_profile(spark, data_dir, inquiries.trailing_velocity())


def sliding_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inquiries per person in five sliding two-month windows leading up to the anchor date."""
    return aggregate_features(
        inquiries.with_inquiry_ages(_read_inquiries(spark, data_dir)),
        inquiries.SLIDING_COUNTS,
    )


def inquiry_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inquiries per profile for every value of the five categorical columns."""
    return inquiries.all_category_counts(
        _read_inquiries(spark, data_dir), _read_profile_keys(spark, data_dir)
    ).long()


def inquiry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pruned category counts, the total inquiry count and two-month window counts per profile."""
    block = inquiries.build_inquiry_block(
        _read_inquiries(spark, data_dir), _read_profile_keys(spark, data_dir)
    )
    return features_to_long(block).select(KEY, "feature", col(NUM_VALUE).cast("bigint"))


def frequency_encode_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inquiry's categorical columns with their frequency encodings, computed over the full log."""
    df = _read_inquiries(spark, data_dir).select(KEY, *inquiries.FREQUENCY_CATEGORIES)
    return add_frequency_columns(df, inquiries.FREQUENCY_CATEGORIES)


def inquiry_mean_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the frequency-encoded inquiry categories per profile, using frequencies from the full log."""
    encoded = frequency_encode_inquiries(spark, data_dir)
    return aggregate_features(
        encoded, inquiries.MEAN_FREQUENCIES, _read_profile_keys(spark, data_dir)
    )


def _read_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INQUIRIES)


def _read_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILES).select(KEY)


def _aggregate_per_profile(
    spark: SparkSession, data_dir: str, features: Sequence[Feature]
) -> DataFrame:
    return aggregate_features(
        inquiries.with_inquiry_ages(_read_inquiries(spark, data_dir)),
        features,
        _read_profile_keys(spark, data_dir),
    )
