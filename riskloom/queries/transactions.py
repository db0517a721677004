"""Cleaning and per-person aggregation of the transaction log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.encoders.frequency import add_frequency_columns
from riskloom.operators.aggregation import (
    Feature,
    aggregate_features,
    get_feature_names,
)
from riskloom.operators.event_time import (
    DAY_AGE,
    EVENT_DATE,
    EVENT_TIME,
    MONTH_AGE,
    with_calendar_fields,
)
from riskloom.operators.reshape import TEXT_VALUE, features_to_long
from riskloom.operators.trailing import Horizons, backtest_totals, month_starts
from riskloom.plans import transactions
from riskloom.plans.settings import ANCHOR_DATE
from riskloom.schema import AMOUNT, KEY, TRANSACTION_CATEGORIES, TRANSACTION_TIME
from riskloom.sources.tables import PROFILES, TRANSACTIONS, read_table

_HORIZONS = Horizons()


def dedup_ignoring_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the recording time column and deduplicate re-sent transactions."""
    return transactions.dedup_transactions(_read_transactions(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction timestamps and derive calendar fields and ages as of the anchor date."""
    calendar_columns = ["event_year", "event_month", "event_hour", "event_clock"]
    df = with_calendar_fields(
        transactions.with_transaction_ages(_read_transactions(spark, data_dir))
    )
    return df.select(
        KEY,
        TRANSACTION_TIME,
        EVENT_TIME,
        EVENT_DATE,
        *calendar_columns,
        MONTH_AGE,
        DAY_AGE
    )


def months_before_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's age in calendar months as of the anchor date."""
    return transactions.with_transaction_ages(
        _read_transactions(spark, data_dir)
    ).select(KEY, TRANSACTION_TIME, MONTH_AGE)


def days_before_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's age in days as of the anchor date."""
    return transactions.with_transaction_ages(
        _read_transactions(spark, data_dir)
    ).select(KEY, TRANSACTION_TIME, DAY_AGE)


def bad_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's transactions with a null or all-zero recording time."""
    return transactions.count_invalid_recording_times(
        _read_transactions(spark, data_dir)
    )


def cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's total cost and purchase count after deduplication."""
    return aggregate_features(
        transactions.dedup_transactions(_read_transactions(spark, data_dir)),
        transactions.COST_TOTALS,
    )


def cost_per_occasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's number of purchase occasions (distinct timestamps) and mean cost per occasion."""
    return transactions.cost_per_occasion(_read_transactions(spark, data_dir))


def payment_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum, minimum and range of each buyer's payments."""
    return aggregate_features(
        _read_transactions(spark, data_dir), transactions.PAYMENT_RANGE
    )


def transaction_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each buyer's distinct transactions by channel, product category, payment method and state."""
    return transactions.all_category_counts(_read_transactions(spark, data_dir)).long()


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's cost features and category counts, excluding mostly-zero features."""
    return features_to_long(
        transactions.build_transaction_block(_read_transactions(spark, data_dir))
    ).drop(TEXT_VALUE)


def frequency_encode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's categorical columns with frequency encodings computed over the full log."""
    df = _read_transactions(spark, data_dir).select(KEY, *TRANSACTION_CATEGORIES)
    return add_frequency_columns(df, TRANSACTION_CATEGORIES)


def transaction_mean_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each frequency-encoded transaction column per profile."""
    encoded_df = frequency_encode_log(spark, data_dir)
    return aggregate_features(
        encoded_df,
        transactions.MEAN_FREQUENCIES,
        spine=_read_profile_keys(spark, data_dir),
    )


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, minimum and maximum of the seven transaction measures per profile."""
    return _aggregate_per_profile(spark, data_dir, transactions.MEASURE_STATS)


def transaction_recency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction recency statistics per profile, in days and months before the anchor date."""
    return _aggregate_per_profile(spark, data_dir, transactions.RECENCY)


def transaction_conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each profile's transactions in five predefined categories."""
    return _aggregate_per_profile(spark, data_dir, transactions.NAMED_COUNTS)


def trailing_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's spend amount, frequency and momentum features over six trailing windows."""
    return _aggregate_per_profile(
        spark, data_dir, transactions.trailing_spend(_HORIZONS)
    )


def trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's total spend per trailing window."""
    return _select_trailing_features(spark, data_dir, _HORIZONS.sums("pay", AMOUNT))


def trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each profile's non-null transaction amounts per trailing window."""
    return _select_trailing_features(
        spark, data_dir, _HORIZONS.counts("pay_times", AMOUNT)
    )


def trailing_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's spend and non-null amount count, averaged per month of each trailing window."""
    return _select_trailing_features(
        spark,
        data_dir,
        _HORIZONS.monthly_means("pay") + _HORIZONS.monthly_means("pay_times"),
    )


def trailing_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's recent monthly spend and activity as ratios to longer trailing windows."""
    return _select_trailing_features(
        spark, data_dir, _HORIZONS.momentum("pay_times") + _HORIZONS.momentum("pay")
    )


def trailing_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's maximum and minimum amount per trailing window."""
    return _select_trailing_features(spark, data_dir, _HORIZONS.extremes("pay", AMOUNT))


def trailing_spend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time trailing spend at the start of each of the last 12 months, excluding later events."""
    df = transactions.with_transaction_ages(_read_transactions(spark, data_dir))
    return backtest_totals(
        df,
        _read_profile_keys(spark, data_dir),
        month_starts(ANCHOR_DATE, 12),
        "pay",
        AMOUNT,
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS)


def _read_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILES).select(KEY)


def _aggregate_per_profile(
    spark: SparkSession, data_dir: str, features: Sequence[Feature]
) -> DataFrame:
    return aggregate_features(
        transactions.with_transaction_ages(_read_transactions(spark, data_dir)),
        features,
        _read_profile_keys(spark, data_dir),
    )


def _select_trailing_features(
    spark: SparkSession, data_dir: str, features: Sequence[Feature]
) -> DataFrame:
    """Select a subset of the trailing spend features. Spark's column pruning skips unused aggregates."""
    return trailing_spend_features(spark, data_dir).select(
        KEY, *get_feature_names(features)
    )
