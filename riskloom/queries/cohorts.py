"""Queries for table and cohort membership, and joins on the person key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from riskloom.functions.columns import feature_columns
from riskloom.operators import cohorts, dedup, joins
from riskloom.operators.aggregation import Aggregate, aggregate_features
from riskloom.operators.missing import MISSING_NUMBER
from riskloom.operators.reshape import pack_columns
from riskloom.plans.feature_tables import build_shared_features
from riskloom.plans.inquiries import INQUIRY_COUNT
from riskloom.plans.transactions import MAX_PAYMENT
from riskloom.schema import (
    AMOUNT,
    COHORT,
    KEY,
    OUTCOME,
    PROFILE_TAIL,
    TAIL_VALUES,
    TRAIN_A,
)
from riskloom.sources.store import PersonStore
from riskloom.sources.tables import (
    INQUIRIES,
    PROFILES,
    TARGETS,
    TRANSACTIONS,
    read_table,
    read_tables,
)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct persons in either log, with a membership flag for each log."""
    logs = {
        "transactions": read_table(spark, data_dir, TRANSACTIONS),
        "inquiries": read_table(spark, data_dir, INQUIRIES),
    }
    return dedup.distinct_entities(logs)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join profiles to labels and pack the trailing numeric columns into an array."""
    profiles = read_table(spark, data_dir, PROFILES)
    labelled = joins.join_labels(
        profiles.drop(COHORT), read_table(spark, data_dir, TARGETS), "inner"
    )
    return pack_columns(labelled, profiles.columns[PROFILE_TAIL], TAIL_VALUES)


def join_features_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join profiles to both logs' aggregates, leaving nulls where a person has no rows in a log.

    Profiles are bucketed by person, so the join shuffles only the logs' partial aggregates.
    """
    persons = read_table(spark, data_dir, PROFILES).select(KEY, COHORT)
    spend_aggregates = [Aggregate("n_transactions", "count(*)"), MAX_PAYMENT]
    return joins.join_feature_blocks(
        PersonStore.sized_for(persons).table("persons", lambda: persons).rows,
        aggregate_features(read_table(spark, data_dir, TRANSACTIONS), spend_aggregates),
        aggregate_features(read_table(spark, data_dir, INQUIRIES), [INQUIRY_COUNT]),
    )


def join_labels_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join profiles and labels, flagging which of the two each person has."""
    profiles = read_table(spark, data_dir, PROFILES).select(KEY, COHORT)
    coverage = joins.label_coverage(profiles, read_table(spark, data_dir, TARGETS))
    return coverage.select(KEY, COHORT, OUTCOME, "has_profile", "has_label")


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's amount and buyer age, which defaults to -1 if the age or profile is missing."""
    ages = read_table(spark, data_dir, PROFILES).select(
        KEY, col("var1").alias("buyer_age")
    )
    amounts = read_table(spark, data_dir, TRANSACTIONS).select(KEY, AMOUNT)
    return joins.lookup_with_default(amounts, ages, MISSING_NUMBER)


def cohort_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions of persons whose profile is in the training cohort."""
    members = cohorts.of_cohorts(read_table(spark, data_dir, PROFILES), TRAIN_A)
    return joins.semi_join_members(read_table(spark, data_dir, TRANSACTIONS), members)


def cohort_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's sample weight and masked key (0.5 and 0 for the auxiliary cohort)."""
    persons = read_table(spark, data_dir, PROFILES).select(KEY, COHORT)
    return cohorts.with_masked_key(cohorts.with_cohort_weight(persons))


def mask_cohort_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a masked key for sharing outside the team, set to 0 for the auxiliary cohort."""
    return cohorts.with_masked_key(
        read_table(spark, data_dir, PROFILES).select(KEY, COHORT)
    )


def split_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for all cohorts together, then return each cohort's person, label and feature counts."""
    cohort_dfs = cohorts.split_cohorts(
        build_shared_features(read_tables(spark, data_dir))
    )
    sizes = {
        cohort: df.agg(
            count("*").alias("n_persons"),
            count(OUTCOME).alias("n_labelled"),
            lit(len(feature_columns(df))).alias("n_features"),
        )
        for cohort, df in cohort_dfs.items()
    }
    return cohorts.union_cohorts(sizes).select(
        COHORT, "n_persons", "n_labelled", "n_features"
    )
