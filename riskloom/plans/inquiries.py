"""Features derived from the credit inquiry log."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from riskloom.encoders.frequency import frequency_columns
from riskloom.operators.aggregation import (
    Aggregate,
    Feature,
    aggregate_features,
    get_feature_names,
)
from riskloom.operators.categories import (
    Category,
    CategoryCounts,
    categories_from_schema,
    category_counts,
    find_categories,
)
from riskloom.operators.event_time import with_ages, with_event_time
from riskloom.operators.joins import with_merge_hint
from riskloom.operators.pruning import (
    ZERO_MEASURES,
    materialize_pruned,
    is_mostly_zero,
    has_name_in,
)
from riskloom.operators.statistics import count_where, means, recency_stats
from riskloom.operators.trailing import Horizons, sliding_month_counts
from riskloom.plans.settings import ANCHOR_DATE
from riskloom.schema import INQUIRER_KIND, INQUIRY_CATEGORIES, INQUIRY_DATE, KEY

FREQUENCY_CATEGORIES = ("var_02", "var_03", "var_04", "var_05")
MIN_NONZERO_SHARE = 0.01

INQUIRY_COUNT = Aggregate("query_times", "count(*)", default=0)
# Conditional counts for selected inquirer types and one inquiry reason.
NAMED_COUNTS = (
    count_where("query_var1_c2_count", "var_01 = 'C2'"),
    count_where("query_var1_c3_count", "var_01 = 'C3'"),
    count_where("query_var2_t1_count", "var_02 = 'T1'"),
)
RECENCY = tuple(recency_stats("query"))
MEAN_FREQUENCIES = tuple(means("query", frequency_columns(FREQUENCY_CATEGORIES)))
SLIDING_COUNTS = tuple(sliding_month_counts())


def trailing_velocity(horizons: Horizons = Horizons()) -> list[Feature]:
    """Return trailing-window counts, monthly means and momentum for inquiries with a known inquirer type."""
    return [
        *horizons.counts("query_times", INQUIRER_KIND),
        *horizons.monthly_means("query_times"),
        *horizons.momentum("query_times"),
    ]


def with_inquiry_ages(inquiries: DataFrame, as_of: date = ANCHOR_DATE) -> DataFrame:
    """Add each inquiry's event date and age columns relative to `as_of`."""
    return with_ages(with_event_time(inquiries, INQUIRY_DATE), as_of)


def all_category_counts(inquiries: DataFrame, persons: DataFrame) -> CategoryCounts:
    """Count the inquiries for each of `persons` in every category found in the log."""
    return CategoryCounts.of(inquiries, INQUIRY_CATEGORIES, persons)


def build_inquiry_block(
    inquiries: DataFrame,
    persons: DataFrame,
    as_of: date = ANCHOR_DATE,
    min_share: float = MIN_NONZERO_SHARE,
) -> DataFrame:
    """Return category counts, a total and sliding two-month counts, one wide row per row of `persons`.

    Category counts and the total are dropped if they are non-zero for less than `min_share` of the persons.
    """
    block = build_candidate_block(inquiries, persons, as_of, min_share)
    return materialize_pruned(
        block, inquiry_pruning_rule(min_share), ZERO_MEASURES
    ).table


def build_candidate_block(
    inquiries: DataFrame,
    persons: DataFrame,
    as_of: date = ANCHOR_DATE,
    min_share: float = MIN_NONZERO_SHARE,
) -> DataFrame:
    """Build the unpruned inquiry block, skipping categories with too few rows to reach `min_share`."""
    min_rows = max(1, math.floor(min_share * persons.count()))
    return build_inquiry_block_for_categories(
        inquiries,
        persons,
        find_categories(inquiries, INQUIRY_CATEGORIES, min_rows),
        as_of,
    )


def inquiry_pruning_rule(min_share: float = MIN_NONZERO_SHARE) -> Column:
    """Return the column pruning rule used by `build_inquiry_block`."""
    return is_mostly_zero(min_share) & ~has_name_in(*get_feature_names(SLIDING_COUNTS))


def build_inquiry_block_for_categories(
    inquiries: DataFrame,
    persons: DataFrame,
    categories: Sequence[Category],
    as_of: date = ANCHOR_DATE,
) -> DataFrame:
    """Build the unpruned inquiry block for the given categories, without fitting anything on the log."""
    spine = with_merge_hint(persons.select(KEY))
    return aggregate_features(
        with_inquiry_ages(inquiries, as_of), _block_features(categories), spine=spine
    )


def inquiry_columns(schema: StructType) -> list[str]:
    """List the columns of a feature table that came from `build_inquiry_block`."""
    return [
        name
        for name in get_feature_names(_block_features(categories_from_schema(schema)))
        if name in schema.names
    ]


def _block_features(categories: Sequence[Category]) -> list[Feature]:
    inquiry_categories = [
        category for category in categories if category.column in INQUIRY_CATEGORIES
    ]
    return [*category_counts(inquiry_categories), INQUIRY_COUNT, *SLIDING_COUNTS]
