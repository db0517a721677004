"""Features computed from the transaction log."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    when,
)

from riskloom.encoders.frequency import frequency_columns
from riskloom.functions.columns import checksum
from riskloom.operators.aggregation import (
    Aggregate,
    Derived,
    Feature,
    merge_aggregates,
    aggregate_features,
)
from riskloom.operators.categories import (
    Category,
    CategoryCounts,
    category_counts,
    collect_categories,
)
from riskloom.operators.dedup import dedup_ignoring
from riskloom.operators.event_time import EVENT_TIME, with_ages, with_event_time
from riskloom.operators.joins import with_merge_hint
from riskloom.operators.pruning import ZERO_MEASURES, materialize_pruned, is_mostly_zero
from riskloom.operators.reshape import COLUMN_NAME
from riskloom.operators.statistics import (
    count_where,
    means,
    recency_stats,
    summary_stats,
)
from riskloom.operators.trailing import Horizons
from riskloom.plans.settings import ANCHOR_DATE
from riskloom.runtime import materialize
from riskloom.schema import (
    AMOUNT,
    CHANNEL,
    COHORT,
    KEY,
    PAYMENT,
    QUANTITY,
    RECORDING_TIME,
    TRANSACTION_CATEGORIES,
    TRANSACTION_MEASURES,
    TRANSACTION_TIME,
    UNIT_PRICE,
)

# Brand (`v_3`) is excluded because its cardinality is too high for per-value counts.
COUNTED_CATEGORIES = ("v_1", "v_2", "v_8", "v_14")
MIN_NONZERO_SHARE = 0.2
# Sentinel value the source system writes for a missing recording time.
ZERO_TIME = "0000-00-00 00:00:00"
LINE_COST = f"{UNIT_PRICE} * {QUANTITY}"

COST_TOTALS = (
    Aggregate("cost", f"sum({LINE_COST})", default=0),
    Aggregate("cost_times", f"count({CHANNEL})", default=0),
)
OCCASIONS = Aggregate("n_occasions", f"count(DISTINCT {EVENT_TIME})")
DATED_COST = Aggregate(
    "dated_cost", f"sum({LINE_COST}) FILTER (WHERE {EVENT_TIME} IS NOT NULL)", default=0
)
COST_PER_OCCASION = Derived(
    "cost_each_time", f"try_divide({DATED_COST.name}, {OCCASIONS.name})"
)

MAX_PAYMENT = Aggregate("max_pay", f"max({PAYMENT})")
MIN_PAYMENT = Aggregate("min_pay", f"min({PAYMENT})")
PAYMENT_RANGE = (
    MAX_PAYMENT,
    MIN_PAYMENT,
    Derived("difference", f"{MAX_PAYMENT.name} - {MIN_PAYMENT.name}"),
)

# Conditional counts for selected product categories, brands and one payment method.
NAMED_COUNTS = (
    count_where("trade_var2_c60_count", "v_2 = 'C60'"),
    count_where("trade_var2_c31_count", "v_2 = 'C31'"),
    count_where("trade_var3_a4_count", "v_3 = 'a4'"),
    count_where("trade_var3_r0_count", "v_3 = 'R0'"),
    count_where("trade_var8_pl1_count", "v_8 = 'PL1'"),
)
RECENCY = tuple(recency_stats("trade"))
MEASURE_STATS = tuple(summary_stats("cons", TRANSACTION_MEASURES))
MEAN_FREQUENCIES = tuple(means("trade", frequency_columns(TRANSACTION_CATEGORIES)))


def trailing_spend(horizons: Horizons = Horizons()) -> list[Feature]:
    """Return spend amount, frequency and momentum features for each trailing window."""
    return [
        *horizons.sums("pay", AMOUNT),
        *horizons.counts("pay_times", AMOUNT),
        *horizons.monthly_means("pay"),
        *horizons.monthly_means("pay_times"),
        *horizons.momentum("pay_times"),
        *horizons.momentum("pay"),
        *horizons.extremes("pay", AMOUNT),
    ]


def with_transaction_ages(
    transactions: DataFrame, as_of: date = ANCHOR_DATE
) -> DataFrame:
    """Add the event time and age columns, with ages measured relative to `as_of`."""
    return with_ages(with_event_time(transactions, TRANSACTION_TIME), as_of)


def dedup_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions. The recording time is dropped because it changes when a row is redelivered."""
    return dedup_ignoring(transactions, [RECORDING_TIME])


def count_invalid_recording_times(transactions: DataFrame) -> DataFrame:
    """Count rows with a null or all-zero recording time per person, omitting persons with no such rows."""
    is_zero = f"{RECORDING_TIME} = '{ZERO_TIME}'"
    counts = [
        Aggregate(f"{RECORDING_TIME}_bad_count", "count(*)"),
        count_where(f"{RECORDING_TIME}_zero_count", is_zero),
    ]
    return aggregate_features(
        transactions.filter(f"{RECORDING_TIME} IS NULL OR {is_zero}"), counts
    )


def cost_per_occasion(transactions: DataFrame, occasion: str = EVENT_TIME) -> DataFrame:
    """Return `n_occasions` and the mean cost per occasion, `cost_each_time`, for persons with a dated transaction.

    A purchase occasion is a distinct timestamp, or a distinct date when `occasion="event_date"`.
    """
    deduped_df = with_event_time(dedup_transactions(transactions), TRANSACTION_TIME)
    occasion_count = replace(OCCASIONS, expression=f"count(DISTINCT {occasion})")
    costs_df = aggregate_features(
        deduped_df, [occasion_count, DATED_COST, COST_PER_OCCASION]
    )
    return costs_df.filter(col(OCCASIONS.name) > 0).drop(DATED_COST.name)


def all_category_counts(transactions: DataFrame) -> CategoryCounts:
    """Count deduplicated transactions per person for every value of the `COUNTED_CATEGORIES` columns."""
    return CategoryCounts.of(dedup_transactions(transactions), COUNTED_CATEGORIES)


def build_transaction_block(
    transactions: DataFrame, min_share: float = MIN_NONZERO_SHARE
) -> DataFrame:
    """Return cost features and category counts, one wide row per person who has a dated transaction.

    Features that are non-zero for less than `min_share` of those persons are dropped. The log is scanned twice.
    """
    profile = Survey.of(transactions, [lit(True)])
    block_df = _aggregate_costs_and_counts(
        transactions, profile.shoppers(0), profile.candidates(0, min_share)
    )
    return materialize_pruned(block_df, is_mostly_zero(min_share), ZERO_MEASURES).table


def build_transaction_block_for_categories(
    transactions: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Build the unpruned transaction feature block for the given categories, without fitting on the log."""
    counted_categories = [
        category for category in categories if category.column in COUNTED_CATEGORIES
    ]
    return _aggregate_costs_and_counts(
        transactions, _count_occasions(transactions), counted_categories
    )


def totals_by_cohort(
    transactions: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Aggregate deduplicated transactions by person and cohort.

    Duplicates always belong to the same cohort, so the totals are additive across cohorts.
    """
    deduped_df = with_event_time(dedup_transactions(transactions), TRANSACTION_TIME)
    return aggregate_features(
        deduped_df, _total_aggregates(categories), keys=[KEY, COHORT]
    )


def merge_totals(
    totals_df: DataFrame, occasions_df: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Build a pool's unpruned transaction feature block from its `totals_by_cohort` rows and occasion counts."""
    return _aggregate_block(
        totals_df, merge_aggregates(_total_aggregates(categories)), occasions_df
    )


@dataclass(frozen=True)
class Survey:
    """Transaction log profile needed before aggregation, computed in one scan for any number of pools (row subsets).

    Each row of `table` describes a person, or a category if `column_name` is set, with one array element per pool.
    Occasions are counted here because they are not additive: the same person and timestamp may appear in two cohorts.
    """

    table: DataFrame

    @classmethod
    def of(
        cls,
        transactions: DataFrame,
        pool_filters: Sequence[Column],
        categories: Sequence[str] = COUNTED_CATEGORIES,
        with_checksum: bool = False,
    ) -> "Survey":
        """Profile the rows matching each of `pool_filters`. Computing a checksum forces a scan of every column."""
        grouping_sets = [[KEY, EVENT_TIME], *([name] for name in categories)]
        events_df = with_event_time(transactions, TRANSACTION_TIME)
        counts_df = events_df.groupingSets(
            grouping_sets, KEY, EVENT_TIME, *categories
        ).agg(
            coalesce(*(when(grouping(name) == 0, name) for name in categories)).alias(
                COLUMN_NAME
            ),
            array(*map(count_if, pool_filters)).alias("n_rows"),
            checksum(transactions) if with_checksum else lit(0).alias("checksum"),
        )
        value = coalesce(*(col(name).cast("string") for name in categories)).alias(
            "value"
        )
        row_counts = [
            col("n_rows")[pool_index] for pool_index in range(len(pool_filters))
        ]
        totals_df = counts_df.groupBy(KEY, COLUMN_NAME, value).agg(
            array(
                *(count(when(n_rows > 0, col(EVENT_TIME))) for n_rows in row_counts)
            ).alias(OCCASIONS.name),
            array(*map(F.sum, row_counts)).alias("n_rows"),
            F.sum("checksum").alias("checksum"),
        )
        return cls(materialize(totals_df))

    def shoppers(self, pool_index: int) -> DataFrame:
        """Return `n_occasions` for the persons who have a dated transaction in a pool."""
        return self._positive(OCCASIONS.name, pool_index, KEY)

    def value_counts(self, pool_index: int) -> DataFrame:
        """Return a pool's `n_rows` per `column_name` and `value`, including null values."""
        return self._positive("n_rows", pool_index, COLUMN_NAME, "value").filter(
            col(COLUMN_NAME).isNotNull()
        )

    def candidates(
        self, pool_index: int, min_share: float = MIN_NONZERO_SHARE
    ) -> list[Category]:
        """List the counted categories with enough rows to be non-zero for `min_share` of a pool's shoppers.

        A category needs at least one row per such shopper, so each column yields at most
        `rows per person / min_share` candidates regardless of its cardinality.
        """
        is_frequent = col("n_rows") >= math.floor(
            min_share * self.shoppers(pool_index).count()
        )
        is_counted = col(COLUMN_NAME).isin(*COUNTED_CATEGORIES)
        return collect_categories(
            self.value_counts(pool_index).filter(is_counted & is_frequent)
        )

    def checksum(self) -> Decimal | None:
        """Return the checksum of all rows. Only meaningful if the profile was built with `with_checksum=True`."""
        return (
            self.table.filter(col(COLUMN_NAME).isNull())
            .agg(F.sum("checksum"))
            .first()[0]
        )

    def _positive(self, counts: str, pool_index: int, *keys: str) -> DataFrame:
        return self.table.select(*keys, col(counts)[pool_index].alias(counts)).filter(
            col(counts) > 0
        )


def _count_occasions(transactions: DataFrame) -> DataFrame:
    """Count occasions per person. Duplicates do not affect the count, so only two raw log columns are shuffled."""
    occasions_df = aggregate_features(
        with_event_time(transactions, TRANSACTION_TIME), [OCCASIONS]
    )
    return occasions_df.filter(col(OCCASIONS.name) > 0)


def _aggregate_costs_and_counts(
    transactions: DataFrame, occasions_df: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    return _aggregate_block(
        with_event_time(dedup_transactions(transactions), TRANSACTION_TIME),
        _total_aggregates(categories),
        occasions_df,
    )


def _total_aggregates(categories: Sequence[Category]) -> list[Aggregate]:
    return [*COST_TOTALS, DATED_COST, *category_counts(categories)]


def _aggregate_block(
    df: DataFrame, aggregates: Sequence[Aggregate], occasions_df: DataFrame
) -> DataFrame:
    features = [
        *aggregates[: len(COST_TOTALS)],
        COST_PER_OCCASION,
        *aggregates[len(COST_TOTALS) :],
    ]
    return aggregate_features(df, features, spine=with_merge_hint(occasions_df)).drop(
        OCCASIONS.name, DATED_COST.name
    )
