"""Features over trailing calendar-month windows, relative to an as-of date.

Each window is a conditional aggregate rather than a window function, so all windows share one pass over the log.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    expr,
    lit,
    trunc,
    when,
)

from riskloom.functions.dates import months_before
from riskloom.functions.sql import literal, quote
from riskloom.operators.aggregation import Aggregate, Derived
from riskloom.operators.event_time import EVENT_DATE, MONTH_AGE
from riskloom.schema import KEY

HORIZON_MONTHS = (1, 3, 6, 12, 24, 36)
RECENT_MONTHS = (1, 3)
# Added to the denominator of a momentum ratio, so that an inactive person gets 0 rather than null.
MOMENTUM_SMOOTHING = 0.001


@dataclass(frozen=True)
class Horizons:
    """Builds trailing-window features from rows with a `month_from_now` column.

    Horizon m covers rows at most m months old, including the as-of month and any later rows.
    With `exclude_future`, it covers only the m full months before the as-of month. Horizons that are
    also in `recent_months` are compared with longer ones to compute momentum.
    """

    months: Sequence[int] = HORIZON_MONTHS
    recent_months: Sequence[int] = RECENT_MONTHS
    exclude_future: bool = False

    def sums(self, measure: str, column: str) -> list[Aggregate]:
        """Build `total_{measure}_last_{m}_month`: the sum of `column`."""
        return self._per_horizon(f"total_{measure}", "sum", column)

    def counts(self, measure: str, column: str) -> list[Aggregate]:
        """Build `total_{measure}_last_{m}_month`: the non-null count of `column`."""
        return self._per_horizon(f"total_{measure}", "count", column)

    def extremes(self, measure: str, column: str) -> list[Aggregate]:
        """Build `max_{measure}_last_{m}_month` and `min_{measure}_last_{m}_month` from `column`."""
        max_aggregates = self._per_horizon(f"max_{measure}", "max", column)
        return max_aggregates + self._per_horizon(f"min_{measure}", "min", column)

    def monthly_means(self, measure: str) -> list[Derived]:
        """Build `mean_{measure}_last_{m}_month`: the measure's total divided by m, including inactive months."""
        return [
            Derived(f"mean_{measure}_last_{m}_month", _monthly_mean_expr(measure, m))
            for m in self.months
        ]

    def momentum(self, measure: str) -> list[Derived]:
        """Build `mean_{measure}_last_{s}divide_{m}_month`: the ratio of each recent monthly mean to each longer one."""
        return [
            Derived(
                f"mean_{measure}_last_{short_horizon}divide_{long_horizon}_month",
                f"try_divide({_monthly_mean_expr(measure, short_horizon)},"
                f" {literal(MOMENTUM_SMOOTHING)} + {_monthly_mean_expr(measure, long_horizon)})",
            )
            for short_horizon in self.recent_months
            for long_horizon in self.months
            if long_horizon > short_horizon and short_horizon in self.months
        ]

    def _per_horizon(
        self, prefix: str, agg_function: str, column: str
    ) -> list[Aggregate]:
        past_only_filter = f" AND {MONTH_AGE} >= 1" if self.exclude_future else ""
        return [
            Aggregate(
                f"{prefix}_last_{m}_month",
                f"{agg_function}({quote(column)}) FILTER (WHERE {MONTH_AGE} <= {m}{past_only_filter})",
                default=0,
            )
            for m in self.months
        ]


def sliding_month_counts(n_windows: int = 5, width: int = 2) -> list[Aggregate]:
    """Build `month1` to `month{n_windows}`: row counts in sliding windows of `width` calendar months, oldest first.

    One window starts in each of the `n_windows` months before the as-of month. Persons without rows get null,
    which distinguishes them from persons whose rows all fall outside the window.
    """
    start_ages = range(n_windows, 0, -1)
    return [
        Aggregate(
            f"month{index}",
            f"count_if({MONTH_AGE} BETWEEN {age - width + 1} AND {age})",
        )
        for index, age in enumerate(start_ages, start=1)
    ]


def count_by_month_span(
    df: DataFrame, output_column: str, width: int = 2, key: str = KEY
) -> DataFrame:
    """Count dated rows per person and `span_start`, in windows of `width` months that slide by one month."""
    month = trunc(EVENT_DATE, "month")
    window_starts = when(
        month.isNotNull(),
        array(*(add_months(month, -offset) for offset in range(width))),
    )
    windows_df = df.select(key, explode(window_starts).alias("span_start"))
    return windows_df.groupBy(key, "span_start").agg(count("*").alias(output_column))


def month_starts(end_date: date, n_months: int) -> list[date]:
    """Return the first day of each of the `n_months` months up to and including the month of `end_date`."""
    end_index = end_date.year * 12 + end_date.month
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(end_index - n_months, end_index)
    ]


def backtest_totals(
    df: DataFrame,
    spine_df: DataFrame,
    as_of_dates: Sequence[date],
    measure: str,
    column: str,
    months: Sequence[int] = HORIZON_MONTHS,
) -> DataFrame:
    """Sum and count `column` over the full months before each as-of date, per person in `spine_df` and `as_of`.

    The log is pre-aggregated to one row per person and month. Only those rows, at most a few dozen per person,
    are replicated for each as-of date, so additional dates never require another scan of the log.
    """
    start_date = add_months(trunc(lit(min(as_of_dates)), "month"), -max(months))
    is_in_range = col(EVENT_DATE).between(start_date, lit(max(as_of_dates)))
    month = when(is_in_range, trunc(EVENT_DATE, "month")).alias("month")
    monthly_df = df.groupBy(KEY, month).agg(
        F.sum(column).alias("total"), count(column).alias("times")
    )
    history_df = (
        spine_df.select(KEY)
        .join(monthly_df, KEY, "left")
        .withColumn("as_of", explode(lit(sorted(set(as_of_dates)))))
        .withColumn(MONTH_AGE, months_before(col("as_of"), col("month")))
    )
    horizons = Horizons(months, exclude_future=True)
    aggregates = horizons.sums(measure, "total") + horizons.sums(
        f"{measure}_times", "times"
    )
    return history_df.groupBy(KEY, "as_of").agg(
        *(
            expr(f"coalesce({aggregate.expression}, 0)").alias(aggregate.name)
            for aggregate in aggregates
        )
    )


def _monthly_mean_expr(measure: str, months: int) -> str:
    return f"{quote(f'total_{measure}_last_{months}_month')} / {months}"
