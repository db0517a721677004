"""Aggregate features over each person's full history."""

from collections.abc import Sequence

from riskloom.functions.sql import Scalar, quote
from riskloom.operators.aggregation import Aggregate
from riskloom.operators.event_time import DAY_AGE, MONTH_AGE

UNDEFINED_AGE = 9999

_SUMMARY_TEMPLATES = {
    "mean": "avg({0})",
    # Merging partial moments can leave floating-point error near 1e-15, so force 0 when all values are equal.
    "std": "stddev_samp({0}) * IF(min({0}) = max({0}), 0, 1)",
    "min": "min({0})",
    "max": "max({0})",
}


def summary_stats(
    prefix: str, columns: Sequence[str], default: Scalar = None
) -> list[Aggregate]:
    """Build `{prefix}_{stat}_{column}`: mean, sample standard deviation, minimum and maximum of non-null values."""
    return [
        Aggregate(f"{prefix}_{stat}_{column}", template.format(quote(column)), default)
        for stat, template in _SUMMARY_TEMPLATES.items()
        for column in columns
    ]


def recency_stats(prefix: str) -> list[Aggregate]:
    """Build `summary_stats` for event age in days, then in months. Undefined statistics default to 9999."""
    return [
        stat
        for age_column in (DAY_AGE, MONTH_AGE)
        for stat in summary_stats(prefix, [age_column], UNDEFINED_AGE)
    ]


def means(prefix: str, columns: Sequence[str]) -> list[Aggregate]:
    """Build `{prefix}_{column}_mean`: the mean of each column, defaulting to 0 for persons without rows."""
    return [
        Aggregate(f"{prefix}_{column}_mean", f"avg({quote(column)})", default=0)
        for column in columns
    ]


def count_where(name: str, condition: str) -> Aggregate:
    """Build a count of the rows matching a SQL condition, defaulting to 0 for persons without rows."""
    return Aggregate(name, f"count_if({condition})", default=0)
