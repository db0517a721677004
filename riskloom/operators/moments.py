"""Per-person statistics that can be updated incrementally without rescanning earlier rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    least,
    sqrt,
    struct,
    var_pop,
    when,
)

from riskloom.schema import KEY

MOMENTS = "moments"


def moments_by_person(df: DataFrame, column: str, key: str = KEY) -> DataFrame:
    """Aggregate each person's non-null values into a struct of count, mean, sum of squared deviations, min and max."""
    n_values = count(column)
    moments = _moments_struct(
        n_values, avg(column), var_pop(column) * n_values, F.min(column), F.max(column)
    )
    return df.groupBy(key).agg(moments.alias(MOMENTS))


def merge_moments(old: Column, new: Column) -> Column:
    """Merge two moments structs. `old` may be null.

    Uses the pairwise update of Chan, Golub and LeVeque (1983), which avoids the catastrophic cancellation of the
    naive sum-of-squares formula on large values.
    """
    n_values = old["n"] + new["n"]
    delta = new["mean"] - old["mean"]
    new_weight = new["n"] / n_values
    merged = _moments_struct(
        n_values,
        old["mean"] + delta * new_weight,
        old["squares"] + new["squares"] + delta * delta * old["n"] * new_weight,
        least(old["min"], new["min"]),
        greatest(old["max"], new["max"]),
    )
    return (
        when(old.isNull() | (old["n"] == 0), new)
        .when(new["n"] == 0, old)
        .otherwise(merged)
    )


def stats_from_moments(moments: Column) -> dict[str, Column]:
    """Return `mean`, sample `std`, `min` and `max`. All are null if the count is 0; `std` is also null if it is 1."""
    m2 = when(moments["min"] == moments["max"], 0.0).otherwise(moments["squares"])
    std = when(moments["n"] > 1, sqrt(m2 / (moments["n"] - 1)))
    return {
        "mean": moments["mean"],
        "std": std,
        "min": moments["min"],
        "max": moments["max"],
    }


def _moments_struct(
    n_values: Column, mean: Column, m2: Column, min_value: Column, max_value: Column
) -> Column:
    return struct(
        n_values.alias("n"),
        mean.alias("mean"),
        m2.alias("squares"),
        min_value.alias("min"),
        max_value.alias("max"),
    )
