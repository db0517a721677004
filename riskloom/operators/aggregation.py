"""Declarative per-person features over an event log, computed in a single aggregation.

The log is scanned once and shuffled once, regardless of the number of features. Map-side partial aggregation
handles skew: even a person who accounts for a third of the log produces only one shuffled row per task.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from riskloom.functions.sql import Scalar, literal, quote
from riskloom.schema import KEY

# Column metadata key for features whose low-order bits depend on floating-point summation order.
IS_SUM = "is_sum"

_SUM_BASED_AGGREGATE_PATTERN = re.compile(
    r"\b(?:sum|avg|mean|stddev\w*|var(?:iance|_pop|_samp))\(", re.IGNORECASE
)


@dataclass(frozen=True)
class Aggregate:
    """A SQL aggregate over a person's rows. `default` replaces null, including for persons with no rows."""

    name: str
    expression: str
    default: Scalar = None
    metadata: Mapping[str, Scalar] = field(default_factory=dict)


@dataclass(frozen=True)
class Derived:
    """A SQL expression over spine columns and aggregates, evaluated after defaults are applied."""

    name: str
    expression: str


Feature = Aggregate | Derived


def aggregate_features(
    df: DataFrame,
    features: Sequence[Feature],
    spine: DataFrame | None = None,
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """Compute `features` for every key in `df`, or for exactly the rows of `spine` if one is given.

    The result has the keys, the other columns of the spine, and then the features in the order given.
    """
    return finalize_features(
        compute_raw_aggregates(df, features, keys), features, spine, keys
    )


def compute_raw_aggregates(
    df: DataFrame, features: Sequence[Feature], keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Compute only the `Aggregate` features, without applying defaults. Streaming queries keep these as state."""
    agg_exprs = [
        expr(f"{feature.expression} AS {quote(feature.name)}")
        for feature in features
        if isinstance(feature, Aggregate)
    ]
    return (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )


def finalize_features(
    aggregates_df: DataFrame,
    features: Sequence[Feature],
    spine: DataFrame | None = None,
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """Join the output of `compute_raw_aggregates` to the spine, if any, then apply defaults and add derived features."""
    df = aggregates_df
    passthrough_cols = list(map(quote, keys))
    if spine is not None:
        df = spine.join(aggregates_df, list(keys), "left")
        passthrough_cols += [quote(name) for name in spine.columns if name not in keys]
    filled_df = df.select(
        *passthrough_cols,
        *(
            _with_default(feature)
            for feature in features
            if isinstance(feature, Aggregate)
        ),
    )
    feature_cols = [
        (
            _derived_column(feature)
            if isinstance(feature, Derived)
            else quote(feature.name)
        )
        for feature in features
    ]
    return filled_df.select(*passthrough_cols, *feature_cols)


def repartition_by_row_count(
    df: DataFrame, n_rows: int, rows_per_task: int, key: str = KEY
) -> DataFrame:
    """Repartition `n_rows` rows into tasks of about `rows_per_task`, to bound the number of groups per task.

    Rows with the same key and input partition stay together, so partial aggregation remains just as effective and
    skewed keys stay spread across partitions.
    """
    if n_rows <= rows_per_task:
        return df
    return df.repartition(math.ceil(n_rows / rows_per_task), key, spark_partition_id())


def merge_aggregates(aggregates: Sequence[Aggregate]) -> list[Aggregate]:
    """Return aggregates that merge each person's partial sums or counts."""
    return [
        replace(aggregate, expression=f"sum({quote(aggregate.name)})")
        for aggregate in aggregates
    ]


def get_feature_names(features: Sequence[Feature]) -> list[str]:
    """Return the output column names of `features`."""
    return [feature.name for feature in features]


def _derived_column(feature: Derived) -> Column:
    return expr(feature.expression).alias(feature.name, metadata={IS_SUM: True})


def _with_default(aggregate: Aggregate) -> Column:
    name = quote(aggregate.name)
    filled = expr(f"coalesce({name}, {literal(aggregate.default)}) AS {name}")
    metadata = dict(aggregate.metadata) | (
        {IS_SUM: True}
        if _SUM_BASED_AGGREGATE_PATTERN.search(aggregate.expression)
        else {}
    )
    return filled.alias(aggregate.name, metadata=metadata) if metadata else filled
