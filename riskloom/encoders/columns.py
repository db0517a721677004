"""Pipeline stages that select, impute, scale and assemble feature columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.encoders.base import Encoder, Stage
from riskloom.functions.columns import FLOAT, NUMERIC, feature_columns, with_sql_columns
from riskloom.functions.sql import literal, quote
from riskloom.operators.aggregation import IS_SUM
from riskloom.operators.missing import MISSING_NUMBER, MISSING_TEXT, fill_missing
from riskloom.operators.profiling import column_stats
from riskloom.operators.pruning import prune_columns
from riskloom.operators.reshape import COLUMN_NAME
from riskloom.schema import VECTOR

MISSING_SUFFIX = "_missing"

# Veltkamp splitting constant: x * c - (x * c - x) rounds off the low 23 bits of a double's 53-bit significand.
_SPLITTER = 2.0**23 + 1
_INFINITY = literal(math.inf)


@dataclass(eq=False)
class ColumnPruner(Encoder):
    """Learns which feature columns to keep under a pruning rule."""

    rule: Column

    def _fit(self, dataset: DataFrame) -> "ColumnSelector":
        return ColumnSelector(feature_columns(prune_columns(dataset, self.rule).table))


@dataclass(eq=False)
class ColumnSelector(Stage):
    """Drops all feature columns not listed in `kept`."""

    kept: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*set(feature_columns(dataset)).difference(self.kept))


@dataclass(eq=False)
class SumRounder(Stage):
    """Rounds sum-based features to about nine significant digits, leaving other values unchanged.

    The low-order bits of a floating-point sum depend on row order, which would make tree training nondeterministic.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sum_cols = [
            name
            for name in feature_columns(dataset, FLOAT)
            if dataset.schema[name].metadata.get(IS_SUM)
        ]
        round_template = "nanvl({0} * {1} - ({0} * {1} - {0}), {0})"
        return with_sql_columns(
            dataset,
            {
                name: round_template.format(quote(name), literal(_SPLITTER))
                for name in sum_cols
            },
        )


@dataclass(eq=False)
class MissingFiller(Stage):
    """Replaces missing feature values with sentinels."""

    number: int = MISSING_NUMBER
    text: str = MISSING_TEXT

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_missing(dataset, self.number, self.text)


@dataclass(eq=False)
class MissingFlagger(Encoder):
    """Learns which feature columns contain nulls, so trees can split on missingness even when it is rare."""

    def _fit(self, dataset: DataFrame) -> "MissingFlags":
        feature_cols = feature_columns(dataset)
        n_rows, *non_null_counts = dataset.selectExpr(
            "count(*)", *(f"count({quote(name)})" for name in feature_cols)
        ).first()
        return MissingFlags(
            [
                name
                for name, count in zip(feature_cols, non_null_counts, strict=True)
                if count < n_rows
            ]
        )


@dataclass(eq=False)
class MissingFlags(Stage):
    """Adds a `{column}_missing` indicator: 1 if the value is null, otherwise 0."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        flags = {
            name + MISSING_SUFFIX: f"CAST({quote(name)} IS NULL AS INT)"
            for name in self.columns
        }
        return with_sql_columns(dataset, flags)


@dataclass(eq=False)
class RangeScaler(Encoder):
    """Learns the minimum and maximum finite value of each numeric feature."""

    def _fit(self, dataset: DataFrame) -> "RangeScaling":
        numeric_cols = feature_columns(dataset, *NUMERIC)
        finite_df = dataset.selectExpr(
            *(
                f"{_finite_or_default_sql(name)} AS {quote(name)}"
                for name in numeric_cols
            )
        )
        stats = (
            column_stats(finite_df)
            .select(COLUMN_NAME, "min_value", "max_value")
            .fillna(0)
        )
        return RangeScaling({name: (low, high) for name, low, high in stats.collect()})


@dataclass(eq=False)
class RangeScaling(Stage):
    """Applies min-max scaling, mapping each column's fitted range to [0, 1].

    Constant columns map to 0, negative and positive infinity map to 0 and 1, and nulls are preserved.
    """

    ranges: Mapping[str, Sequence[float]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_sql_columns(
            dataset,
            {
                name: _min_max_scale_sql(name, *bounds)
                for name, bounds in self.ranges.items()
            },
        )


@dataclass(eq=False)
class DenseVectorizer(Encoder):
    """Records the numeric columns to assemble into the feature vector, and their order. Nulls become `missing`."""

    missing: float = MISSING_NUMBER

    def _fit(self, dataset: DataFrame) -> "DenseVectors":
        return DenseVectors(feature_columns(dataset, *NUMERIC), self.missing)


@dataclass(eq=False)
class DenseVectors(Stage):
    """Assembles `columns` into the `features` vector. Infinite values are treated as missing."""

    columns: Sequence[str]
    missing: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_exprs = [
            _finite_or_default_sql(name, self.missing) for name in self.columns
        ]
        return dataset.withColumn(
            VECTOR, array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
        )


def _finite_or_default_sql(name: str, default: float | None = None) -> str:
    return f"IF(abs(double({quote(name)})) < {_INFINITY}, double({quote(name)}), {literal(default)})"


def _min_max_scale_sql(name: str, low: float, high: float) -> str:
    value_expr = f"double({quote(name)})"
    if low == high:
        scaled_expr = f"abs({value_expr}) * 0"
    elif math.isfinite(high - low):
        scaled_expr = f"({value_expr} - {literal(low)}) / {literal(high - low)}"
    else:
        scaled_expr = (
            f"({value_expr} / 2 - {literal(low / 2)}) / {literal(high / 2 - low / 2)}"
        )
    return (
        f"IF(abs({value_expr}) = {_INFINITY}, double({value_expr} > 0), {scaled_expr})"
    )
