"""One-hot encoding for low-cardinality columns."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.encoders.base import Encoder, Stage
from riskloom.functions.columns import FLOAT, INTEGER, feature_columns
from riskloom.functions.sql import Scalar, quote
from riskloom.operators.categories import Category
from riskloom.operators.profiling import approx_cardinality
from riskloom.operators.reshape import COLUMN_NAME, DISPLAY_NAME, melt


@dataclass(eq=False)
class LowCardinalityEncoder(Encoder):
    """Finds features of any type with fewer than `threshold` distinct values, counting null as a value.

    Approximate distinct counts first exclude columns far above the threshold, to avoid shuffling their values.
    Exact counts are then computed for the remaining columns.
    """

    threshold: int = 10
    protected: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> "Indicators":
        estimates = approx_cardinality(dataset.drop(*self.protected))
        candidates = (
            estimates.filter(col("approx_distinct") <= 2 * self.threshold)
            .select(COLUMN_NAME)
            .collect()
        )
        distinct_values = _collect_distinct_values(
            dataset, [row[COLUMN_NAME] for row in candidates]
        )
        return Indicators(
            {
                name: sorted(
                    distinct_values[name], key=lambda value: (value is not None, value)
                )
                for name in dataset.columns
                if 0 < len(distinct_values[name]) < self.threshold
            }
        )


@dataclass(eq=False)
class Indicators(Stage):
    """Replaces each column in `values` with one 0/1 indicator per listed value. Unseen values encode as all zeros."""

    values: Mapping[str, Sequence[Scalar]]

    @property
    def categories(self) -> list[Category]:
        """The encoded categories, in output column order."""
        return [
            Category(column, value)
            for column, values in self.values.items()
            for value in values
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = {
            name: [] if name in self.values else [quote(name)]
            for name in dataset.columns
        }
        for category in self.categories:
            indicator = expr(f"CAST({category.condition} AS INT)")
            metadata = {DISPLAY_NAME: category.display_name}
            output_cols[category.column].append(
                indicator.alias(category.name, metadata=metadata)
            )
        return dataset.select(
            *(column for columns in output_cols.values() for column in columns)
        )


def _collect_distinct_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[Scalar]]:
    """Collect distinct values of low-cardinality columns. Integers are fetched as strings to avoid precision loss."""
    float_cols = set(feature_columns(df, FLOAT))
    integer_cols = set(feature_columns(df, INTEGER))
    melted_df = melt(
        df,
        numbers=[name for name in columns if name in float_cols],
        texts=[name for name in columns if name not in float_cols],
    )
    distinct_values = defaultdict(list)
    for name, num_value, text_value in melted_df.distinct().collect():
        if text_value is None:
            distinct_values[name].append(num_value)
        else:
            distinct_values[name].append(
                int(text_value) if name in integer_cols else text_value
            )
    return distinct_values
