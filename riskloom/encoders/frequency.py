"""Frequency encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.encoders.base import Encoder
from riskloom.encoders.codebook import Codebook, entry_bytes, measure_columns
from riskloom.operators.categories import value_counts
from riskloom.operators.joins import HOT_KEY_SHARE
from riskloom.operators.reshape import COLUMN_NAME
from riskloom.runtime import materialize

FREQUENCY_SUFFIX = "_float"


@dataclass(eq=False)
class FrequencyEncoder(Encoder):
    """Learns each value's relative frequency over all rows, including nulls, and adds it as `{column}_float`.

    Unseen values are encoded as 0. Nulls are also 0, unless `null_as` maps them to an existing value's frequency.
    """

    columns: Sequence[str]
    null_as: str | None = None

    def _fit(self, dataset: DataFrame) -> Codebook:
        return self.fit_counts(value_counts(dataset, self.columns))

    def fit_counts(self, counts: DataFrame) -> Codebook:
        """Fit from precomputed `value_counts` of the columns."""
        counts = materialize(counts)
        stats = measure_columns(
            counts, self.columns, n_bytes=entry_bytes(), n_rows=F.sum("n_rows")
        )
        frequency = col("n_rows") / max([1, *stats["n_rows"].values()])
        return FrequencyCodebook(
            entries=counts.select(COLUMN_NAME, "value", frequency.alias("code")),
            defaults=dict.fromkeys(self.columns, 0.0),
            n_bytes=stats["n_bytes"],
            suffix=FREQUENCY_SUFFIX,
            null_as=self.null_as,
        )


@dataclass(eq=False, kw_only=True)
class FrequencyCodebook(Codebook):
    """A codebook whose frequencies also identify hot keys, including null, so even streaming joins can be salted."""

    def _hot_entries(self, entries: DataFrame, code_col: str) -> DataFrame:
        return entries.filter(col(code_col) > HOT_KEY_SHARE)


def add_frequency_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `{column}_float` columns with each value's relative frequency within `df`."""
    return FrequencyEncoder(columns).fit(df).transform(df)


def frequency_columns(columns: Sequence[str]) -> list[str]:
    """Return the frequency-encoded column names for `columns`."""
    return [column + FREQUENCY_SUFFIX for column in columns]
