"""Categorical values and their per-category count columns."""

import hashlib
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from riskloom.functions.sql import Scalar, literal, quote
from riskloom.operators.aggregation import Aggregate
from riskloom.operators.joins import Lookup, join_lookups
from riskloom.operators.reshape import COLUMN_NAME, DISPLAY_NAME, TEXT_VALUE, melt
from riskloom.runtime import materialize
from riskloom.schema import KEY

# The vocabulary is joined in pages: rows of about this many values each.
PAGE_VALUES = 1000
# Column names are part of the query plan, so the driver holds them. Spark cannot handle many more than this.
MAX_WIDE_COLUMNS = 50_000

_MAX_NAME_PART = 32
_PLAIN_VALUE = re.compile(rf"[A-Z0-9]{{1,{_MAX_NAME_PART}}}")


class Category(NamedTuple):
    """A single value of a categorical column. Strings are compared exactly."""

    column: str
    value: Scalar

    @property
    def name(self) -> str:
        """A sanitized column name that is unique to this value, even when compared case-insensitively.

        Upper-case codes are used unchanged. Other values get a hash suffix, so a name never depends on which
        other values are present.
        """
        if isinstance(self.value, str) and _PLAIN_VALUE.fullmatch(self.value):
            return f"{self.column}__{self.value}"
        sanitized = re.sub(r"[^A-Za-z0-9]+", "_", str(self.value))[:_MAX_NAME_PART]
        digest = hashlib.blake2b(ascii(self.value).encode(), digest_size=6).hexdigest()
        return f"{self.column}__{sanitized}_{digest}"

    @property
    def condition(self) -> str:
        """A null-safe SQL predicate that matches rows with this value."""
        return f"{quote(self.column)} <=> {literal(self.value)}"

    @property
    def display_name(self) -> str:
        """The column name combined with the original value."""
        return f"{self.column}__{self.value}"

    @property
    def metadata(self) -> dict[str, Scalar]:
        """Column metadata that records the source column and original value on the generated column."""
        return {
            DISPLAY_NAME: self.display_name,
            "category_column": self.column,
            "category_value": self.value,
        }


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per `by`, `column_name` and `value` (as a string, including null), in one scan of all columns."""
    melted_df = melt(df, texts=columns, keep=by)
    return melted_df.groupBy(*by, COLUMN_NAME, col(TEXT_VALUE).alias("value")).agg(
        count("*").alias("n_rows")
    )


def find_categories(
    df: DataFrame, columns: Sequence[str], min_rows: int = 1
) -> list[Category]:
    """Return the sorted non-null values of `columns` that occur in at least `min_rows` rows, for pivoting."""
    return collect_categories(
        value_counts(df, columns).filter(col("n_rows") >= min_rows)
    )


def collect_categories(values_df: DataFrame) -> list[Category]:
    """Collect the non-null `column_name` and `value` pairs as a sorted list of categories."""
    return sorted(
        Category(*row)
        for row in values_df.select(COLUMN_NAME, "value").dropna().collect()
    )


def category_counts(categories: Sequence[Category]) -> list[Aggregate]:
    """Return aggregates that count a person's rows in each category, defaulting to 0."""
    return [
        Aggregate(
            category.name,
            f"count_if({category.condition})",
            default=0,
            metadata=category.metadata,
        )
        for category in categories
    ]


def categories_from_schema(schema: StructType) -> list[Category]:
    """Recover the categories from a wide table's column metadata, for example to rebuild its columns on new data."""
    return [
        Category(field.metadata["category_column"], field.metadata["category_value"])
        for field in schema
        if "category_column" in field.metadata
    ]


@dataclass(frozen=True)
class CategoryCounts:
    """Per-person row counts for every non-null value of the selected columns, for a vocabulary of any size.

    Attributes:
        persons: The keys to include in the output.
        counts: The non-zero counts, as key, `column_name`, `value` and `n_rows`.
        vocabulary: The distinct `column_name` and `value` pairs in `counts`.
    """

    persons: DataFrame
    counts: DataFrame
    vocabulary: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], persons_df: DataFrame | None = None
    ) -> "CategoryCounts":
        """Compute the counts in one scan of `df`, for `persons_df` if given, or else for every key in `df`."""
        counts_df = materialize(value_counts(df, columns, by=[KEY]))
        vocabulary_df = materialize(
            counts_df.select(COLUMN_NAME, "value").dropna().distinct()
        )
        keys_df = (
            counts_df.select(KEY).distinct()
            if persons_df is None
            else persons_df.select(KEY)
        )
        return cls(keys_df, counts_df.dropna(), vocabulary_df)

    def wide(self, max_columns: int = MAX_WIDE_COLUMNS) -> DataFrame:
        """Pivot to one zero-filled row per person, with one column per value, named by `Category.name`.

        Raises `ValueError` before collecting any values if there are more than `max_columns`. `long` has no such limit.
        """
        if (n_values := self.vocabulary.count()) > max_columns:
            raise ValueError(
                f"{n_values} values are too many to become columns; use the long form."
            )

        def build_count_column(category: Category) -> Column:
            map_key = f"named_struct('{COLUMN_NAME}', {literal(category.column)}, 'value', {literal(category.value)})"
            return expr(f"coalesce(own[{map_key}], 0)").alias(
                category.name, metadata=category.metadata
            )

        df = self.persons.join(self._own_counts(), KEY, "left")
        return df.select(
            KEY, *map(build_count_column, collect_categories(self.vocabulary))
        )

    def long(self) -> DataFrame:
        """Return the same counts as `wide` in long format: key, `column_name`, `category` and `n_rows`.

        The vocabulary is split into pages and stays on the executors. The join produces one row per person and page,
        and zero counts are generated only after the last shuffle.
        """
        n_pages = max(1, math.ceil(self.vocabulary.count() / PAGE_VALUES))
        page = pmod(F.hash(COLUMN_NAME, "value"), lit(n_pages)).alias("page")
        pages_df = self.vocabulary.groupBy(page).agg(
            collect_list(struct(COLUMN_NAME, "value")).alias("entries")
        )
        df = self.persons.withColumn(
            "page", explode(sequence(lit(0), lit(n_pages - 1)))
        )
        df = df.join(self._own_counts(page), [KEY, "page"], "left")
        df = join_lookups(
            df,
            [Lookup(pages_df, "page", Lookup.measured(self.vocabulary).n_bytes)],
            "inner",
        )
        return df.select(KEY, "own", explode("entries").alias("entry")).selectExpr(
            KEY,
            f"entry.{COLUMN_NAME}",
            "entry.value AS category",
            "coalesce(own[entry], 0) AS n_rows",
        )

    def _own_counts(self, *by: Column) -> DataFrame:
        entries = collect_list(struct(struct(COLUMN_NAME, "value"), "n_rows"))
        return self.counts.groupBy(KEY, *by).agg(map_from_entries(entries).alias("own"))
