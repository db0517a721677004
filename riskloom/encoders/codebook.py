"""Categorical encoding with fitted lookup tables of any cardinality.

The cardinality of some columns grows with the table, so the mappings are kept in a DataFrame. `StringIndexer` and
similar encoders would collect them to the driver and serialize them with every task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from riskloom.encoders.base import Stage
from riskloom.functions.columns import with_sql_columns
from riskloom.functions.sql import literal, quote
from riskloom.operators.joins import FIELD_BYTES, ROW_BYTES, Lookup, join_lookups
from riskloom.operators.reshape import COLUMN_NAME

# About 150 short values. Scanning a map of this size is cheaper than copying a wide row through a join.
INLINE_LIMIT_BYTES = 8 * 1024


@dataclass(eq=False, kw_only=True)
class Codebook(Stage):
    """Looks up the code for each value and writes it to `{column}{suffix}`.

    The lookup strategy depends on the size of each column's mapping: a map literal for the smallest, a broadcast
    join for larger ones, and a salted shuffle join for those too large to broadcast.

    Attributes:
        entries: Lookup table with `column_name`, `value` (as a string) and `code`.
        defaults: Default code for unmatched values, for each column to encode.
        n_bytes: Size in bytes of each column's entries.
        suffix: Output column suffix. If empty, the input column is overwritten.
        null_as: Lookup key to use for nulls. If None, nulls get the default code.
    """

    entries: DataFrame
    defaults: Mapping[str, int | float | None]
    n_bytes: Mapping[str, int]
    suffix: str = ""
    null_as: str | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        join_keys = {}
        lookups = []
        select_exprs = {name: quote(name) for name in dataset.columns}
        for index, (column, default) in enumerate(self.defaults.items()):
            value_expr = (
                f"coalesce(CAST({quote(column)} AS STRING), {literal(self.null_as)})"
            )
            if column in self._literal_maps:
                code_expr = (
                    f"try_element_at({self._literal_maps[column]}, {value_expr})"
                )
            else:
                join_key = f"_value_{index}"
                code_expr = f"_code_{index}"
                join_keys[join_key] = value_expr
                entries = self.entries.filter(f"{COLUMN_NAME} = {literal(column)}")
                lookup_df = entries.selectExpr(
                    f"value AS {join_key}", f"code AS {code_expr}"
                )
                lookups.append(
                    Lookup(
                        lookup_df,
                        join_key,
                        self.n_bytes[column],
                        self._hot_entries(lookup_df, code_expr),
                    )
                )
            output_col = column + self.suffix
            select_exprs[output_col] = (
                f"coalesce({self._code_from(code_expr)}, {literal(default)}) AS {quote(output_col)}"
            )
        return join_lookups(with_sql_columns(dataset, join_keys), lookups).selectExpr(
            *select_exprs.values()
        )

    def _code_from(self, code_expr: str) -> str:
        """Return the SQL expression for a row's encoded value, given the one for its matched `code`."""
        return code_expr

    def _hot_entries(self, entries: DataFrame, code_col: str) -> DataFrame | None:
        """Return a column's hot-key entries, or None if they cannot be identified from the codes."""
        return None

    @cached_property
    def _literal_maps(self) -> dict[str, str]:
        """Value-to-code SQL map literals for columns whose entries fit within `INLINE_LIMIT_BYTES`."""
        inline_cols = [
            column
            for column, size in self.n_bytes.items()
            if size <= INLINE_LIMIT_BYTES
        ]
        pairs_by_column: dict[str, list[str]] = {}
        for row in self.entries.filter(
            col(COLUMN_NAME).isin(inline_cols) & col("value").isNotNull()
        ).collect():
            pairs_by_column.setdefault(row[COLUMN_NAME], []).append(
                f"{literal(row['value'])}, {literal(row['code'])}"
            )
        return {
            column: f"map({', '.join(pairs)})"
            for column, pairs in pairs_by_column.items()
        }


def entry_bytes(code_fields: int = 1) -> Column:
    """Return an aggregate expression that estimates the broadcast size of a column's entries."""
    overhead = ROW_BYTES + FIELD_BYTES * (1 + code_fields)
    return F.sum(coalesce(octet_length("value"), lit(0)) + overhead)


def measure_columns(
    entries: DataFrame, columns: Sequence[str], **metrics: Column
) -> dict[str, dict[str, int]]:
    """Aggregate entries in one job and return `result[metric][column]`. Columns with no entries get 0."""
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    rows = entries.groupBy(COLUMN_NAME).agg(*agg_exprs).collect()
    return {
        name: dict.fromkeys(columns, 0) | {row[COLUMN_NAME]: row[name] for row in rows}
        for name in metrics
    }
