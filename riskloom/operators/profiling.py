"""Column profiling for wide tables. Each profile is computed in a single scan."""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from riskloom.functions.columns import FLOAT, INTEGER, STRING, feature_columns, kind_of
from riskloom.functions.sql import literal, quote
from riskloom.operators.cohorts import union_all
from riskloom.operators.reshape import COLUMN_NAME, NUM_VALUE, TEXT_VALUE, stack
from riskloom.runtime import in_isolated_session

YEAR_FLOOR = 2000
POOLED_SCOPE = "pooled"
# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# The `column_stats` metrics that pruning rules use and `ColumnStatsObserver` can collect, with their SQL types.
MEASURES = MappingProxyType(
    {
        "kind": "string",
        **dict.fromkeys(["n_filled", "n_null", "n_nonzero", "n_above"], "long"),
        "varies": "boolean",
    }
)

_N_ROWS = "count(*)"


def column_stats(df: DataFrame, above: float = YEAR_FLOOR) -> DataFrame:
    """Return one row of statistics per feature column. Only one partial aggregate per column and task is shuffled.

    Columns: `column_name`, `kind`, `n_rows`, `n_filled`, `n_null`, `n_nonzero` (anything but numeric 0,
    including nulls), `n_above` (numbers greater than `above`), `min_value`, `max_value`, and `varies`, which is true
    for two or more distinct non-null values.
    """
    num_value = col(NUM_VALUE)
    text_value = col(TEXT_VALUE)
    # Min/max of hashes allows hash aggregation, whereas min/max of strings would force a sort of all values.
    text_hash = when(text_value.isNotNull(), xxhash64(text_value))
    varies = coalesce(
        F.min(text_hash) != F.max(text_hash),
        F.min(num_value) != F.max(num_value),
        lit(False),
    )
    stats_df = (
        _melt_by_type(df, feature_columns(df))
        .groupBy(COLUMN_NAME)
        .agg(
            count("*").alias("n_rows"),
            count_if(_is_non_null()).alias("n_filled"),
            count_if(~num_value.eqNullSafe(0)).alias("n_nonzero"),
            count_if(num_value > above).alias("n_above"),
            F.min(num_value).alias("min_value"),
            F.max(num_value).alias("max_value"),
            varies.alias("varies"),
        )
    )
    return stats_df.withColumns(
        {"kind": _declared_kind(df), "n_null": col("n_rows") - col("n_filled")}
    )


class ColumnStatsObserver:
    """Collects `column_stats` metrics while a DataFrame is written, avoiding a second scan.

    Every task reports every metric for every column, so request only the `metrics` you need.

    Attributes:
        findings: Statistics from the last write, as JSON that can be persisted and parsed by `observed_stats_to_df`.
    """

    def __init__(self, metrics: Collection[str] = MEASURES, above: float = YEAR_FLOOR):
        self._measures = metrics
        self._above = above
        self.findings = "[]"

    @contextmanager
    def watching(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield `df` observed for one write. With no downstream shuffle, task retries do not double-count rows."""
        fields = [df.schema[name] for name in feature_columns(df)]
        # Deduplicate the aggregates, or Spark would compute each occurrence and send it with every task result.
        agg_exprs = list(
            dict.fromkeys(
                [
                    _N_ROWS,
                    *(sql for field in fields for sql in self._needed(field).values()),
                ]
            )
        )
        observation = Observation()
        # In Spark 4.1, an observation makes its session unserializable, which breaks some models.
        with in_isolated_session(df) as isolated_df:
            yield isolated_df.observe(
                observation, expr(f"to_json(array({', '.join(agg_exprs)})) AS totals")
            )
        totals = dict(
            zip(agg_exprs, json.loads(observation.get["totals"]), strict=True)
        )
        self.findings = json.dumps(
            [self._describe(field, totals) for field in fields if totals[_N_ROWS]]
        )

    def _needed(self, field: StructField) -> dict[str, str]:
        """Return the integer-valued SQL aggregate used to derive each requested metric for a column."""
        column = quote(field.name)
        is_string = kind_of(field.dataType) == STRING
        comparable_expr = (
            f"IF({column} IS NULL, NULL, xxhash64({column}))" if is_string else column
        )
        agg_exprs = {
            **dict.fromkeys(["n_filled", "n_null"], f"count({column})"),
            "n_nonzero": _N_ROWS if is_string else f"count(IF({column} = 0, NULL, 1))",
            "n_above": (
                "0"
                if is_string
                else f"count(IF({column} > {literal(self._above)}, 1, NULL))"
            ),
            "varies": f"int(NOT min({comparable_expr}) <=> max({comparable_expr}))",
        }
        return {name: sql for name, sql in agg_exprs.items() if name in self._measures}

    def _describe(
        self, field: StructField, totals: Mapping[str, int]
    ) -> dict[str, str | int]:
        stats = {name: totals[sql] for name, sql in self._needed(field).items()}
        stats |= {
            "kind": kind_of(field.dataType),
            "n_null": totals[_N_ROWS] - stats.get("n_null", 0),
            "varies": bool(stats.get("varies")),
        }
        return {COLUMN_NAME: field.name, "n_rows": totals[_N_ROWS]} | {
            name: stats[name] for name in self._measures
        }


def observed_stats_to_df(
    spark: SparkSession, stats_json: str, metrics: Collection[str] = MEASURES
) -> DataFrame:
    """Parse `ColumnStatsObserver.findings` into a DataFrame of `column_name`, `n_rows` and the given metrics."""
    fields = ", ".join(
        [
            f"{COLUMN_NAME}: string",
            "n_rows: long",
            *(f"{name}: {MEASURES[name]}" for name in metrics),
        ]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(stats_json), f"array<struct<{fields}>>"))
    )


def column_roles(df: DataFrame) -> DataFrame:
    """Identify categorical feature columns from their declared types.

    `encoded` flags string columns, which need integer encoding. `categorical` also flags integer columns without
    nulls, which are assumed to be category codes rather than quantities.
    """
    is_string = col("kind") == STRING
    is_category_code = (col("kind") == INTEGER) & (col("n_null") == 0)
    return column_stats(df).select(
        COLUMN_NAME,
        "kind",
        "n_null",
        is_string.alias("encoded"),
        (is_string | is_category_code).alias("categorical"),
    )


def describe_columns(
    df: DataFrame, group_by: str, expected_groups: Sequence[str] = ()
) -> DataFrame:
    """Compute exact statistics for every column in each group, to reconcile a load against its source.

    `expected_groups` are included even when empty. Columns: the `group_by` column, `column_name`, `n_rows`,
    `n_filled`, `n_distinct`, then `n_chars` for strings and `min_value` and `max_value` for numbers.
    """
    columns = [name for name in df.columns if name != group_by]
    counts_df = (
        _melt_by_type(df, columns, [group_by])
        .groupBy(group_by, COLUMN_NAME, NUM_VALUE, TEXT_VALUE)
        .count()
    )
    zero_counts_df = (
        df.sparkSession.range(1, numPartitions=1)
        .selectExpr(f"explode({literal(list(expected_groups))}) AS {quote(group_by)}")
        .selectExpr("*", f"explode({literal(columns)}) AS {COLUMN_NAME}", "0L AS count")
    )
    all_counts_df = union_all([counts_df, zero_counts_df])
    n_chars = coalesce(F.sum(col("count") * length(TEXT_VALUE)), lit(0))
    return all_counts_df.groupBy(group_by, COLUMN_NAME).agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(_is_non_null(), col("count")).otherwise(0)).alias("n_filled"),
        count_if(_is_non_null()).alias("n_distinct"),
        when(_declared_kind(df) == STRING, n_chars).alias("n_chars"),
        F.min(NUM_VALUE).alias("min_value"),
        F.max(NUM_VALUE).alias("max_value"),
    )


def approx_cardinality(df: DataFrame, scope: str | None = None) -> DataFrame:
    """Estimate each feature column's distinct non-null count, overall and for each value of `scope`.

    Only fixed-size HyperLogLog sketches are shuffled, and the overall estimate merges the per-scope sketches.
    Columns: `column_name`, `scope`, `n_filled` (exact) and `approx_distinct`.
    """
    columns = feature_columns(df)
    group_columns = [scope] if scope else []
    count_exprs = {
        f"_count_{index}": f"count({quote(name)})" for index, name in enumerate(columns)
    }
    sketch_exprs = {
        f"_sketch_{index}": _hll_sketch_expr(name) for index, name in enumerate(columns)
    }
    wide_df = df.groupBy(*group_columns).agg(
        count("*"),
        *(
            expr(f"{sql} AS {name}")
            for name, sql in (count_exprs | sketch_exprs).items()
        ),
    )
    column_specs = {
        COLUMN_NAME: ("STRING", [literal(name) for name in columns]),
        "n_filled": ("BIGINT", list(count_exprs)),
        "sketch": ("BINARY", list(sketch_exprs)),
    }
    scopes = array(
        *(col(name).cast("string") for name in group_columns), lit(POOLED_SCOPE)
    )
    return (
        stack(wide_df, group_columns, column_specs)
        .withColumn("scope", explode(scopes))
        .groupBy(COLUMN_NAME, "scope")
        .agg(
            F.sum("n_filled").alias("n_filled"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def _hll_sketch_expr(name: str) -> str:
    """Return SQL that sketches a column's hashes, since `hll_sketch_agg` rejects doubles and skips empty strings."""
    column = quote(name)
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_PRECISION})"


def _melt_by_type(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` by type. Integers too large for a double to represent exactly are also emitted as strings."""
    kinds = {field.name: kind_of(field.dataType) for field in df.schema}
    text_templates = {
        STRING: "{0}",
        FLOAT: "NULL",
        INTEGER: "IF({0} BETWEEN -{1} AND {1}, NULL, {0})",
    }
    column_specs = {
        COLUMN_NAME: ("STRING", [literal(name) for name in columns]),
        NUM_VALUE: (
            "DOUBLE",
            ["NULL" if kinds[name] == STRING else quote(name) for name in columns],
        ),
        TEXT_VALUE: (
            "STRING",
            [
                text_templates[kinds[name]].format(quote(name), 2**53)
                for name in columns
            ],
        ),
    }
    return stack(df, keep, column_specs)


def _is_non_null() -> Column:
    return col(NUM_VALUE).isNotNull() | col(TEXT_VALUE).isNotNull()


def _declared_kind(df: DataFrame) -> Column:
    map_entries = ", ".join(
        f"{literal(field.name)}, '{kind_of(field.dataType)}'" for field in df.schema
    )
    return expr(f"CAST(map({map_entries}) AS MAP<STRING, STRING>)[{COLUMN_NAME}]")
