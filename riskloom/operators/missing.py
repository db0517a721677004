"""Missing value handling. Every reader applies `nan_to_null`, so missing values are always null internally."""

from pyspark.sql import DataFrame

from riskloom.functions.columns import (
    NUMERIC,
    STRING,
    feature_columns,
    with_sql_columns,
)
from riskloom.functions.sql import literal, quote

MISSING_NUMBER = -1
MISSING_TEXT = "-1"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark counts NaN as a value and sorts it above every number."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return with_sql_columns(
        df, {name: f"nanvl({quote(name)}, NULL)" for name in float_columns}
    )


def fill_missing(
    df: DataFrame, numeric_value: int = MISSING_NUMBER, string_value: str = MISSING_TEXT
) -> DataFrame:
    """Replace every missing feature value with a sentinel. Labels and other non-feature columns are not filled."""
    numeric_fills = dict.fromkeys(feature_columns(df, *NUMERIC), numeric_value)
    dtypes = dict(df.dtypes)
    string_fills = {
        name: string_value for name in feature_columns(df) if dtypes[name] == STRING
    }
    return _fill(df, numeric_fills | string_fills)


def fill_column_range(df: DataFrame, positions: slice, value: int = 0) -> DataFrame:
    """Fill missing values in numeric columns that can only be identified by position."""
    return _fill(df, dict.fromkeys(df.columns[positions], value))


def _fill(df: DataFrame, fill_values: dict[str, int | str]) -> DataFrame:
    fill_exprs = {
        name: f"coalesce({quote(name)}, {literal(value)})"
        for name, value in fill_values.items()
    }
    return with_sql_columns(nan_to_null(df), fill_exprs)
