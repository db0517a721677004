"""Reshape DataFrames from wide to long format without a shuffle."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.functions.columns import NUMERIC, STRING, feature_columns
from riskloom.functions.sql import literal, quote
from riskloom.schema import KEY

COLUMN_NAME = "column_name"
NUM_VALUE = "num_value"
TEXT_VALUE = "text_value"
# Column metadata key for a feature's display name, used when that name is not a valid column name.
DISPLAY_NAME = "display_name"


def stack(
    df: DataFrame, keep: Sequence[str], specs: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    """Unpivot each row into n rows. `specs` maps each output column to its SQL type and n SQL expressions.

    Each output column's expressions are first packed into one array. This keeps the column count low enough for
    whole-stage code generation regardless of input width, which avoids allocating an object per value.
    """
    id_columns = [quote(name) for name in keep]
    (n_items,) = {len(expressions) for _, expressions in specs.values()}
    indices_expr = f"CAST(array({', '.join(map(str, range(n_items)))}) AS ARRAY<INT>)"
    return (
        df.selectExpr(
            *id_columns,
            *(
                f"{_typed_array_expr(*spec)} AS {quote(name)}"
                for name, spec in specs.items()
            ),
        )
        .selectExpr("*", f"explode({indices_expr}) AS _index")
        .selectExpr(
            *id_columns, *(f"{quote(name)}[_index] AS {quote(name)}" for name in specs)
        )
    )


def melt(
    df: DataFrame,
    *,
    numbers: Collection[str] = (),
    texts: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the given columns into one row per value: `keep`, `column_name`, `num_value` and `text_value`.

    Statistics over the result need only one small query plan and one scan, regardless of the number of columns.
    """
    columns = list(dict.fromkeys([*numbers, *texts]))
    name_spec = {COLUMN_NAME: ("STRING", [literal(column) for column in columns])}
    return stack(df, keep, name_spec | _value_series(columns, numbers, texts))


def features_to_long(df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Return one row per person and feature, giving a fixed schema to tables with data-dependent columns."""
    columns = feature_columns(df)
    name_literals = [literal(name) for name in display_names(df.schema, columns)]
    value_specs = _value_series(
        columns, feature_columns(df, *NUMERIC), feature_columns(df, STRING)
    )
    return stack(df, keep, {"feature": ("STRING", name_literals)} | value_specs)


def display_names(schema: StructType, columns: Sequence[str]) -> list[str]:
    """Return the display names of `columns`, falling back to the column names."""
    names = {
        field.name: field.metadata.get(DISPLAY_NAME, field.name) for field in schema
    }
    return [names[column] for column in columns]


def pack_columns(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Replace numeric `columns` with a single array column at the position of the first one."""
    array_expr = f"{_typed_array_expr('DOUBLE', [quote(column) for column in columns])} AS {quote(output_column)}"
    remaining_columns = [column for column in df.columns if column not in columns[1:]]
    return df.selectExpr(
        *(
            array_expr if column == columns[0] else quote(column)
            for column in remaining_columns
        )
    )


def _value_series(
    columns: Sequence[str], numbers: Collection[str], texts: Collection[str]
) -> dict[str, tuple[str, list[str]]]:
    return {
        NUM_VALUE: (
            "DOUBLE",
            [quote(column) if column in numbers else "NULL" for column in columns],
        ),
        TEXT_VALUE: (
            "STRING",
            [quote(column) if column in texts else "NULL" for column in columns],
        ),
    }


def _typed_array_expr(sql_type: str, expressions: Sequence[str]) -> str:
    if not expressions:
        return f"CAST(array() AS ARRAY<{sql_type}>)"
    return (
        "array("
        + ", ".join(f"CAST({expression} AS {sql_type})" for expression in expressions)
        + ")"
    )
