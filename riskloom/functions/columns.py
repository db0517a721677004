"""Choosing and rewriting the columns of wide tables."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, FractionalType, IntegralType

from riskloom.functions.sql import quote
from riskloom.schema import NON_FEATURE_COLUMNS, KEY

STRING = "string"
INTEGER = "integer"
FLOAT = "float"
NUMERIC = (INTEGER, FLOAT)


def kind_of(data_type: DataType) -> str:
    """Classify a declared type as integer, float or string. Whatever is not a number is handled as text."""
    if isinstance(data_type, IntegralType):
        return INTEGER
    return FLOAT if isinstance(data_type, FractionalType) else STRING


def feature_columns(table: DataFrame, *kinds: str) -> list[str]:
    """List the columns that describe a person, in table order, optionally only those of the given kinds."""
    return [
        field.name
        for field in table.schema
        if field.name not in NON_FEATURE_COLUMNS
        and (not kinds or kind_of(field.dataType) in kinds)
    ]


def select_features(
    table: DataFrame, *groups: Iterable[str], keep: Iterable[str] = (KEY,)
) -> DataFrame:
    """Select `keep` and then the named groups of features, or all features if no group is given.

    A column named more than once appears once, at its first mention, so the order is stable between runs.
    """
    names = chain(keep, *(groups or [feature_columns(table)]))
    return table.selectExpr(*map(quote, dict.fromkeys(names)))


def with_sql_columns(table: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns given as SQL text, all in one projection."""
    unchanged = {name: quote(name) for name in table.columns}
    changed = {
        name: f"{expression} AS {quote(name)}"
        for name, expression in expressions.items()
    }
    return table.selectExpr(*(unchanged | changed).values()) if changed else table


def checksum(table: DataFrame) -> Column:
    """Return the aggregate `checksum`, which changes with any value or repeated row, but not with their order."""
    cells = ", ".join(f"{name}, {name} IS NULL" for name in map(quote, table.columns))
    return expr(f"sum(CAST(xxhash64({cells}) AS DECIMAL(28, 0))) AS checksum")
