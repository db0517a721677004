"""Helpers for applying vectorized Python functions to a DataFrame's text column in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql import quote
from riskloom.llm.arrays import iter_batch_slices
from riskloom.runtime import ship_package

T = TypeVar("T")

ID = "doc_id"
TEXT = "text"
# Arrow batches are split at about this many bytes of text to keep intermediate arrays small.
BATCH_BYTES = 1 << 20


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size. Each Python worker reuses its copy, including any caches, across tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def valid_text() -> Column:
    """Return the text column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col(TEXT).cast("string"))


def text_or_empty() -> Column:
    """Return `valid_text` with nulls replaced by the empty string."""
    return coalesce(valid_text(), lit(""))


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted column names of `df`, excluding `names`. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [quote(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the fields of `struct`, listed in `names`, as top-level columns.

    The `inline` generator evaluates the struct once per row. A projection would be duplicated into downstream filters.
    """
    return df.select(*columns_except(df, names), inline(array(struct)))


def apply_batch_udf(
    batch_fn: Callable[[list[bytes]], Sequence], schema_ddl: str
) -> Column:
    """Apply `batch_fn` to text batches, giving a struct column. It must return one array per field of `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_batch_slices(
                pc.binary_length(batch).to_numpy(), BATCH_BYTES
            ):
                yield pa.record_batch(
                    list(batch_fn(as_bytes(batch[chunk]))), schema=arrow_schema
                ).to_struct_array()

    return process_batches(text_or_empty())


def annotate(
    docs_df: DataFrame, batch_fn: Callable[[list[bytes]], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the results of `apply_batch_udf` as columns. Only the text is sent to Python, and there is no shuffle."""
    ship_package(docs_df.sparkSession)
    return with_struct_fields(
        docs_df,
        apply_batch_udf(batch_fn, schema_ddl),
        StructType.fromDDL(schema_ddl).names,
    )
