"""Row and entity deduplication."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from riskloom.functions.sql import quote
from riskloom.operators.cohorts import union_all
from riskloom.operators.joins import Lookup, flag_possible_members, join_lookups
from riskloom.runtime import materialize
from riskloom.schema import KEY

_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def dedup_ignoring(df: DataFrame, ignore_columns: Iterable[str]) -> DataFrame:
    """Drop `ignore_columns` and deduplicate on the remaining columns.

    Shuffling on the full row avoids skew from persons with many rows, and duplicates are combined map-side first.
    """
    return df.drop(*ignore_columns).distinct()


def dedup_stream_ignoring(
    df: DataFrame, ignore_columns: Iterable[str] = (), filed_by: Iterable[str] = ()
) -> DataFrame:
    """Deduplicate a stream like `dedup_ignoring`, keeping a SHA-256 digest of every distinct row in the state store.

    The state store is sorted by key, so digests alone cause random access. Prefixing the key with the string columns
    `filed_by`, such as a timestamp, improves locality for rows that arrive together without affecting the result.
    """
    input_df = _dedup_within_batches(df.drop(*ignore_columns))
    return (
        input_df.withColumn("_digest", row_digest(input_df))
        .dropDuplicates([*filed_by, "_digest"])
        .drop("_digest")
    )


def dedup_stream_by(df: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate a stream on a string column whose values are short enough to keep in state without hashing."""
    return _dedup_within_batches(df).dropDuplicates([key_column])


def row_digest(df: DataFrame) -> Column:
    """Return a SHA-256 digest of all columns of `df`. Digests match if and only if the rows are equal."""
    # Adding 0 normalizes -0.0 to 0.0. They compare equal but would serialize differently.
    values = [
        (
            (col(quote(name)) + 0).alias(name)
            if dtype in ("float", "double")
            else col(quote(name))
        )
        for name, dtype in df.dtypes
    ]
    return unhex(sha2(to_json(struct(*values), _LOSSLESS_JSON), 256))


def flag_possible_duplicates(
    df: DataFrame, flag_column: str, ignore_columns: Iterable[str] = ()
) -> DataFrame:
    """Flag every row that has a duplicate, comparing all but `ignore_columns`. Rare false positives are possible.

    Only 8-byte hashes are counted, and only duplicate hashes are materialized. Use this to prefilter a large table
    for `flag_duplicates`, which is exact but materializes its entire input.
    """
    hashed_df = df.withColumn(
        "_hash", xxhash64(*map(quote, df.drop(*ignore_columns).columns))
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return flag_possible_members(
        hashed_df, materialize(duplicate_hashes_df), flag_column, "_hash"
    ).drop("_hash")


def flag_duplicates(
    df: DataFrame, flag_column: str, ignore_columns: Iterable[str] = ()
) -> DataFrame:
    """Flag all but one row in each group of duplicates, comparing all but `ignore_columns`.

    A window would send all duplicates of a row to one task. Instead, they are aggregated map-side before the shuffle,
    and only groups with duplicates are joined back.
    """
    helper_columns = {
        "_digest": row_digest(df.drop(*ignore_columns)),
        "_serial": monotonically_increasing_id(),
    }
    indexed_df = materialize(df.withColumns(helper_columns))
    groups_df = indexed_df.groupBy("_digest").agg(
        F.min("_serial").alias("_first"), count("*").alias("_size")
    )
    first_id_lookup = Lookup.measured(
        materialize(groups_df.filter("_size > 1").drop("_size")), "_digest"
    )
    is_duplicate = coalesce(col("_serial") > col("_first"), lit(False))
    return join_lookups(indexed_df, [first_id_lookup]).select(
        *map(quote, df.columns), is_duplicate.alias(flag_column)
    )


def distinct_entities(logs: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Return the distinct keys across all logs, with an `in_{name}` flag per log, using a single shuffle."""
    keys_df = union_all(
        log_df.select(key, lit(name).alias("log")) for name, log_df in logs.items()
    )
    return keys_df.groupBy(key).agg(
        *(bool_or(col("log") == name).alias(f"in_{name}") for name in logs)
    )


def _dedup_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch.

    Streaming `dropDuplicates` has no map-side aggregation, so a burst of identical rows would all go to one task.
    """

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(dedup_batches, df.schema)
