"""Joins between per-person tables, and skew-tolerant joins from logs to lookup tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from riskloom.functions.columns import STRING, kind_of
from riskloom.functions.sql import Scalar, quote
from riskloom.operators.bloom import BloomFilter
from riskloom.runtime import get_shuffle_partitions
from riskloom.schema import KEY

BROADCAST_LIMIT_SETTING = "spark.riskloom.broadcastLimitBytes"
BLOOM_LIMIT_SETTING = "spark.riskloom.bloomFilterLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# Per-row and per-field overhead in a broadcast hash table, excluding string data.
ROW_BYTES = 32
FIELD_BYTES = 8
# Keys in more than this fraction of rows are salted, so there are at most 1,000 hot keys per lookup.
HOT_KEY_SHARE = 0.001

_SALT = "_salt"


def join_feature_blocks(
    spine_df: DataFrame, *feature_dfs: DataFrame, key: str = KEY
) -> DataFrame:
    """Left join per-person feature blocks to `spine_df`. Persons missing from a block get nulls in its columns."""
    return reduce(
        lambda acc, feature_df: acc.join(feature_df, key, "left"), feature_dfs, spine_df
    )


def join_labels(
    persons_df: DataFrame, labels_df: DataFrame, how: str = "left", key: str = KEY
) -> DataFrame:
    """Join labels on `key`. `inner` keeps only persons with a label row; `full` also keeps unmatched labels."""
    return persons_df.join(labels_df, key, how)


def with_merge_hint(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, so it is never broadcast through the driver.

    Spark estimates a stored table by its compressed size and could broadcast one many times larger than the threshold.
    """
    return table.hint("merge")


def label_coverage(
    profiles_df: DataFrame, labels_df: DataFrame, key: str = KEY
) -> DataFrame:
    """Full outer join profiles and labels, adding `has_profile` and `has_label` flags."""
    joined_df = join_labels(
        profiles_df.withColumn("has_profile", lit(True)),
        labels_df.withColumn("has_label", lit(True)),
        "full",
        key,
    )
    return joined_df.fillna(False, ["has_profile", "has_label"])


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most a few rows per join key, and its estimated size in bytes.

    `hot_keys` lists known skewed keys for streaming joins, where they cannot be detected by scanning the input.
    """

    table: DataFrame
    key: str
    n_bytes: int
    hot_keys: DataFrame | None = None

    @classmethod
    def measured(cls, table: DataFrame, key: str = KEY) -> "Lookup":
        """Create a lookup, estimating the broadcast size of `table` with one aggregation."""
        string_columns = [
            field.name for field in table.schema if kind_of(field.dataType) == STRING
        ]
        size_exprs = [
            f"coalesce(octet_length(CAST({quote(name)} AS STRING)), 0)"
            for name in string_columns
        ]
        row_size_expr = " + ".join(
            [str(ROW_BYTES + FIELD_BYTES * len(table.columns)), *size_exprs]
        )
        return cls(
            table,
            key,
            table.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0],
        )


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], how: str = "left"
) -> DataFrame:
    """Join each lookup to `rows` with a `left`, `inner` or `left_semi` join, handling key skew in `rows`.

    The smallest lookups are broadcast while their combined size stays within the broadcast limit. The rest use a
    shuffle join, with the hot keys of `rows` salted across tasks.
    """
    limit = get_size_limit(rows.sparkSession)
    size_order = sorted(range(len(lookups)), key=lambda index: lookups[index].n_bytes)
    totals = accumulate(lookups[index].n_bytes for index in size_order)
    shuffle_lookups = {
        index: lookups[index]
        for index, total in zip(size_order, totals, strict=True)
        if total > limit
    }
    hot_key_hashes = (
        _find_hot_key_hashes(rows, list(shuffle_lookups.values()))
        if shuffle_lookups
        else {}
    )
    for index, lookup in enumerate(lookups):
        if index not in shuffle_lookups:
            rows = rows.join(broadcast(lookup.table), lookup.key, how)
        elif hot_key_hashes.get(lookup.key):
            rows = _salted_join(rows, lookup, hot_key_hashes[lookup.key], how)
        else:
            rows = rows.join(with_merge_hint(lookup.table), lookup.key, how)
    return rows


def lookup_with_default(
    rows: DataFrame, table: DataFrame, default: Scalar, key: str = KEY
) -> DataFrame:
    """Left join `table` to `rows` on `key`, filling unmatched or null lookup values with `default`."""
    value_columns = [quote(name) for name in table.columns if name != key]
    return join_lookups(rows, [Lookup.measured(table, key)]).fillna(
        default, value_columns
    )


def semi_join_members(
    rows: DataFrame, members_df: DataFrame, key: str = KEY
) -> DataFrame:
    """Keep the rows whose key occurs in `members_df`, preserving duplicates in `rows`.

    If `members_df` is too large to broadcast, a shuffle join is used, and a size-bounded Bloom filter drops most
    unmatched rows before the shuffle. The filter requires matching key types and does not affect the result.
    """
    lookup = Lookup.measured(members_df.select(key), key)
    bloom = _plan_bloom_filter(rows, lookup)
    return join_lookups(
        bloom.screen(rows, lookup.table, key) if bloom else rows, [lookup], "left_semi"
    )


def flag_possible_members(
    rows: DataFrame, members_df: DataFrame, flag: str, key: str = KEY
) -> DataFrame:
    """Add the column `flag`, true for every row whose key is in `members_df`, which must have unique keys.

    If `members_df` is too large to broadcast, a Bloom filter avoids shuffling `rows`, with a few false positives.
    """
    lookup = Lookup.measured(members_df.select(key, lit(True).alias(flag)), key)
    if bloom := _plan_bloom_filter(rows, lookup):
        return bloom.flag(rows, lookup.table, key, flag)
    return join_lookups(rows, [lookup]).select(
        *map(quote, rows.columns), col(quote(flag)).isNotNull().alias(flag)
    )


def get_size_limit(
    spark: SparkSession, config_key: str = BROADCAST_LIMIT_SETTING
) -> int:
    """Return the maximum number of bytes that one step may broadcast to each executor."""
    return int(spark.conf.get(config_key, str(DEFAULT_BROADCAST_LIMIT)))


def _plan_bloom_filter(rows: DataFrame, lookup: Lookup) -> BloomFilter | None:
    """Size a Bloom filter for a lookup that is too large to broadcast, provided its key type matches `rows`."""
    spark, key = rows.sparkSession, lookup.key
    if (
        lookup.n_bytes <= get_size_limit(spark)
        or rows.schema[key].dataType != lookup.table.schema[key].dataType
    ):
        return None
    return BloomFilter.within(
        lookup.table.count(), get_size_limit(spark, BLOOM_LIMIT_SETTING)
    )


def _find_hot_key_hashes(
    rows: DataFrame, lookups: Sequence[Lookup]
) -> dict[str, list[int]]:
    """Return a bounded superset of the hot key hashes for each join key, in one pass over the key columns."""
    if rows.isStreaming:
        hash_dfs = {
            lkp.key: lkp.hot_keys.select(xxhash64(lkp.key))
            for lkp in lookups
            if lkp.hot_keys is not None
        }
        return {
            key: [row[0] for row in hash_df.collect()]
            for key, hash_df in hash_dfs.items()
        }
    hash_df = rows.select(
        *(xxhash64(key).alias(key) for key in dict.fromkeys(lkp.key for lkp in lookups))
    )
    return dict(
        zip(
            hash_df.columns,
            hash_df.freqItems(hash_df.columns, HOT_KEY_SHARE).first(),
            strict=True,
        )
    )


def _salted_join(
    rows: DataFrame, lookup: Lookup, hot_key_hashes: Sequence[int], how: str
) -> DataFrame:
    """Join with the hot keys salted, replicating their lookup rows once per salt value.

    The salt is derived from the input partition ID. This distributes even identical rows and, unlike a random salt,
    sends each row to the same shuffle partition when a task is retried.
    """
    n_salts = get_shuffle_partitions(rows.sparkSession)
    # Equal numbers of different types hash differently, so cast both sides to the key type of `rows`.
    key_expr = f"try_cast({quote(lookup.key)} AS {rows.schema[lookup.key].dataType.simpleString()})"
    is_hot_key = expr(
        f"xxhash64({key_expr}) IN ({', '.join(map(str, hot_key_hashes))})"
    )
    salt = when(is_hot_key, spark_partition_id() % n_salts).otherwise(0)
    salts = sequence(lit(0), when(is_hot_key, n_salts - 1).otherwise(0))
    replicated_df = lookup.table.withColumn(_SALT, explode(salts))
    return (
        rows.withColumn(_SALT, salt)
        .join(with_merge_hint(replicated_df), [lookup.key, _SALT], how)
        .drop(_SALT)
    )
