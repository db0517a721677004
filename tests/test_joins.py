"""Tests for skewed joins and global ordering."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from riskloom.operators.bloom import PAGE_BYTES, BloomFilter
from riskloom.operators.joins import (
    Lookup,
    join_lookups,
    semi_join_members,
    lookup_with_default,
)
from riskloom.operators.ordering import with_position
from tests.support import collect_by_key, get_physical_plan

N_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 6 = 1 THEN NULL ELSE id END AS person_id"
    )
    return spark.range(0, N_ROWS, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def even_keys(spark):
    return spark.range(0, N_ROWS, 2).selectExpr(
        "id AS person_id", "nullif(id * 10, 20) AS value"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, even_keys, how):
    salted_df = join_lookups(skewed, [Lookup.measured(even_keys)], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(even_keys, "person_id", how).collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_hot_key_across_partitions(configure, skewed, even_keys):
    configure("spark.sql.shuffle.partitions", "32")
    partition_sizes_df = (
        join_lookups(skewed, [Lookup.measured(even_keys)])
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < N_ROWS / 10


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, skewed):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.riskloom.broadcastLimitBytes", "1000")
    for text_length, is_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(3).selectExpr(
            "id AS person_id", f"repeat('x', {text_length}) AS note"
        )
        assert (
            "Broadcast"
            in get_physical_plan(join_lookups(skewed, [Lookup.measured(lookup_df)]))
        ) == is_broadcast


def test_lookup_uses_default_for_unmatched_keys_and_null_values(spark, even_keys):
    df = spark.range(2, 5).toDF("person_id")
    assert collect_by_key(lookup_with_default(df, even_keys, -1), "value") == {
        2: -1,
        3: -1,
        4: 40,
    }


def test_duplicate_member_keys_do_not_duplicate_rows(spark, skewed):
    assert (
        semi_join_members(skewed, spark.range(3).selectExpr("4L AS person_id")).count()
        == N_ROWS / 3 + 1
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_rows", [0, 1, 5, 1000])
def test_positions_follow_sort_order_across_partitions(spark, n_rows):
    numbered_df, count = with_position(
        spark.range(n_rows).selectExpr("xxhash64(id) AS person_id"), "person_id"
    )
    positions = collect_by_key(numbered_df, "position")
    assert count == n_rows
    assert [positions[key] for key in sorted(positions)] == list(range(n_rows))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key_type", ["long", "string"])
def test_bloom_filter_drops_nearly_all_non_members_before_shuffle(
    spark, skewed, key_type
):
    df = skewed.selectExpr(f"CAST(person_id AS {key_type}) AS person_id")
    members_df = spark.range(4, N_ROWS * 10, 10).selectExpr(
        f"CAST(id AS {key_type}) AS person_id"
    )
    expected = Counter(df.join(members_df, "person_id", "left_semi").collect())
    matched_df = semi_join_members(df, members_df)
    assert Counter(matched_df.collect()) == expected
    plan_tree = get_physical_plan(semi_join_members(df, members_df)).split("\n\n")[0]
    assert (
        plan_tree.index("SortMergeJoin")
        < plan_tree.index("Exchange")
        < plan_tree.index("BroadcastHashJoin LeftSemi")
    )

    prefiltered_df = BloomFilter.within(N_ROWS, 1 << 20).screen(
        df, members_df, "person_id"
    )
    assert prefiltered_df.count() - expected.total() < 0.01 * (
        N_ROWS - expected.total()
    )


@pytest.mark.parametrize(
    ("n_keys", "n_hashes"),
    [(0, 6), (10**4, 6), (10**5, 4), (5 * 10**5, 1), (10**6, None)],
)
def test_bloom_filter_stays_within_size_limit(n_keys, n_hashes):
    bloom = BloomFilter.within(n_keys, max_bytes=100_000)
    assert (bloom and bloom.n_hashes) == n_hashes
    assert bloom is None or bloom.n_pages * PAGE_BYTES <= 100_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("limit", "key"),
    [(3000, "id"), (0, "id"), (10**6, "int(id)"), (10**6, "CAST(NULL AS BIGINT)")],
)
def test_no_false_negatives_with_saturated_filter_or_mismatched_key_types(
    spark, configure, skewed, limit, key
):
    configure("spark.riskloom.bloomFilterLimitBytes", str(limit))
    members_df = spark.range(0, N_ROWS, 2).selectExpr(f"{key} AS person_id")
    assert (
        semi_join_members(skewed, members_df).count()
        == skewed.join(members_df, "person_id", "left_semi").count()
    )
