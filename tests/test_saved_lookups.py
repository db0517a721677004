"""Tests that lookups are broadcast based on their measured size rather than their compressed file size."""

import pytest

from riskloom.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, join_lookups
from riskloom.streaming.sources import read_stream
from tests.support import collect_by_key, get_physical_plan


@pytest.mark.parametrize("is_stream", [False, True])
def test_saved_lookup_above_size_limit_is_not_broadcast(
    spark, configure, tmp_path, is_stream
):
    configure(BROADCAST_LIMIT_SETTING, "1000")
    spark.range(100).selectExpr("id AS person_id", "id * 2 AS code").write.parquet(
        str(tmp_path / "codes")
    )
    lookup_df = spark.read.parquet(str(tmp_path / "codes"))
    keys_df = spark.range(98, 101).toDF("person_id")
    input_df = (
        read_stream(spark, str(tmp_path), keys_df.schema) if is_stream else keys_df
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookups(input_df, [Lookup.measured(lookup_df)])
    )
    assert collect_by_key(
        join_lookups(keys_df, [Lookup.measured(lookup_df)]), "code"
    ) == {98: 196, 99: 198, 100: None}
