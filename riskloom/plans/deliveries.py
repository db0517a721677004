"""Per-person amount statistics, stored in a table and updated incrementally with each delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from riskloom.operators.joins import join_feature_blocks
from riskloom.operators.moments import (
    MOMENTS,
    merge_moments,
    moments_by_person,
    stats_from_moments,
)
from riskloom.runtime import materialize
from riskloom.schema import AMOUNT, KEY
from riskloom.sources.upserts import UpsertTable


def merge_delivery(
    table: UpsertTable, transactions: DataFrame, delivery_id: str
) -> bool:
    """Idempotently merge a delivery of transactions into `table`. Return whether the delivery was new.

    Earlier deliveries are never reprocessed, and only the persons in this delivery are read and upserted.
    """
    if table.has_change(delivery_id):
        return False
    incoming = materialize(moments_by_person(transactions, AMOUNT))
    existing = (
        table.read(among=incoming)
        if table.latest_change()
        else incoming.filter(lit(False))
    )
    previous_moments = col("previous")
    merged = join_feature_blocks(
        incoming, existing.select(KEY, col(MOMENTS).alias("previous"))
    ).select(
        KEY,
        merge_moments(previous_moments, col(MOMENTS)).alias(MOMENTS),
        lit(delivery_id).alias("last_delivery"),
        when(previous_moments.isNull(), "inserted")
        .otherwise("updated")
        .alias("last_action"),
    )
    return table.upsert(merged, delivery_id)


def read_amount_statistics(table: UpsertTable) -> DataFrame:
    """Read each person's statistics and merge action in the latest delivery: `inserted`, `updated` or `kept`."""
    moments_df = table.read()
    statistics = stats_from_moments(col(MOMENTS))
    in_latest_delivery = col("last_delivery") == table.latest_change()
    return moments_df.select(
        KEY,
        col(MOMENTS)["n"].alias("n_values"),
        *(value.alias(f"cons_{name}_{AMOUNT}") for name, value in statistics.items()),
        when(in_latest_delivery, col("last_action"))
        .otherwise("kept")
        .alias("merge_action"),
    )
