"""Global row numbering without a single-partition window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from riskloom.runtime import materialize

POSITION = "position"


def with_position(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Add a 0-based `position` in ascending `order_by` order, and return the result with its row count.

    A distributed sort range-partitions the rows, which are then numbered within each partition and checkpointed to
    keep the IDs stable. Per-partition row counts give the offsets that convert those IDs to global positions.
    """
    id_columns = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )

    offsets, n_rows = {}, 0
    for partition_id, first_row_id, partition_size in partition_stats:
        offsets[partition_id] = n_rows - first_row_id
        n_rows += partition_size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    position = expr(f"_serial + array({offsets_sql})[_part]")
    return sorted_df.withColumn(POSITION, position).drop(*id_columns), n_rows


def with_ntile(
    df: DataFrame, output_column: str, n_tiles: int, *order_by: Column | str
) -> DataFrame:
    """Add the equivalent of `ntile(n_tiles)` over `order_by`, without a single-partition window."""
    numbered_df, n_rows = with_position(df, *order_by)
    tile_size, remainder = divmod(n_rows, n_tiles)
    tile_starts = [
        index * tile_size + min(index, remainder) for index in range(n_tiles)
    ]
    tile = sum((col(POSITION) >= start).cast("int") for start in tile_starts)
    return numbered_df.withColumn(output_column, tile).drop(POSITION)
