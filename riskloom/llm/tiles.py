"""Pairwise document comparison in tiles of bounded size, without shuffling the pairs.

Each group of documents is split into blocks, and a tile pairs two blocks, or a block with itself. A row assigned to a
tile has the tile id in `tile`, and its `side`. It also has a `root`: documents with the same root are already in the
same connected component, and are not compared.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.arrays import (
    offsets_to_segment_ids,
    iter_batch_slices,
    ranges,
    mark_run_starts,
    sum_segments,
)
from riskloom.operators.joins import Lookup, join_lookups
from riskloom.runtime import materialize

LEFT, BOTH, RIGHT = range(3)
# Number of pairs compared per batch, sized so that their arrays fit in the CPU cache.
_CACHED_PAIRS = 1 << 15


def hash_to_block(row_hash: Column, n_blocks: Column) -> Column:
    """Range-partition 64-bit hashes into blocks, so different splits of a group keep mostly the same members together."""
    return shiftright(shiftrightunsigned(row_hash, 32) * n_blocks, 32)


def assign_blocks(
    members: DataFrame, group_col: str, row_hash: Column, weight: Column, capacity: int
) -> DataFrame:
    """Add each member's block `number` within its group, and `n_partners`, the count of leading blocks to compare with.

    A group that fits in `capacity` is a single block. In a larger group, members outside the largest component fill
    the first blocks, which are compared with all blocks. The largest component's blocks are compared only with those.
    """
    components = members.groupBy(group_col, "root").agg(F.sum(weight).alias("weight"))
    largest_component = F.max(struct("weight", "root")).alias("main")
    groups = components.groupBy(group_col).agg(
        largest_component, F.sum("weight").alias("all")
    )
    layout = groups.filter(col("all") > capacity).select(
        group_col,
        col("main.root").alias("main"),
        ceil(col("main.weight") / capacity).alias("n_inside"),
        ceil((col("all") - col("main.weight")) / capacity).alias("n_outside"),
    )
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    is_inside = col("root") == col("main")
    block_index = when(is_inside, n_outside + hash_to_block(row_hash, n_inside)).when(
        ~is_inside, hash_to_block(row_hash, n_outside)
    )
    n_partners = when(is_inside, n_outside).when(~is_inside, n_outside + n_inside)
    return join_lookups(
        members, [Lookup.measured(materialize(layout), group_col)]
    ).select(
        *members.columns,
        block_index.otherwise(0).alias("number"),
        n_partners.otherwise(1).alias("n_partners")
    )


def assign_tile(block: Column, partner_block: Column) -> list[Column]:
    """Return the `tile` that pairs `block` with `partner_block`, and the `side` of `block` in that tile."""
    side = (
        when(block < partner_block, LEFT)
        .when(block == partner_block, BOTH)
        .otherwise(RIGHT)
    )
    return [
        xxhash64(least(block, partner_block), greatest(block, partner_block)).alias(
            "tile"
        ),
        side.alias("side"),
    ]


def map_tiles(
    tiled_rows: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `compare` to complete tiles, sorted by tile and side. Small tiles are batched into one call."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            tile_ids = batch["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            if last_tile_start or (
                buffered and buffered[-1]["tile"][-1] != batch["tile"][0]
            ):
                yield from compare(
                    pa.Table.from_batches([*buffered, batch[:last_tile_start]])
                ).to_batches()
                buffered = []
            buffered.append(batch[last_tile_start:])
        if buffered:
            yield from compare(pa.Table.from_batches(buffered)).to_batches()

    return (
        tiled_rows.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, schema)
    )


def partner_ranges(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each row of the sorted tiles, return the start index and count of the later rows to compare it with.

    A hash collision between two tile ids only produces extra pairs.
    """
    sides = tiles["side"].to_numpy()
    offsets = np.append(
        np.flatnonzero(mark_run_starts(tiles["tile"].to_numpy())), len(sides)
    )
    tile_indices = offsets_to_segment_ids(offsets)
    starts = np.maximum(
        np.arange(len(sides)) + 1,
        (offsets[:-1] + sum_segments(sides == LEFT, offsets))[tile_indices],
    )
    return starts, np.where(sides == RIGHT, 0, offsets[tile_indices + 1] - starts)


def iter_unconnected_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs to compare within the sorted tiles, skipping pairs with the same root."""
    starts, counts = partner_ranges(tiles)
    roots = tiles["root"].to_numpy()
    for batch in iter_batch_slices(counts, _CACHED_PAIRS):
        left = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        right = ranges(starts[batch], counts[batch])
        is_unconnected = roots[left] != roots[right]
        yield left[is_unconnected], right[is_unconnected]
