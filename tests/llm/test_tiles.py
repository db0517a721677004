"""Tests that tiling generates each unconnected pair exactly once and that pair prefilters never over-prune."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from riskloom.llm.minhash import shingle_sets
from riskloom.llm.pair_tests import (
    N_PLANES,
    BitPlanes,
    ParitySketches,
    meets_jaccard_threshold,
)
from riskloom.llm.tiles import (
    assign_blocks,
    assign_tile,
    map_tiles,
    iter_unconnected_pairs,
)
from riskloom.runtime import ship_package


def spans_to_shingle_sets(spans: list[range]):
    return shingle_sets([" ".join(map(str, span)).encode() for span in spans], 1)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_pairs_with_different_roots_are_generated_exactly_once(
    spark, configure, batch_rows
):
    """Cover five groups: small, one dominant component, fully connected, all singletons, and single-member."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    roots_by_group = [
        [1, 1, 2],
        [0] * 50 + list(range(25)),
        [3] * 40,
        list(range(35)),
        [9],
    ]
    rows = [
        (group, 100 * group + n, root)
        for group, roots in enumerate(roots_by_group)
        for n, root in enumerate(roots)
    ]
    members_df = spark.createDataFrame(rows, "hub long, id long, root long")
    members_df = assign_blocks(members_df, "hub", xxhash64("id"), lit(1), 10).filter(
        "n_partners > 0"
    )
    tiled_df = members_df.selectExpr(
        "*", "explode(sequence(0, n_partners - 1)) AS other"
    )
    tiled_df = tiled_df.select(
        "id", "root", *assign_tile(xxhash64("hub", "number"), xxhash64("hub", "other"))
    )

    def generate_pairs(tiles):
        ids = np.sort(
            tiles["id"].to_numpy()[
                np.hstack(list(map(np.stack, iter_unconnected_pairs(tiles))))
            ],
            axis=0,
        )
        return pa.table({"one": ids[0], "other": ids[1]})

    ship_package(spark)
    expected = [
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]
    ]
    assert (
        sorted(map_tiles(tiled_df, generate_pairs, "one long, other long").collect())
        == expected
    )
    assert tiled_df.groupBy("tile").count().agg(F.max("count")).first()[0] <= 30


@pytest.mark.parametrize("n_symbols", [5, 64, 125, 300])
def test_bit_plane_distance_counts_symbols_with_different_low_bits(spark, n_symbols):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2**16, (40, n_symbols), np.uint16)
    is_mutated = rng.random(signatures.shape) < np.linspace(0, 1, 40)[:, None]
    signatures = np.where(is_mutated, signatures, signatures[0])
    expected = np.count_nonzero(
        (signatures ^ signatures[0]) % 2**N_PLANES, axis=1
    ).tolist()
    packed = BitPlanes.pack(signatures)
    assert BitPlanes(packed).distances(0, np.arange(40)).tolist() == expected

    rows = [(packed.row(0).tolist(), packed.row(row).tolist()) for row in range(40)]
    pairs_df = spark.createDataFrame(rows, "one array<long>, other array<long>")
    assert [
        row[0]
        for row in pairs_df.select(
            BitPlanes.distance(pairs_df.one, pairs_df.other, n_symbols)
        ).collect()
    ] == expected


def test_parity_sketches_lower_bound_symmetric_difference_across_widths():
    sizes = [0, 1, 31, 32, 33, 60, 64, 65, 127, 129, 500, 520, 5000]
    spans = [range(start, start + size) for size in sizes for start in (0, 3)]
    left_indices, right_indices = np.triu_indices(len(spans))
    lower_bounds = ParitySketches(
        ParitySketches.pack(spans_to_shingle_sets(spans))
    ).least_differences(left_indices, right_indices)
    exact = np.array(
        [
            len(set(spans[left]) ^ set(spans[right]))
            for left, right in zip(left_indices, right_indices)
        ]
    )
    assert np.all(lower_bounds <= exact) and np.all(lower_bounds[exact == 1] == 1)


@pytest.mark.parametrize("size", [450, 513, 9000])
def test_parity_filter_keeps_pairs_at_threshold_and_prunes_pairs_far_below(size):
    def passes_filter(shift: int) -> np.ndarray:
        spans = [
            range(start + offset, start + offset + size)
            for start in range(0, 10**6, 50_000)
            for offset in (0, shift)
        ]
        left_indices = np.arange(0, len(spans), 2)
        differences = ParitySketches(
            ParitySketches.pack(spans_to_shingle_sets(spans))
        ).least_differences(left_indices, left_indices + 1)
        return meets_jaccard_threshold(size - differences // 2, 2 * size, 80)

    assert passes_filter(size // 9).all() and not passes_filter(size // 6).any()
