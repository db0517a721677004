"""Near-duplicate detection, checked against an all-pairs comparison, and its building blocks."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from riskloom.llm import near_duplicates
from riskloom.llm.components import connected_components
from riskloom.llm.minhash import MultiIndex, shingle_sets
from riskloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_words,
    collect_ordered,
    create_documents_df,
    generate_text,
    table,
)


def find_component_roots(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(map(roots.get, edge))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_clusters(
    rows: list[tuple[int, str | None]], shingle_size: int
) -> list[tuple[int, int]]:
    shingles = {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().lower().split()
        shingles[doc_id] = set(
            zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
        )
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = find_component_roots(list(shingles), edges)
    return [(len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles]


@pytest.mark.parametrize("tile_sizes", [{}, {"tile_bytes": 40_000, "tile_rows": 9}])
def test_components_match_brute_force(spark, as_if_large, monkeypatch, tile_sizes):
    """Cover variants on both sides of the threshold, a transitive chain, and short texts that are mostly boilerplate."""
    monkeypatch.setattr(near_duplicates, "KEYS_PER_CHUNK", 5000)
    variants = [
        replace_words(generate_text(0, 150), seed, seed % 8) for seed in range(80)
    ]
    chain = [
        " ".join(generate_text(1, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    boilerplate = [
        f"{generate_text(2, 30)} {generate_text(seed, seed % 9)}"
        for seed in range(100, 140)
    ]
    texts = [
        *variants,
        *chain,
        *boilerplate,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two WORDS",
        "É",
        "é",
    ]
    rows = list(zip(random.Random(0).sample(range(-1000, 1000), len(texts)), texts))
    result_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(shingle_words=4, **tile_sizes)
    )
    assert collect_ordered(
        result_df, "n_shingles", "component_id"
    ) == brute_force_clusters(rows, 4)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(0, 150_000, 400_000)
    texts = [
        "a b c d",
        "a b c d e",
        "p q r",
        "p q r s",
        long_text,
        f"{long_text} more",
        f"{long_text} {generate_text(1, 150_000, 400_000)}",
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts),
        SimilarityConfig(shingle_words=1, tile_bytes=500_000),
    )
    assert collect_ordered(result_df, "component_id") == [0, 0, 2, 3, 4, 4, 6]


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (None, "x"),
        (None, "x"),
        (1, "x"),
        (1, "x"),
        (2, "y"),
        (5, "x"),
        (5, "y"),
        (7, "b"),
        (7, "a"),
        (8, None),
    ]
    clustered_rows = (
        find_near_duplicates(table(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in clustered_rows] == [
        None,
        None,
        1,
        1,
        1,
        1,
        1,
        7,
        7,
        8,
    ]
    deduplicated_rows = (
        drop_near_duplicates(table(spark, rows)).orderBy("doc_id").collect()
    )
    assert deduplicated_rows == [
        (None, "x"),
        (None, "x"),
        (1, "x"),
        (7, "a"),
        (8, None),
    ]


@pytest.fixture
def text_tiles(monkeypatch) -> list[Row]:
    """Record `n_rows` and `n_bytes` for every tile that receives texts for verification."""
    original_confirm = near_duplicates._confirm
    tile_sizes = []

    def record_tile_sizes(tiled_df, config):
        aggregations = count("*").alias("n_rows"), F.sum(octet_length("text")).alias(
            "n_bytes"
        )
        tile_sizes.extend(tiled_df.groupBy("tile").agg(*aggregations).collect())
        return original_confirm(tiled_df, config)

    monkeypatch.setattr(near_duplicates, "_confirm", record_tile_sizes)
    return tile_sizes


@pytest.mark.parametrize("tile_rows", [256, 16])
def test_few_templated_texts_reach_verification_despite_many_collisions(
    spark, configure, text_tiles, tile_rows
):
    """Each of ten template slots holds one of four paragraphs. Small Arrow batches force tiles to span batches."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    slot_paragraphs = [
        [generate_text(4 * slot + variant, 40) for variant in range(4)]
        for slot in range(10)
    ]
    rng = random.Random(0)
    texts = [" ".join(map(rng.choice, slot_paragraphs)) for _ in range(600)]
    texts += [replace_words(text, seed, seed) for seed, text in enumerate(texts[:20])]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts),
        SimilarityConfig(shingle_words=4, tile_rows=tile_rows),
    )
    assert collect_ordered(
        result_df, "n_shingles", "component_id"
    ) == brute_force_clusters(list(enumerate(texts)), 4)
    assert 0 < sum(tile.n_bytes for tile in text_tiles) < sum(map(len, texts))


def test_tiles_stay_small_under_duplicate_row_and_id_skew(spark, text_tiles):
    same_id_rows = [(1, generate_text(seed, 100)) for seed in range(200)]
    duplicate_rows = [(2, f"{generate_text(7, 100)} end")] * 200
    other_rows = [(seed, generate_text(seed, 100)) for seed in range(199, 400)]
    result_df = find_near_duplicates(
        table(spark, same_id_rows + duplicate_rows + other_rows),
        SimilarityConfig(tile_bytes=50_000, tile_rows=12),
    )
    assert collect_ordered(result_df, "component_id") == [1] * 401 + list(
        range(200, 400)
    )
    assert max(tile.n_rows for tile in text_tiles) < 30


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(8, 6, 2, 1), MultiIndex(10, 3, 0, 4)]
)
def test_signatures_within_radius_always_share_a_key(index):
    """In the worst case, all chunks but one have one mismatch too many; another in that chunk exceeds the radius."""
    rng = np.random.default_rng(0)
    for _ in range(50):
        signature = rng.integers(0, 2**index.bits, index.n_symbols, np.uint16)
        chunks = rng.permuted(
            np.arange(index.n_symbols).reshape(index.n_chunks, -1), axis=1
        )
        mismatches = rng.permutation(chunks[:, : index.chunk_errors + 1].ravel())
        near, far = (
            signature ^ np.isin(np.arange(index.n_symbols), positions)
            for positions in (mismatches[1:], mismatches)
        )
        keys = index.keys(np.stack([signature, near, far]))
        assert len(mismatches) - 1 == index.radius
        assert np.any(keys[0] == keys[1]) and not np.any(keys[0] == keys[2])


def test_signature_distances_follow_binomial_distribution():
    texts = [
        " ".join(f"{pair}_{start + word}" for word in range(90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = MultiIndex().signatures(
        shingle_sets([text.encode() for text in texts], 1)
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(25, abs=0.4)
    assert distances.var() == pytest.approx(20, rel=0.15)


def test_rejects_threshold_too_low_for_index_radius():
    with pytest.raises(ValueError, match="radius"):
        SimilarityConfig(min_percent=60)


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    ).collect()
    expected = find_component_roots(list(range(1000)), edges)
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]
